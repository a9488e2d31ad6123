"""Exact decimal arithmetic on monetary amounts. Rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.schema.documents import MONEY_TYPE

TOTAL_TYPE = "DECIMAL(20,2)"
_PLAIN_NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_money(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal point, rounding to cents. Return null for other input."""
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(MONEY_TYPE.sql))


def total(amount: Column | str) -> Column:
    """Sum amounts and cast to ``TOTAL_TYPE``, so repeated aggregation does not widen the decimal precision."""
    return F.sum(amount).cast(TOTAL_TYPE)


def statement_direction(amount: Column) -> Column:
    """Classify a statement amount as an outflow if negative, or an inflow if zero or positive."""
    return F.when(amount < 0, "OUTFLOW").when(amount >= 0, "INFLOW")
