"""Base views of the latest transactions, shared by most reports.

Reports expect flattened rows deduplicated by ID: either the warehouse's ``transactions`` table or
the result of ``get_latest_transactions`` on raw fetches.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import lower_trim
from bankloom.functions.times import LOOK_BACK_DAYS
from bankloom.operators.normalize import flatten_transactions
from bankloom.operators.versions import latest

PRIMARY_CATEGORY = "personal_finance_category_primary"


def get_latest_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Return the latest fetched version of each transaction, flattened."""
    return latest(flatten_transactions(raw_transactions), ["transaction_id"])


def posted(transactions: DataFrame) -> DataFrame:
    """Return posted transactions, excluding rows where ``pending`` is true or null."""
    return transactions.filter("NOT pending")


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Return posted outflows. The provider reports outflows as positive amounts."""
    return posted(transactions).filter("amount > 0")


def merchant_key() -> Column:
    """Return the merchant name, or the bank description if it is null, lowercased and trimmed."""
    return lower_trim(F.coalesce("merchant_name", "name"))


def filter_date_window(
    transactions: DataFrame, as_of: date, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return transactions dated on ``as_of`` or within the preceding ``days`` days."""
    return transactions.filter(
        F.col("date").between(as_of - timedelta(days=days), as_of)
    )
