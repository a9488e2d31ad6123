"""Strictly typed accessors for JSON in variant columns. Values are never coerced between JSON types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the type names that ``schema_of_variant`` returns for JSON numbers.
NUMBER_TYPES = "^(BIGINT|DECIMAL|DOUBLE)"


def json_at(value: Column | str, path: str) -> Column:
    """Return the variant at ``path``, or SQL null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def _get_typed_value(
    value: Column | str, path: str, type_pattern: str, sql_type: str
) -> Column:
    is_expected_type = F.regexp_like(
        F.schema_of_variant(json_at(value, path)), F.lit(type_pattern)
    )
    return F.when(is_expected_type, F.try_variant_get(value, path, sql_type))


def json_text(value: Column | str, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    return _get_typed_value(value, path, "^STRING", "STRING")


def json_number(value: Column | str, path: str, sql_type: str) -> Column:
    """Return the value at ``path`` if it is a JSON number that fits ``sql_type``, otherwise null."""
    return _get_typed_value(value, path, NUMBER_TYPES, sql_type)


def json_integer(value: Column | str, path: str) -> Column:
    """Return the value at ``path`` if it is an integer literal, otherwise null."""
    return _get_typed_value(value, path, "^BIGINT", "BIGINT")
