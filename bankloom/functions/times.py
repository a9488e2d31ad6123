"""Helpers for dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default lookback period for fetching and reporting transactions.
LOOK_BACK_DAYS = 1825

# JSON writer options that preserve nulls and use ISO 8601 for dates and timestamps, including nested fields.
ISO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def time_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_iso_json(value: Column) -> Column:
    """Serialize a struct or array to JSON, preserving nulls and formatting dates and timestamps as ISO 8601."""
    return F.to_json(value, ISO_JSON_OPTIONS)


def list_month_ends(start_date: date, end_date: date) -> list[date]:
    """Return every month-end date from the month of ``start_date`` through the month of ``end_date``."""
    month_ends = []
    month_start = start_date.replace(day=1)
    while month_start <= end_date:
        month_ends.append(
            month_start.replace(
                day=calendar.monthrange(month_start.year, month_start.month)[1]
            )
        )
        month_start = month_ends[-1] + timedelta(days=1)
    return month_ends
