"""Detect and project recurring payments and income, and audit the provider's recurring series."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.analytics.transactions import merchant_key, posted
from bankloom.functions.money import TOTAL_TYPE, total
from bankloom.operators.versions import latest
from bankloom.schema.documents import MONEY_TYPE
from bankloom.schema.raw import FETCH_ORDER
from bankloom.scratch import materialize

# Inclusive range of the median gap between payments, in days, for each frequency.
FREQUENCY_GAPS = {
    "WEEKLY": (6, 8),
    "BIWEEKLY": (12, 16),
    "MONTHLY": (27, 33),
    "ANNUALLY": (350, 380),
}
# Interval between consecutive due dates, as (months, days).
FREQUENCY_STEPS = {
    "WEEKLY": (0, 7),
    "BIWEEKLY": (0, 14),
    "MONTHLY": (1, 0),
    "ANNUALLY": (12, 0),
}
MIN_PAYMENT_DATES = 3

_SERIES_KEY = ("direction", "stream_id")


class DetectedSeries(NamedTuple):
    series: DataFrame
    members: DataFrame


def detect_series(transactions: DataFrame, as_of: date) -> DetectedSeries:
    """Detect payments that recur at a regular interval, per account, direction and merchant.

    Gaps are computed on daily aggregates, so each window partition has at most one row per day. A series is
    active until ``as_of`` is more than two median gaps after its last payment.
    """
    group_keys = ["account_id", "direction", "merchant_key"]
    payments = materialize(
        posted(transactions)
        .withColumns(
            {
                "direction": F.expr("IF(amount > 0, 'OUTFLOW', 'INFLOW')"),
                "merchant_key": merchant_key(),
            }
        )
        .filter("date IS NOT NULL AND amount != 0 AND merchant_key != ''")
        .select(*group_keys, "transaction_id", "date", "amount")
    )
    daily_totals = payments.groupBy(*group_keys, "date").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(amount) AS amount"),
        F.expr("max_by(amount, transaction_id) AS last_amount"),
    )
    gap_days = F.datediff(
        "date", F.lag("date").over(Window.partitionBy(*group_keys).orderBy("date"))
    )
    frequency_cases = " ".join(
        f"WHEN median_gap BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in FREQUENCY_GAPS.items()
    )
    series = materialize(
        daily_totals.withColumn("gap", gap_days)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_dates"),
            F.expr("median(gap) AS median_gap"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("sum(n) AS n_transactions"),
            F.expr(
                f"CAST(CAST(sum(amount) AS {TOTAL_TYPE}) / sum(n) AS {MONEY_TYPE.sql}) AS average_amount"
            ),
            F.expr("max_by(last_amount, date) AS last_amount"),
        )
        .filter(f"n_dates >= {MIN_PAYMENT_DATES}")
        .selectExpr(
            *group_keys,
            "md5(md5(account_id) || md5(direction) || md5(merchant_key)) AS stream_id",
            f"CASE {frequency_cases} END AS frequency",
            "first_date",
            "last_date",
            "n_transactions",
            "average_amount",
            "last_amount",
            f"datediff(DATE '{as_of}', last_date) <= 2 * median_gap AS is_active",
        )
        .filter("frequency IS NOT NULL")
    )
    return DetectedSeries(
        series, payments.join(series, group_keys).select(*_SERIES_KEY, "transaction_id")
    )


def project_due_dates(series: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Project the due dates of active series within a date range, each offset from the series' last payment."""
    step_entries = ", ".join(
        f"'{name}', struct({months} AS months, {days} AS days)"
        for name, (months, days) in FREQUENCY_STEPS.items()
    )

    def count_steps_sql(day: date) -> str:
        month_steps = f"floor(months_between(DATE '{day}', last_date)) DIV step.months"
        return f"int(IF(step.months > 0, {month_steps}, datediff(DATE '{day}', last_date) DIV step.days))"

    offsets = f"sequence(greatest({count_steps_sql(start_date)}, 1), greatest({count_steps_sql(end_date)} + 1, 1))"
    return (
        latest(series, _SERIES_KEY)
        .filter("is_active AND last_date IS NOT NULL")
        .selectExpr("*", f"map({step_entries})[frequency] AS step")
        .filter("step IS NOT NULL")
        .selectExpr("*", f"explode({offsets}) AS k")
        .selectExpr(
            *_SERIES_KEY,
            "add_months(last_date, k * step.months) + k * step.days AS due_date",
            "account_id",
            "merchant_name",
            "frequency",
            "coalesce(average_amount.amount, last_amount.amount) AS expected_amount",
        )
        .filter(F.col("due_date").between(start_date, end_date))
    )


def compute_series_drift(series: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each series' first version (the one the loader keeps) with its latest version and the transactions."""
    version_sql = "struct(coalesce(array_distinct(array_compact(transaction_ids)), array()) AS ids, last_amount.amount)"
    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    members = (
        series.groupBy(*_SERIES_KEY)
        .agg(
            F.expr(f"min_by({version_sql}, {sort_key}) AS first"),
            F.expr(f"max_by({version_sql}, {sort_key}) AS last"),
        )
        .selectExpr(
            *_SERIES_KEY,
            "bigint(size(first.ids)) AS n_first",
            "bigint(size(last.ids)) AS n_latest",
            "bigint(size(array_except(last.ids, first.ids))) AS n_missed",
            "last.amount - first.amount AS price_change",
            "last.ids",
        )
        .selectExpr("* EXCEPT (ids)", "explode_outer(ids) AS transaction_id")
    )
    count_columns = ("n_first", "n_latest", "n_missed")
    return (
        members.join(
            transactions.selectExpr("transaction_id", "amount", "true AS is_known"),
            "transaction_id",
            "left",
        )
        .groupBy(*_SERIES_KEY, *count_columns, "price_change")
        .agg(
            F.expr("count(transaction_id) - count(is_known) AS n_unknown"),
            total("amount").alias("member_total"),
        )
        .select(
            *_SERIES_KEY, *count_columns, "n_unknown", "member_total", "price_change"
        )
    )
