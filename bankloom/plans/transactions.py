"""Plans for the transaction feed: change history, spending analytics and transaction matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankloom.analytics import history, matching, spending
from bankloom.analytics.files import unpivot_counts
from bankloom.analytics.transactions import filter_date_window
from bankloom.functions.times import LOOK_BACK_DAYS, list_month_ends
from bankloom.operators.normalize import flatten_categories
from bankloom.operators.versions import latest
from bankloom.plans.merging import asset_transactions
from bankloom.plans.support import (
    PERIOD_END,
    PERIOD_START,
    PlanOutput,
    read_current_transactions,
)
from bankloom.sources.raw_tables import read_raw


def transactions_in_window(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return the current transactions within the lookback window."""
    return filter_date_window(
        read_current_transactions(spark, data_dir), as_of, days
    ).select(
        "transaction_id",
        "account_id",
        "date",
        "amount",
        "iso_currency_code",
        "name",
        "pending",
    )


def count_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and accounts after deduplicating overlapping fetches."""
    transactions = read_current_transactions(spark, data_dir)
    return unpivot_counts(
        transactions.selectExpr(
            "count(*) AS n_transactions", "count(DISTINCT account_id) AS n_accounts"
        )
    )


def compact_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store and return each transaction's change history with validity periods, omitting unchanged versions."""
    changes = history.build_change_history(
        read_raw(spark, data_dir, "fetched_transactions")
    )
    return PlanOutput(spark, output).publish("transaction_versions", changes)


def snapshot_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed, changed and unchanged transactions in each fetch."""
    return history.count_changes_between_fetches(
        read_raw(spark, data_dir, "fetched_transactions")
    )


def transactions_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute point-in-time account totals at each month end to explain restatements."""
    return history.compute_point_in_time_totals(
        read_raw(spark, data_dir, "fetched_transactions"), list_month_ends(start, end)
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly inflow, outflow and cumulative net flow."""
    return spending.compute_monthly_cash_flow(
        read_current_transactions(spark, data_dir)
    )


def category_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending per currency over the category hierarchy, with subtotals."""
    categories = flatten_categories(
        latest(read_raw(spark, data_dir, "fetched_categories"), ["category_id"])
    )
    return spending.aggregate_spend_by_category(
        read_current_transactions(spark, data_dir), categories
    )


def top_merchants(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return each account's top ``n`` merchants by spend."""
    return spending.rank_merchants(read_current_transactions(spark, data_dir), n)


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily spending with rolling 7-day and 30-day totals."""
    return spending.compute_rolling_spend(read_current_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of purchase amounts per category and currency."""
    return spending.estimate_amount_quantiles(
        read_current_transactions(spark, data_dir)
    )


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending hold to the posted transaction that replaced it, if any."""
    return matching.match_holds_to_postings(read_current_transactions(spark, data_dir))


def pending_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transaction back through renewed holds to its original authorisation."""
    return matching.trace_hold_chains(read_current_transactions(spark, data_dir))


def internal_transfers(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Match both legs of transfers between a login's own accounts, which are neither spending nor income."""
    return matching.find_transfer_pairs(
        read_current_transactions(spark, data_dir), max_days
    )


def duplicate_charges(
    spark: SparkSession, data_dir: str, *, max_days: int = 2
) -> DataFrame:
    """Find charges that duplicate an earlier charge on the same account within ``max_days``."""
    return matching.find_duplicate_charges(
        read_current_transactions(spark, data_dir), max_days
    )


def match_statements(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Match each card statement line to the most likely provider transaction."""
    statements = read_raw(spark, data_dir, "card_statements")
    return matching.match_statement_lines(
        statements, read_current_transactions(spark, data_dir), max_days
    )


def reconcile_asset_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deduplicated asset report transactions against the current transaction feed."""
    return matching.reconcile_report_transactions(
        asset_transactions(spark, data_dir), read_current_transactions(spark, data_dir)
    )
