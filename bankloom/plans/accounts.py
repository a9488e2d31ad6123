"""Plans for balances, credit cards and recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankloom.analytics import balances, credit, recurring
from bankloom.functions.times import list_month_ends
from bankloom.plans.support import (
    PERIOD_END,
    PERIOD_START,
    PlanOutput,
    read_current_transactions,
)
from bankloom.sources.raw_tables import read_raw


def daily_balances(
    spark: SparkSession, data_dir: str, *, days: int = balances.REPORT_DAYS
) -> DataFrame:
    """Reconstruct each account's end-of-day balances from its latest balance, covering two years by default."""
    accounts = read_raw(spark, data_dir, "fetched_accounts")
    return balances.compute_daily_balances(
        accounts, read_current_transactions(spark, data_dir), days
    )


def balance_at_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the last balance known before its date and flag charges above the available funds."""
    return balances.with_prior_balance(
        read_current_transactions(spark, data_dir),
        read_raw(spark, data_dir, "fetched_accounts"),
    )


def monthly_net_worth(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute month-end assets, debts and net worth for each login."""
    return balances.net_worth(
        read_raw(spark, data_dir, "fetched_accounts"), list_month_ends(start, end)
    )


def asset_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average balance, minimum balance and overdrawn days from overlapping asset reports."""
    return balances.aggregate_monthly_balances(
        read_raw(spark, data_dir, "asset_reports")
    )


def credit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilisation and interest cost for each card."""
    cards = read_raw(spark, data_dir, "fetched_credit")
    accounts = read_raw(spark, data_dir, "fetched_accounts")
    return credit.compute_card_utilisation(cards, accounts)


def overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each card was continuously overdue."""
    return credit.find_overdue_periods(read_raw(spark, data_dir, "fetched_credit"))


def detect_recurring(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Detect recurring payments and income, and publish the transactions that belong to each series."""
    detected = recurring.detect_series(
        read_current_transactions(spark, data_dir), as_of
    )
    PlanOutput(spark, output).publish("detected_series_members", detected.members)
    return detected.series


def upcoming_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 9, 30),
) -> DataFrame:
    """Forecast due dates and amounts for active recurring series between ``start`` and ``end``."""
    return recurring.project_due_dates(
        read_raw(spark, data_dir, "fetched_series"), start, end
    )


def series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each series' drift from its first version, which is the one retained on load."""
    return recurring.compute_series_drift(
        read_raw(spark, data_dir, "fetched_series"),
        read_current_transactions(spark, data_dir),
    )
