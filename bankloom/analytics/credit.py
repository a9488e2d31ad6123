"""Credit card utilisation, interest and overdue periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.money import total
from bankloom.operators.versions import latest, collapse_unchanged_versions


def compute_card_utilisation(credit: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each card's utilisation, balance-weighted APR and interest charged from its latest snapshot."""
    weight_sql = "IF(apr_percentage IS NOT NULL AND balance_subject_to_apr > 0, balance_subject_to_apr, NULL)"
    cards = (
        latest(credit.filter("account_id IS NOT NULL"), ["account_id"])
        .selectExpr("*", "inline_outer(aprs)")
        .groupBy("account_id", "is_overdue", "last_statement_balance")
        .agg(
            F.expr(
                f"double(sum(apr_percentage * {weight_sql})) / double(sum({weight_sql})) AS weighted_apr"
            ),
            total("interest_charge_amount").alias("interest_charged"),
        )
    )
    limits = latest(accounts, ["account_id"]).selectExpr(
        "account_id",
        "balances.current AS current_balance",
        "balances.`limit` AS balance_limit",
    )
    return cards.join(limits, "account_id", "left").selectExpr(
        "account_id",
        "is_overdue",
        "last_statement_balance",
        "current_balance",
        "balance_limit",
        "IF(balance_limit > 0, double(current_balance) / double(balance_limit), NULL) AS utilisation",
        "weighted_apr",
        "interest_charged",
    )


def find_overdue_periods(credit: DataFrame) -> DataFrame:
    """Return one row per run of consecutive overdue snapshots of a card, with the fetch time that ended it."""
    snapshots = credit.dropna(subset=["account_id", "is_overdue"])
    peak_balance = F.expr("max(last_statement_balance) AS peak_balance")
    # Overdue and non-overdue periods alternate, so halving period_no numbers the overdue ones.
    return (
        collapse_unchanged_versions(
            snapshots, ["account_id"], ["is_overdue"], peak_balance
        )
        .filter("is_overdue")
        .selectExpr(
            "account_id",
            "(period_no + 1) DIV 2 AS spell_no",
            "valid_from AS started_at",
            "last_seen_at",
            "valid_to AS cured_at",
            "n_rows AS n_snapshots",
            "peak_balance",
        )
    )
