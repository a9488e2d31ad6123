"""Account balances over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.analytics.transactions import posted
from bankloom.operators import normalize
from bankloom.operators.date_joins import as_of_join
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.versions import latest, latest_as_of
from bankloom.schema.documents import MONEY_TYPE

# An asset report covers two years.
REPORT_DAYS = 731

# For these account types, the current balance is the amount owed.
_IS_DEBT = "type IN ('credit', 'loan')"
_BALANCE_TOTAL_TYPE = "DECIMAL(25,2)"


def compute_daily_balances(
    accounts: DataFrame, transactions: DataFrame, days: int = REPORT_DAYS
) -> DataFrame:
    """Reconstruct ``days`` daily balances per account by reversing posted transactions from its latest balance.

    The running sum covers only days with transactions. The remaining days are filled in afterwards,
    so the large output is never shuffled.
    """
    latest_balances = latest(
        accounts.filter("balances.current IS NOT NULL"), ["account_id"]
    ).selectExpr(
        "account_id",
        "balances.current",
        f"IF({_IS_DEBT}, -1, 1) AS sign",
        f"to_date(fetched_at) - {days - 1} AS first_day",
        "to_date(fetched_at) AS last_day",
    )
    daily_changes = (
        posted(transactions)
        .groupBy("account_id", "date")
        .agg(F.expr("sum(amount) AS amount"))
        .join(latest_balances, "account_id")
        .filter("date > first_day AND date <= last_day")
        .unionByName(
            latest_balances.selectExpr("*", "last_day + 1 AS date", "0 AS amount")
        )
    )
    desc_window = Window.partitionBy("account_id").orderBy(F.desc("date"))
    return (
        daily_changes.withColumns(
            {
                "later": F.sum("amount").over(desc_window),
                "since": F.lead("date").over(desc_window),
            }
        )
        .withColumn(
            "balance", F.expr(f"CAST(current + sign * later AS {_BALANCE_TOTAL_TYPE})")
        )
        .selectExpr(
            "account_id",
            "explode(sequence(coalesce(since, first_day), date - 1)) AS date",
            "balance",
        )
    )


def with_prior_balance(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the latest balance fetched before each transaction's date, and flag amounts over the available balance."""
    snapshots = latest(
        accounts.selectExpr("*", "to_date(fetched_at) + 1 AS known_from"),
        ["account_id", "known_from"],
    ).selectExpr(
        "account_id",
        "known_from",
        "fetched_at AS balance_fetched_at",
        "balances.current AS current_balance",
        "balances.available AS available_balance",
    )
    events = transactions.select("transaction_id", "account_id", "date", "amount")
    exceeds_available_sql = (
        "IF(available_balance IS NULL, NULL, amount > greatest(available_balance, 0))"
    )
    joined = as_of_join(events, "date", snapshots, "known_from", ["account_id"])
    return joined.drop("known_from").withColumn(
        "exceeds_available", F.expr(exceeds_available_sql)
    )


def net_worth(accounts: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Sum assets and debts per login and currency, using each account's latest balance as of each month end."""
    balances = accounts.filter("balances.current IS NOT NULL").selectExpr(
        "*",
        "balances.iso_currency_code",
        f"IF({_IS_DEBT}, 0, balances.current) AS asset",
        f"IF({_IS_DEBT}, balances.current, 0) AS debt",
    )
    value_cols = ["token_id", "iso_currency_code", "asset", "debt"]
    return (
        latest_as_of(balances, ["account_id"], value_cols, "fetched_at", month_ends)
        .groupBy(F.expr("as_of AS month_end"), "token_id", "iso_currency_code")
        .agg(
            F.expr("count(*) AS n_accounts"),
            F.expr(f"CAST(sum(asset) AS {_BALANCE_TOTAL_TYPE}) AS assets"),
            F.expr(f"CAST(sum(debt) AS {_BALANCE_TOTAL_TYPE}) AS debts"),
            F.expr(f"CAST(sum(asset - debt) AS {_BALANCE_TOTAL_TYPE}) AS net_worth"),
        )
    )


def aggregate_monthly_balances(reports: DataFrame) -> DataFrame:
    """Aggregate asset report balances by account and month, using the latest report for overlapping days."""
    order_sql = ", ".join(("fetched_at", "fetch_id", *normalize.ENTRY_POSITION))
    daily_balances = (
        normalize.explode_asset_balances(repartition_if_needed(reports))
        .dropna(subset=["account_id", "date", "balance"])
        .groupBy("account_id", "date")
        .agg(
            F.expr(f"max_by(balance, struct({order_sql})) AS balance"),
            F.expr("min(balance) != max(balance) AS is_disputed"),
        )
    )
    return daily_balances.groupBy(
        "account_id", F.expr("trunc(date, 'month') AS month")
    ).agg(
        F.expr("count(*) AS n_days"),
        F.expr(f"CAST(sum(balance) / count(*) AS {MONEY_TYPE.sql}) AS average_balance"),
        F.expr("min(balance) AS lowest_balance"),
        F.expr("max_by(balance, date) AS closing_balance"),
        F.expr("count_if(balance < 0) AS n_negative_days"),
        F.expr("count_if(is_disputed) AS n_disputed_days"),
    )
