"""Spending analytics. Rows are aggregated before window functions run, so high-volume accounts stay cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.analytics.transactions import (
    PRIMARY_CATEGORY,
    merchant_key,
    posted,
    filter_purchases,
)
from bankloom.functions.money import TOTAL_TYPE, total
from bankloom.operators.versions import top_n_per_key

NO_CATEGORY = "(none)"
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_ACCOUNT_CURRENCY_KEY = ("account_id", "iso_currency_code")


def compute_monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow, net flow and cumulative net flow per account, currency and month."""
    monthly_totals = (
        posted(transactions)
        .filter("date IS NOT NULL AND amount IS NOT NULL")
        .groupBy(*_ACCOUNT_CURRENCY_KEY, F.expr("trunc(date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS n_transactions"),
            total(F.expr("greatest(-amount, 0)")).alias("money_in"),
            total(F.expr("greatest(amount, 0)")).alias("money_out"),
            total(F.expr("-amount")).alias("net_flow"),
        )
    )
    cumulative_window = Window.partitionBy(*_ACCOUNT_CURRENCY_KEY).orderBy("month")
    return monthly_totals.withColumn(
        "running_net", F.sum("net_flow").over(cumulative_window).cast(TOTAL_TYPE)
    )


def aggregate_spend_by_category(
    transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up spending per currency, with subtotals at every ``depth`` of the flattened ``categories`` hierarchy."""
    levels = ("level1", "level2", "level3")
    account_totals = (
        filter_purchases(transactions)
        .groupBy(*_ACCOUNT_CURRENCY_KEY, "category_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(amount) AS amount"))
        .join(categories, "category_id", "left")
        .selectExpr(
            "*",
            *(
                f"coalesce(hierarchy_{level}, '{NO_CATEGORY}') AS {level}"
                for level in levels
            ),
        )
    )
    grouping_sets = [
        ("iso_currency_code", *levels[:depth]) for depth in range(len(levels) + 1)
    ]
    return (
        account_totals.groupingSets(grouping_sets, "iso_currency_code", *levels)
        .agg(
            F.expr("sum(n) AS n_transactions"),
            F.expr("count(DISTINCT account_id) AS n_accounts"),
            total("amount").alias("spend"),
        )
        .withColumn("depth", F.size(F.array_compact(F.array(*levels))))
        .select(
            "iso_currency_code",
            "depth",
            *levels,
            "n_transactions",
            "n_accounts",
            "spend",
        )
    )


def rank_merchants(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` merchants by spend per account and currency, with their share of total spend."""
    merchants = (
        filter_purchases(transactions)
        .groupBy(*_ACCOUNT_CURRENCY_KEY, merchant_key().alias("merchant_key"))
        .agg(total("amount").alias("spend"), F.expr("count(*) AS n_transactions"))
        .withColumn("wallet", F.struct(*_ACCOUNT_CURRENCY_KEY))
    )
    totals = merchants.groupBy("wallet").agg(F.expr("sum(spend) AS all_spend"))
    # Sort unnamed merchants last and filter them after ranking, so both branches reuse the same shuffle.
    is_unnamed = F.expr("coalesce(merchant_key, '') = ''")
    ranked = top_n_per_key(
        merchants,
        ["wallet"],
        [is_unnamed, F.desc("spend"), "merchant_key"],
        n,
        "spend_rank",
    )
    return (
        ranked.filter(~is_unnamed)
        .join(totals, "wallet")
        .selectExpr(
            *_ACCOUNT_CURRENCY_KEY,
            "spend_rank",
            "merchant_key",
            "spend",
            "n_transactions",
            "double(spend) / double(all_spend) AS share",
        )
    )


def compute_rolling_spend(transactions: DataFrame) -> DataFrame:
    """Compute daily spend per account and currency, with rolling metrics over the trailing 7 and 30 calendar days."""
    daily_totals = (
        filter_purchases(transactions)
        .filter("date IS NOT NULL")
        .groupBy(*_ACCOUNT_CURRENCY_KEY, "date")
        .agg(
            total("amount").alias("day_spend"),
            F.expr("count(*) AS n"),
            F.expr("max(amount) AS largest"),
        )
    )
    base_window = Window.partitionBy(*_ACCOUNT_CURRENCY_KEY).orderBy("day_no")
    window_7d = base_window.rangeBetween(-6, 0)
    window_30d = base_window.rangeBetween(-29, 0)
    return daily_totals.withColumn("day_no", F.unix_date("date")).select(
        *_ACCOUNT_CURRENCY_KEY,
        "date",
        "day_spend",
        F.sum("day_spend").over(window_7d).cast(TOTAL_TYPE).alias("spend_7d"),
        F.sum("day_spend").over(window_30d).cast(TOTAL_TYPE).alias("spend_30d"),
        F.sum("n").over(window_30d).alias("n_30d"),
        F.max("largest").over(window_30d).alias("largest_30d"),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per category and currency, using mergeable sketches."""
    return (
        filter_purchases(transactions)
        .groupBy(F.expr(f"{PRIMARY_CATEGORY} AS primary_category"), "iso_currency_code")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("min(amount) AS min_amount"),
            F.expr("max(amount) AS max_amount"),
            F.expr(
                f"percentile_approx(amount, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
            ),
        )
        .selectExpr(
            "primary_category",
            "iso_currency_code",
            "n_transactions",
            "min_amount",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_amount",
        )
    )
