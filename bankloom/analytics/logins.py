"""Reports on bank logins: institution matching, household grouping and data freshness."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import lower_trim
from bankloom.operators.graphs import connected_components
from bankloom.operators.lookup import lookup
from bankloom.operators.text_joins import containment_join
from bankloom.scratch import materialize

STALE_AFTER_DAYS = 30
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and are nearly exact for small counts.
HLL_LG_CONFIG_K = 14


def with_institution(
    logins: DataFrame, institutions: DataFrame, country: str
) -> DataFrame:
    """Look up each login's institution name by ``bank_id`` within ``country``; ``status`` explains missing names."""
    institution_names = institutions.groupBy(F.expr("institution_id AS bank_id")).agg(
        F.max(F.when(F.col("country_code") == country, F.col("name"))).alias(
            "institution_name"
        ),
        F.expr("true AS is_listed"),
    )
    return lookup(logins, institution_names, ["bank_id"], "left").selectExpr(
        "token_id",
        "bank_id",
        "bank_name",
        "institution_name",
        """CASE WHEN bank_id IS NULL THEN 'no_id'
                WHEN institution_name IS NOT NULL THEN 'found'
                WHEN is_listed THEN 'other_country'
                ELSE 'unknown' END AS status""",
    )


def match_institutions(
    logins: DataFrame, institutions: DataFrame, country: str
) -> DataFrame:
    """Match free-text bank names to institutions in ``country``, preferring exact, then prefix, then substring.

    Ties are broken by shortest name, then lowest id. Each distinct search text is looked up once.
    """
    searches = logins.withColumn("search_text", lower_trim("bank_name"))
    candidates = institutions.filter(F.col("country_code") == country).withColumn(
        "listed_name", lower_trim("name")
    )
    rank_sql = "CASE WHEN listed_name = search_text THEN 0 WHEN startswith(listed_name, search_text) THEN 1 ELSE 2 END"
    best_matches = (
        containment_join(
            candidates,
            "listed_name",
            searches.select("search_text").distinct(),
            "search_text",
        )
        .groupBy("search_text")
        .agg(
            F.expr(
                f"min(struct({rank_sql} AS closeness, length(listed_name), institution_id, name)) AS best"
            ),
            F.expr("count(*) AS n"),
        )
    )
    return lookup(searches, best_matches, ["search_text"], "left").selectExpr(
        "token_id",
        "bank_name",
        "best.institution_id",
        "best.name AS institution_name",
        "get(array('exact', 'prefix', 'substring'), best.closeness) AS match_type",
        "coalesce(n, 0) AS n_matches",
    )


def compute_feed_freshness(
    logins: DataFrame, feeds: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return each login's latest fetch time per feed as ``last_<feed>_at``, using rows received by ``as_of``.

    Staleness is determined by the ``transactions`` feed.
    """
    fetches = (
        df.filter(f"received_at < DATE '{as_of}' + 1").selectExpr(
            "token_id", "fetched_at", f"'{feed}' AS feed"
        )
        for feed, df in feeds.items()
    )
    latest_fetches = (
        reduce(DataFrame.unionByName, fetches)
        .groupBy("token_id")
        .agg(
            *(
                F.expr(
                    f"max(fetched_at) FILTER (WHERE feed = '{feed}') AS last_{feed}_at"
                )
                for feed in feeds
            )
        )
    )
    return (
        logins.select("token_id", "bank_name")
        .join(latest_fetches, "token_id", "left")
        .selectExpr(
            "*",
            f"datediff(DATE '{as_of}', to_date(last_transactions_at)) AS days_behind",
        )
        .selectExpr(
            "*", f"coalesce(days_behind > {STALE_AFTER_DAYS}, true) AS is_stale"
        )
    )


def group_households(accounts: DataFrame) -> DataFrame:
    """Group logins that are connected through joint accounts, and count each household's accounts."""
    login_accounts = materialize(accounts.select("token_id", "account_id").distinct())
    members = materialize(
        connected_components(
            login_accounts, "token_id", "account_id"
        ).withColumnRenamed("component", "household_id")
    )
    account_counts = (
        login_accounts.groupBy("account_id")
        .agg(F.expr("min(token_id) AS token_id"), F.expr("count(*) > 1 AS is_joint"))
        .join(members, "token_id")
        .groupBy("household_id")
        .agg(
            F.expr("count(*) AS n_accounts"),
            F.expr("count_if(is_joint) AS n_joint_accounts"),
        )
    )
    sizes = (
        members.groupBy("household_id")
        .agg(F.expr("count(*) AS n_logins"))
        .join(account_counts, "household_id")
    )
    return lookup(members, sizes, ["household_id"]).select(
        "token_id", "household_id", "n_logins", "n_accounts", "n_joint_accounts"
    )


def estimate_distinct_counts_by_bank(
    fetched_transactions: DataFrame, logins: DataFrame
) -> DataFrame:
    """Estimate distinct transactions and accounts per bank, merging the HyperLogLog sketches for the total row."""
    sketches = materialize(
        fetched_transactions.join(
            logins.select("token_id", "bank_id"), "token_id", "left"
        )
        .groupBy("bank_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            # Hash the ids first because the sketch ignores empty strings.
            F.expr(
                f"hll_sketch_agg(xxhash64(transaction_id), {HLL_LG_CONFIG_K}) AS transactions"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(account_id), {HLL_LG_CONFIG_K}) AS accounts"
            ),
        )
    )
    grand_total = sketches.selectExpr(
        "true AS is_total",
        "CAST(NULL AS STRING) AS bank_id",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "hll_union_agg(transactions, true) AS transactions",
        "hll_union_agg(accounts, true) AS accounts",
    )
    return grand_total.unionByName(
        sketches.selectExpr("*", "false AS is_total")
    ).selectExpr(
        "is_total",
        "bank_id",
        "n_rows",
        "hll_sketch_estimate(transactions) AS approx_transactions",
        "hll_sketch_estimate(accounts) AS approx_accounts",
    )
