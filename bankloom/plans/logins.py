"""Plans for bank logins and their institutions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankloom.analytics import logins
from bankloom.operators.logins import at_bank, linked
from bankloom.plans.support import PERIOD_END
from bankloom.sources.raw_tables import read_raw


def select_logins(
    spark: SparkSession, data_dir: str, *, search_text: str = "credit"
) -> DataFrame:
    """Return the logins to refresh: those with an access token and a bank name containing ``search_text``."""
    matching_logins = at_bank(
        linked(read_raw(spark, data_dir, "bank_logins")), search_text
    )
    return matching_logins.select("token_id", "access_token", "bank_name", "bank_id")


def lookup_institutions(
    spark: SparkSession, data_dir: str, *, country: str = "CA"
) -> DataFrame:
    """Enrich each login with its institution name, looked up by institution ID."""
    institutions = read_raw(spark, data_dir, "institutions")
    return logins.with_institution(
        read_raw(spark, data_dir, "bank_logins"), institutions, country
    )


def search_institutions(
    spark: SparkSession, data_dir: str, *, country: str = "CA"
) -> DataFrame:
    """Find the institution that best matches each login's user-entered bank name."""
    institutions = read_raw(spark, data_dir, "institutions")
    return logins.match_institutions(
        read_raw(spark, data_dir, "bank_logins"), institutions, country
    )


def login_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute data freshness per login and feed to identify broken bank connections."""
    feeds = {
        feed: read_raw(spark, data_dir, f"fetched_{feed}")
        for feed in ("accounts", "transactions", "credit", "series")
    }
    return logins.compute_feed_freshness(
        read_raw(spark, data_dir, "bank_logins"), feeds, as_of
    )


def linked_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logins into households based on their joint accounts."""
    return logins.group_households(read_raw(spark, data_dir, "fetched_accounts"))


def approx_bank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of transactions and accounts, per bank and overall."""
    transactions = read_raw(spark, data_dir, "fetched_transactions")
    return logins.estimate_distinct_counts_by_bank(
        transactions, read_raw(spark, data_dir, "bank_logins")
    )
