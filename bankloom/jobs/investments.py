"""Fetch and land holdings and trades, and read them back directly from the landing area."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.investments import HOLDINGS, TRADES, Documents
from bankloom.jobs.refresh import IMPORT_KEY, REPLIES, fetch_and_land, report_failures
from bankloom.sources.provider import Provider
from bankloom.sources.snapshots import LandingArea
from bankloom.sources.warehouse import Warehouse

INVESTMENT_KINDS = (HOLDINGS, TRADES)
# Trades are paginated here. A separate feed prevents a single-page snapshot from being mistaken for a complete fetch.
INVESTMENT_REPLIES = replace(REPLIES, name="investment_replies", paged_kinds=(TRADES,))


def refresh_investments(
    warehouse: Warehouse,
    provider: Provider,
    logins: DataFrame,
    schedule: DataFrame,
    landing: LandingArea,
) -> None:
    """Run the scheduled investment fetches that have not landed yet, land the raw responses, and report failures."""
    fetch_and_land(
        provider,
        logins,
        schedule.filter(F.col("kind").isin(*INVESTMENT_KINDS)),
        landing,
        INVESTMENT_REPLIES,
    )
    with warehouse.run() as run:
        report_failures(run, landing, logins, INVESTMENT_REPLIES)


def read_landed_documents(landing: LandingArea, kind: str) -> Documents:
    """Read the landed fetches of one kind, ordered by fetch time and login. Each fetch's pages form one document."""
    pages = landing.read(INVESTMENT_REPLIES, kind=kind).filter("body IS NOT NULL")
    keyed_pages = pages.selectExpr(
        "*", f"{IMPORT_KEY} AS file_path", "page_offset AS first_pos"
    )
    return Documents(keyed_pages, ("fetched_at", "token_id", "file_path"))
