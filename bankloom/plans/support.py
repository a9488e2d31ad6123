"""Shared plan utilities: output locations, default dates and SQL specifications."""

from __future__ import annotations

import logging
import uuid
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from bankloom.analytics.transactions import get_latest_transactions
from bankloom.functions.times import utc_now
from bankloom.schema.tables import Table
from bankloom.scratch import new_scratch_path
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.snapshots import LandingArea
from bankloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Default reporting period for plans.
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 6, 30)


class PlanOutput:
    """Output locations for a plan's tables and files."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = folder or new_scratch_path(spark, "output")
        self.landing = LandingArea(spark, f"{self.folder}/landing")
        self.inbox = f"{self.folder}/inbox"
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")

    def new_folder(self, subdir: str) -> str:
        """Return a unique path for per-run artifacts such as reports and models."""
        return f"{self.folder}/{subdir}/{utc_now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    def publish(self, table: Table | str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. If ``table`` is a name, use the schema of ``df``."""
        if isinstance(table, str):
            table = Table(table, dict(df.dtypes))
        with self.warehouse.run() as run:
            run.overwrite(table, df)
        return self.warehouse.read(table)

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write a single row of metrics to a table and log it."""
        stored_metrics = self.publish(name, metrics)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", name, stored_metrics.first().asDict())


def read_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each fetched transaction."""
    return get_latest_transactions(read_raw(spark, data_dir, "fetched_transactions"))


def load_sql_specifications() -> dict[str, str]:
    """Map each plan name to its equivalent DuckDB query, which reads views named after the raw tables."""
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
