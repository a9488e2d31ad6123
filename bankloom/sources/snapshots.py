"""A JSON Lines landing area that can be filtered by kind, bank and fetch time.

The layout is ``delivery=<feed>-<id>/kind=<kind>/month=<yyyy-MM>/bank_group=<i>-of-<n>/``. Bank names are
free text and fetch times are nearly unique, so partitioning by them would create one tiny file per fetch.
Instead both are stored as regular columns and used as sort keys, and reads prune partitions by
month and by a hash bucket of the bank.

JSON repeats every field in every row, making it about thirty times larger than the same data in Parquet. Deliveries
from large input files are therefore gzipped. Others are uncompressed, and readers handle both transparently.

Each delivery has a narrow Parquet index of its rows, which jobs use to check what has already landed.
A delivery is visible only once it has a commit marker in ``_committed``, so an interrupted run exposes no partial data.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.times import ISO_JSON_OPTIONS, time_literal
from bankloom.operators.input_size import count_input_files, is_small_input
from bankloom.schema.shapes import to_ddl
from bankloom.sources.filesystem import Folder, empty_dataframe

NUM_BANK_BUCKETS = 4
_PARTITION_COLUMNS = ("kind", "month", "bank_group")


@dataclass(frozen=True, eq=False)
class Feed:
    """A landed dataset: its ``fields`` in addition to kind, bank and time, and its sort ``order`` within a fetch."""

    name: str
    fields: dict[str, str]
    order: tuple[str, ...]
    indexed: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        return {
            "kind": "STRING",
            "bank": "STRING",
            "fetched_at": "TIMESTAMP_NTZ",
            **self.fields,
        }


class LandingArea:
    """Stores deliveries under a root directory. Filtering by bank scans one of ``bank_groups`` buckets per month."""

    def __init__(
        self, spark: SparkSession, root: str, bank_groups: int = NUM_BANK_BUCKETS
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bank_groups = bank_groups
        self._committed = Folder(spark, f"{self.root}/_committed")

    def deliveries(self, feed: Feed) -> list[str]:
        return [
            name
            for name in self._committed.names()
            if name.rpartition("-")[0] == feed.name
        ]

    def index(self, feed: Feed) -> DataFrame:
        """Return the ``indexed`` fields and the ``delivery`` of every landed row."""
        columns = {name: feed.columns[name] for name in feed.indexed} | {
            "delivery": "STRING"
        }
        paths = [f"{self.root}/_index/{delivery}" for delivery in self.deliveries(feed)]
        return (
            self.spark.read.schema(to_ddl(columns)).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, columns)
        )

    def deliveries_with(self, feed: Feed, condition: Column) -> list[str]:
        """Return the deliveries that may contain rows matching a condition on the ``indexed`` fields."""
        if len(deliveries := self.deliveries(feed)) < 2:
            return deliveries
        return [
            row.delivery
            for row in self.index(feed)
            .filter(condition)
            .select("delivery")
            .distinct()
            .collect()
        ]

    def land(self, feed: Feed, df: DataFrame, are_stored: bool = False) -> None:
        """Write the rows as a new delivery without a shuffle.

        The index is built from the written JSON, unless ``are_stored`` marks ``df`` as persisted and safe to reread.
        """
        self._deliver(feed, self._in_folders(feed, df), df if are_stored else None)

    def land_new(self, feed: Feed, df: DataFrame) -> None:
        """Deduplicate and write rows whose ``indexed`` fields have not landed yet, keeping each fetch contiguous.

        Range partitioning on the sort keys lets the sort and the deduplication share one shuffle.
        """
        if self.deliveries(feed):
            df = df.join(self.index(feed), list(feed.indexed), "left_anti")
        sort_keys = [*_PARTITION_COLUMNS, "bank", "fetched_at", *feed.order]
        self._deliver(
            feed,
            self._in_folders(feed, df)
            .repartitionByRange(*sort_keys)
            .dropDuplicates(sort_keys),
        )

    def read(
        self,
        feed: Feed,
        *,
        deliveries: Sequence[str] | None = None,
        kind: str | None = None,
        bank: str | None = None,
        fetched_between: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read the landed rows, optionally filtered by delivery, kind, bank and fetch time range."""
        deliveries = self.deliveries(feed) if deliveries is None else deliveries
        if not deliveries:
            return empty_dataframe(self.spark, feed.columns)
        schema = to_ddl(
            feed.columns | dict.fromkeys(("delivery", *_PARTITION_COLUMNS), "STRING")
        )
        reader = self.spark.read.schema(schema).options(
            mode="FAILFAST", basePath=self.root
        )
        df = reader.json(
            [f"{self.root}/delivery={delivery}" for delivery in deliveries]
        )
        if kind is not None:
            df = df.filter(F.col("kind") == kind)
        if bank is not None:
            bucket = _compute_bank_bucket(
                F.lit(bank), F.expr("int(substring_index(bank_group, '-', -1))")
            )
            df = df.filter((F.col("bank_group") == bucket) & (F.col("bank") == bank))
        if fetched_between is not None:
            start, end = fetched_between
            df = df.filter(F.col("month").between(f"{start:%Y-%m}", f"{end:%Y-%m}"))
            df = df.filter(
                F.col("fetched_at").between(time_literal(start), time_literal(end))
            )
        return df.select(*feed.columns)

    def _in_folders(self, feed: Feed, df: DataFrame) -> DataFrame:
        # Generator output columns are never constant-folded. Spark would drop a constant sort key, and the
        # writer would then re-sort by the partition columns alone, losing the row order.
        month = F.expr("left(CAST(fetched_at AS STRING), 7)")
        partition_values = F.struct(
            "_kind", month, _compute_bank_bucket(F.col("bank"), F.lit(self.bank_groups))
        )
        projected = df.select(*feed.columns).withColumnRenamed("kind", "_kind")
        return projected.select(
            "*", F.inline(F.array(partition_values)).alias(*_PARTITION_COLUMNS)
        ).drop("_kind")

    def _deliver(
        self, feed: Feed, df: DataFrame, index_source: DataFrame | None = None
    ) -> None:
        delivery = f"{feed.name}-{uuid.uuid4().hex}"
        path = f"{self.root}/delivery={delivery}"
        ordered = df.sortWithinPartitions(
            *_PARTITION_COLUMNS, "bank", "fetched_at", *feed.order
        )
        compression = (
            "gzip" if count_input_files(df) and not is_small_input(df) else "none"
        )
        ordered.write.partitionBy(*_PARTITION_COLUMNS).options(**ISO_JSON_OPTIONS).json(
            path, compression=compression
        )
        if any(name.startswith("kind=") for name in Folder(self.spark, path).names()):
            index_source = (
                self.read(feed, deliveries=[delivery])
                if index_source is None
                else index_source
            )
            index = index_source.select(
                *feed.indexed, F.lit(delivery).alias("delivery")
            )
            index.write.parquet(f"{self.root}/_index/{delivery}")
            self._committed.publish(delivery, b"")


def _compute_bank_bucket(bank: Column, n_buckets: Column) -> Column:
    return F.concat_ws(
        "-of-", F.pmod(F.hash(bank), n_buckets).cast("STRING"), n_buckets.cast("STRING")
    )
