"""A landing folder populated by the job itself, which can therefore delete its files once they are processed."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.operators.merge import filter_new_keys
from bankloom.session import distribute_package
from bankloom.sources.filesystem import Folder
from bankloom.sources.landing import list_landing_folder, write_files
from bankloom.sources.stored_files import opened

FILE_KEY = ("file_path", "landed_at")
# Deletes are I/O-bound, so each task runs this many concurrently.
MAX_CONCURRENT_DELETES = 16

_FILE_INDEX_SCHEMA = (
    "file_path STRING, file_name STRING, landed_at TIMESTAMP_NTZ, stored_as STRING"
)
_STORED_AS_SQL = r"nullif(regexp_extract(stored_at, r'/(delivery-[0-9a-f]{32}/[0-9a-f]/[0-9a-f]{63})\z', 1), '')"


class Inbox:
    """The files under ``root``, whether delivered through this class or written externally.

    Delivered files are named by hash in a new directory, which prevents path traversal from paths in the data. The
    ``_names`` index records their original names. Files are only deleted from directories this instance created.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)
        self._own_deliveries: list[str] = []

    def deliver(self, files_df: DataFrame) -> None:
        """Write the ``body`` of each landed file not yet delivered. The files become visible once all are written."""
        distribute_package(self.spark)
        delivery_dir = f"delivery-{uuid.uuid4().hex}"
        self._own_deliveries.append(delivery_dir)
        if self._folder.has("_names"):
            files_df = filter_new_keys(files_df, self._names(), FILE_KEY)
        hash_sql = "sha2(to_json(array(file_path, string(landed_at))), 256)"
        stored_as_sql = f"'{delivery_dir}/' || overlay({hash_sql} PLACING '/' FROM 2 FOR 0) AS stored_as"
        pending_df = files_df.selectExpr(
            "file_path", "file_name", "landed_at", stored_as_sql, "binary(body) AS body"
        )
        index_df = pending_df.mapInArrow(
            partial(write_files, self._folder.uri), _FILE_INDEX_SCHEMA
        )
        index_df.write.mode("append").parquet(f"{self.root}/_names/all")

    def files(self) -> DataFrame:
        """List the files currently in the inbox under their original names."""
        listing_df = list_landing_folder(self.spark, self.root).withColumn(
            "stored_as", F.expr(_STORED_AS_SQL)
        )
        external_df = listing_df.filter("stored_as IS NULL")
        if self._folder.has("_names"):
            delivered_df = listing_df.drop(*FILE_KEY, "file_name").join(
                self._names(), "stored_as"
            )
            return external_df.unionByName(delivered_df).drop("stored_as")
        return external_df.drop("stored_as")

    def release(self, processed_df: DataFrame) -> DataFrame:
        """Delete the processed files that this instance delivered, and return the rest for their owner to delete."""
        files_df = processed_df.withColumn("stored_as", F.expr(_STORED_AS_SQL))
        is_owned = (
            F.substring_index("stored_as", "/", 1)
            .isin(self._own_deliveries)
            .eqNullSafe(True)
        )
        if self._own_deliveries:
            owned_df = files_df.filter(is_owned).select("stored_as")
            owned_df.mapInArrow(
                partial(_remove_files, self._folder.uri), owned_df.schema
            ).count()
        return files_df.filter(~is_owned).drop("stored_as")

    def _names(self) -> DataFrame:
        return self.spark.read.schema(_FILE_INDEX_SCHEMA).parquet(
            f"{self.root}/_names/all"
        )


def _remove_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = opened(folder_uri)

    def delete_if_exists(relative_path: str) -> None:
        with suppress(FileNotFoundError):
            filesystem.delete_file(f"{root}/{relative_path}")

    with ThreadPoolExecutor(MAX_CONCURRENT_DELETES) as pool:
        for batch in batches:
            list(pool.map(delete_if_exists, batch["stored_as"].to_pylist()))
            yield batch
