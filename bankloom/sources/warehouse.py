"""Parquet tables with atomic multi-table commits.

Plain Parquet supports neither transactions nor ``MERGE``, so a transaction only writes new files and then
publishes a small manifest listing the data files of every table. Files are clustered and have a bounded row
count. Updates are copy-on-write: only the files containing the affected rows are rewritten.
Readers scan the files in the latest manifest and never see uncommitted data. Only one writer may run at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.times import utc_now
from bankloom.schema.shapes import to_ddl
from bankloom.schema.tables import Clustering, Table
from bankloom.scratch import temporary_scratch
from bankloom.session import run_concurrently
from bankloom.sources.filesystem import Folder, empty_dataframe

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000

_WRITE_FOLDER_PATTERN = re.compile(r"\d{6,}-[0-9a-f]{12}")


@dataclass(frozen=True)
class StagedWrite:
    """Data files that are already written and can be added to a table without a rewrite."""

    files: list[str]
    rows: DataFrame


@dataclass
class Manifest:
    version: int = 0
    files: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict[str, str]] = field(default_factory=dict)
    clustered_by: dict[str, list[str]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """A collection of tables stored under one root directory.

    Updating a row rewrites at most ``rows_per_file`` rows, regardless of table size. Larger files keep the
    manifest small, so raise the limit once tables reach billions of rows; it can be changed at any time.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_per_file = rows_per_file
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._seen_version = 0

    def manifest(self) -> Manifest:
        """Return the latest committed manifest. Lists the directory once, then only probes for newer versions."""
        version = self._seen_version or max(
            (
                int(name.removesuffix(".json"))
                for name in self._manifests.names()
                if name.endswith(".json")
            ),
            default=0,
        )
        while self._manifests.has(_manifest_name(version + 1)):
            version += 1
        self._seen_version = version
        return (
            Manifest(**json.loads(self._manifests.read_text(_manifest_name(version))))
            if version
            else Manifest()
        )

    def tables(self) -> dict[str, Table]:
        """Return all stored tables by name, with the schema and clustering they were written with."""
        manifest = self.manifest()
        return {
            name: Table(
                name, columns, clustering=Clustering(tuple(manifest.clustered_by[name]))
            )
            for name, columns in manifest.schemas.items()
        }

    def read(self, table: Table) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table has never been written."""
        return self.scan(table.columns, self.manifest().files.get(table.name, []))

    def create_views(self) -> None:
        """Register every table as a temp view for ``spark.sql``, all from the same snapshot."""
        manifest = self.manifest()
        for name, files in manifest.files.items():
            self.scan(manifest.schemas[name], files).createOrReplaceTempView(name)

    def begin(self, clock: datetime | None = None) -> WarehouseTransaction:
        """Begin a transaction with ``clock`` as its audit timestamp (default: the current UTC time)."""
        return WarehouseTransaction(self, clock or utc_now())

    @contextmanager
    def run(self, clock: datetime | None = None) -> Iterator[WarehouseTransaction]:
        """Yield a transaction that commits if the block succeeds. Scratch data is always cleaned up."""
        with temporary_scratch(self.spark):
            run = self.begin(clock)
            yield run
            run.commit()

    def unused_paths(self) -> list[str]:
        """List paths the latest manifest does not reference: replaced files and output of aborted transactions.

        They are not deleted here because readers of an older snapshot may still need them. Expire them
        only while no transaction is writing.
        """
        referenced_files = {
            file for files in self.manifest().files.values() for file in files
        }
        referenced_dirs = {
            file[: slash.start()]
            for file in referenced_files
            for slash in re.finditer("/", file)
        }

        def find_unreferenced(path: str) -> Iterator[str]:
            if path in referenced_dirs:
                for name in self.folder(path).names():
                    yield from (
                        ()
                        if name.startswith(("_", "."))
                        else find_unreferenced(f"{path}/{name}")
                    )
            elif path not in referenced_files:
                yield f"{self.root}/{path}"

        write_dirs = (
            f"{table}/{name}"
            for table in self.folder("").names()
            for name in self.folder(table).names()
            if _WRITE_FOLDER_PATTERN.fullmatch(name)
        )
        return sorted(
            path for write_dir in write_dirs for path in find_unreferenced(write_dir)
        )

    def publish(self, manifest: Manifest) -> None:
        """Publish a manifest as the latest version. Fails if another writer has committed in the meantime."""
        self._manifests.publish(
            _manifest_name(manifest.version), json.dumps(asdict(manifest)).encode()
        )

    def folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{path}")

    def scan(self, columns: dict[str, str], files: list[str]) -> DataFrame:
        if not files:
            return empty_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *(f"{self.root}/{file}" for file in files)
        )


class WarehouseTransaction:
    """A set of warehouse changes that become visible atomically on ``commit``."""

    def __init__(self, warehouse: Warehouse, clock: datetime):
        self.warehouse = warehouse
        self.clock = clock
        self._committed = warehouse.manifest()
        self._next = deepcopy(self._committed)
        self._at_start = dict(self._committed.files)
        self._unwritten: dict[str, list[partial[StagedWrite]]] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the start of the transaction."""
        return self.warehouse.scan(table.columns, self._at_start.get(table.name, []))

    def read_changed(self, table: Table) -> DataFrame:
        """Read the table including this transaction's uncommitted changes."""
        return self.warehouse.scan(table.columns, self._files(table))

    def has_data(self, table: Table) -> bool:
        """Return whether the table had any rows at the start of the transaction."""
        return bool(self._at_start.get(table.name))

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist, and record its schema and clustering."""
        self._next.files.setdefault(table.name, [])
        self._next.schemas[table.name] = table.columns
        self._next.clustered_by[table.name] = list(table.clustering.columns)

    def drop(self, table: Table) -> None:
        """Drop the table if it exists. Its data files remain until they are expired."""
        manifest = self._next
        for registry in (
            self._at_start,
            self._unwritten,
            manifest.files,
            manifest.schemas,
            manifest.clustered_by,
        ):
            registry.pop(table.name, None)

    def append(
        self, table: Table, data: DataFrame | StagedWrite, are_clustered: bool = False
    ) -> None:
        """Append rows. Set ``are_clustered`` to skip the shuffle if their source files match the table's clustering."""
        self.create(table)
        if isinstance(data, StagedWrite):
            self._next.files[table.name] += data.files
        else:
            self._unwritten.setdefault(table.name, []).append(
                partial(self._write, table, data, are_clustered)
            )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self._next.files[table.name], self._unwritten[table.name] = [], []
        self.append(table, df)

    def take(self, table: Table, *key_dfs: DataFrame) -> DataFrame | None:
        """Detach the files containing a match for any of ``key_dfs`` from the table and return all their rows.

        The lookup scans only the key columns. Returns None if no file matches.
        """
        if not self._files(table):
            return None
        table_df = self.read_changed(table).selectExpr(
            "*", "_metadata.file_name AS _file"
        )
        matches_df = reduce(
            DataFrame.union,
            (
                null_safe_filter_join(table_df, keys_df, "left_semi").select("_file")
                for keys_df in key_dfs
            ),
        )
        file_names = {row._file for row in matches_df.distinct().collect()}
        return self.take_files(table, file_names) if file_names else None

    def take_files(self, table: Table, file_names: Collection[str]) -> DataFrame:
        """Detach the named files from the table and return their rows."""
        files = self._files(table)
        self._next.files[table.name] = [
            file for file in files if posixpath.basename(file) not in file_names
        ]
        return self.warehouse.scan(
            table.columns,
            [file for file in files if posixpath.basename(file) in file_names],
        )

    def remove(self, table: Table, keys_df: DataFrame) -> DataFrame | None:
        """Delete the rows matching ``keys_df`` and return them, or None if nothing matches."""
        detached_df = self.take(table, keys_df)
        if detached_df is None:
            return None
        self.append(
            table,
            null_safe_filter_join(detached_df, keys_df, "left_anti"),
            are_clustered=True,
        )
        return null_safe_filter_join(detached_df, keys_df, "left_semi")

    def upsert(self, table: Table, updates: DataFrame) -> None:
        """Insert or replace rows by the table's key. ``updates`` is evaluated only once."""
        if self._files(table):
            updates = self._write(table, updates)
            self.remove(table, updates.rows.select(*table.key))
        self.append(table, updates)

    def write_split(
        self,
        df: DataFrame,
        flag_col: str,
        true_table: Table,
        false_table: Table,
        *extra_cols: str,
    ) -> list[StagedWrite]:
        """Split ``df`` on ``flag_col`` and stage the rows for ``true_table`` and ``false_table`` in a single job.

        Both tables must have the same schema. ``extra_cols`` are also written, but table readers ignore them.
        """
        typed_df = df.selectExpr(
            *_build_cast_expressions(true_table), *extra_cols, flag_col
        )
        predicates = {true_table: F.col(flag_col), false_table: ~F.col(flag_col)}
        combined_df = reduce(
            DataFrame.union,
            (
                _rebalance_by_cluster_key(table, typed_df.filter(predicate))
                for table, predicate in predicates.items()
            ),
        )
        sort_cols = (
            F.when(predicate, F.col(name))
            for table, predicate in predicates.items()
            for name in table.clustering.columns
        )
        folder = self._save(true_table, combined_df, [flag_col, *sort_cols], flag_col)
        columns = dict(typed_df.drop(flag_col).dtypes)
        return [
            self._written(f"{folder}/{flag_col}={value}", columns)
            for value in ("true", "false")
        ]

    def counter(self, name: str, default: int) -> int:
        return self._next.counters.get(name, default)

    def set_counter(self, name: str, value: int) -> None:
        """Store a counter, such as the last assigned id, in the same commit as the data."""
        self._next.counters[name] = value

    def write(self) -> None:
        """Flush pending writes to data files. They are not visible to readers until ``commit``."""
        pending_writes = [
            (name, write)
            for name, writes in self._unwritten.items()
            for write in writes
        ]
        self._unwritten.clear()
        for (name, _), staged in zip(
            pending_writes,
            run_concurrently(
                self.warehouse.spark, [write for _, write in pending_writes]
            ),
        ):
            self._next.files[name] += staged.files

    def commit(self) -> None:
        """Publish the changes. No-op if nothing changed."""
        self.write()
        if self._next == self._committed:
            return
        changed_tables = [
            name
            for name, files in self._next.files.items()
            if files != self._committed.files.get(name)
        ]
        self._next.version += 1
        self.warehouse.publish(self._next)
        logger.info(
            "Committed version %d of %s: %s",
            self._next.version,
            self.warehouse.root,
            changed_tables,
        )

    def _files(self, table: Table) -> list[str]:
        """Flush the table's pending writes and return its data files."""
        for write in self._unwritten.pop(table.name, []):
            self.append(table, write())
        return self._next.files.get(table.name, [])

    def _write(
        self, table: Table, df: DataFrame, are_clustered: bool = False
    ) -> StagedWrite:
        typed_df = df.selectExpr(*_build_cast_expressions(table))
        folder = self._save(
            table,
            typed_df if are_clustered else _rebalance_by_cluster_key(table, typed_df),
            table.clustering.columns,
        )
        return self._written(folder, table.columns)

    def _save(
        self,
        table: Table,
        df: DataFrame,
        sort_cols: Collection[Column | str],
        *partition_cols: str,
    ) -> str:
        folder = f"{table.name}/{self._next.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        writer = (
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        ).write.partitionBy(*partition_cols)
        writer.option("maxRecordsPerFile", self.warehouse.rows_per_file).parquet(
            f"{self.warehouse.root}/{folder}"
        )
        return folder

    def _written(self, folder: str, columns: dict[str, str]) -> StagedWrite:
        files = [
            f"{folder}/{name}" for name in self.warehouse.folder(folder).parquet_files()
        ]
        return StagedWrite(files, self.warehouse.scan(columns, files))


def _rebalance_by_cluster_key(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance on the first clustering column if the table's clustering requires it.

    Unlike range partitioning, this scans the input only once. Adaptive execution still splits skewed keys.
    """
    return (
        df.hint("rebalance", table.clustering.columns[0])
        if table.clustering.is_gathered
        else df
    )


def null_safe_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys_df``."""
    aliased_keys_df = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    return df.join(
        aliased_keys_df,
        F.expr(
            " AND ".join(f"`{name}` <=> `_wanted_{name}`" for name in keys_df.columns)
        ),
        how,
    )


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _build_cast_expressions(table: Table) -> list[str]:
    return [
        f"CAST(`{name}` AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
    ]
