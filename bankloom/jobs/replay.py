"""Rebuild unversioned tables after imports are removed from or restored to the ledger.

An overwritten account, or a series skipped as a duplicate, exists only in its snapshot. The ledger's snapshots
of that kind are therefore replayed through the regular loaders into a scratch warehouse. The result is
compared with the stored rows by key and row hash, and only files containing differences are rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.jobs.imports import RegisteredImports
from bankloom.schema import tables
from bankloom.schema.tables import Table
from bankloom.scratch import materialize, new_scratch_path
from bankloom.session import run_concurrently
from bankloom.sources.warehouse import (
    WarehouseTransaction,
    Warehouse,
    null_safe_filter_join,
)

REPLAYED_KINDS = {
    "accounts": (tables.ACCOUNTS,),
    "categories": (tables.CATEGORIES,),
    "recurring_transactions": (tables.RECURRING_STREAMS, tables.STREAM_MEMBERS),
    "asset_report": tables.ASSET_TABLES,
}


def replay(
    run: WarehouseTransaction, kinds: list[str], registered: RegisteredImports
) -> None:
    """Rebuild the tables of the given kinds as if only the ``registered`` imports had been loaded, in order."""
    spark = run.warehouse.spark
    scratch_run = Warehouse(
        spark, new_scratch_path(spark, "replay"), run.warehouse.rows_per_file
    ).begin(run.clock)
    registered.load(scratch_run)
    scratch_run.write()
    replayed = {
        table: scratch_run.read_changed(table)
        for kind in kinds
        for table in REPLAYED_KINDS[kind]
    }
    if (reports := replayed.get(tables.ASSET_REPORT)) is not None:
        original_load_times = registered.admitted.selectExpr(
            "import_id AS file_import_id", "created_at"
        )
        replayed[tables.ASSET_REPORT] = reports.drop("created_at").join(
            original_load_times, "file_import_id"
        )
    run_concurrently(
        spark, [partial(_sync_table, run, *pair) for pair in replayed.items()]
    )


def _sync_table(run: WarehouseTransaction, table: Table, wanted: DataFrame) -> None:
    """Replace the stored rows that differ from ``wanted``. Tables without a key are compared by import id only."""
    key = list(table.key or ["file_import_id"])
    row_hash = F.xxhash64(
        F.to_json(F.struct(*(table.columns if table.key else key)))
    ).alias("digest")
    stored_hashes = run.read(table).select(*key, row_hash, F.lit(True).alias("is_old"))
    all_hashes = stored_hashes.union(wanted.select(*key, row_hash, F.lit(False)))
    differs = F.expr(
        "min(is_old) = max(is_old) OR min(digest) != max(digest) AS differs"
    )
    changed_keys = materialize(
        all_hashes.groupBy(*key).agg(differs).filter("differs").select(*key)
    )
    run.remove(table, changed_keys)
    run.append(table, null_safe_filter_join(wanted, changed_keys, "left_semi"))
