"""The import ledger, which tracks loaded snapshots with their import ids and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.times import time_literal
from bankloom.jobs.loaders import LOADERS, with_audit_timestamps
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.merge import filter_new_keys
from bankloom.operators.sequences import with_increasing_ids
from bankloom.schema import tables
from bankloom.scratch import materialize
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

# Warehouse counter names. Snapshot ids are assigned here, whereas typed fetches already have ids.
_LAST_IMPORT_ID = "last_import_id"
_HAS_FETCH_IDS = "has_fetch_ids"
_MIXED_SOURCES_MESSAGE = "A warehouse takes either JSON snapshots or typed fetches, because their import ids would collide."


def read_ledger(source: Warehouse | WarehouseTransaction) -> DataFrame:
    """Read the ledger entries for all kinds, including asset reports."""
    return source.read(tables.IMPORTS).unionByName(
        source.read(tables.ASSET_IMPORTS), allowMissingColumns=True
    )


def read_all_imports(run: WarehouseTransaction) -> DataFrame:
    """Read the union of the ledger and the withdrawn imports."""
    return read_ledger(run).unionByName(
        run.read(tables.WITHDRAWN_IMPORTS), allowMissingColumns=True
    )


def filter_not_imported(run: WarehouseTransaction, snapshots: DataFrame) -> DataFrame:
    """Return the rows whose ``import_key`` has never been in the ledger."""
    return (
        filter_new_keys(snapshots, read_all_imports(run), ["import_key"])
        if _has_imports(run)
        else snapshots
    )


def _has_imports(run: WarehouseTransaction) -> bool:
    return any(
        map(
            run.has_data,
            (tables.IMPORTS, tables.ASSET_IMPORTS, tables.WITHDRAWN_IMPORTS),
        )
    )


def record_withdrawals(
    run: WarehouseTransaction, imports: DataFrame, withdrawal_type: str
) -> None:
    """Write tombstones for the ledger rows this run removed, so their snapshots are not treated as new."""
    audit_columns = {
        "withdrawal": F.lit(withdrawal_type),
        "withdrawn_at": time_literal(run.clock),
    }
    run.append(tables.WITHDRAWN_IMPORTS, imports.withColumns(audit_columns))


def append_to_ledgers(
    run: WarehouseTransaction, imports: DataFrame, kinds: Sequence[str]
) -> None:
    """Append fully populated ledger rows to the ledger table for their kind."""
    for ledger in (tables.IMPORTS, tables.ASSET_IMPORTS):
        if ledger_kinds := [kind for kind in kinds if LOADERS[kind].ledger is ledger]:
            run.append(ledger, imports.filter(F.col("kind").isin(ledger_kinds)))


def has_typed_fetches(run: WarehouseTransaction) -> bool:
    return bool(run.counter(_HAS_FETCH_IDS, default=0))


def prefilter_new_snapshots(
    run: WarehouseTransaction, snapshots: DataFrame
) -> DataFrame:
    """Approximate ``filter_not_imported`` with a Bloom filter to avoid shuffling snapshot bodies.

    All new rows are kept, possibly along with a few false positives.
    """
    if not _has_imports(run):
        return snapshots
    new_keys = materialize(filter_not_imported(run, snapshots.select("import_key")))
    return snapshots.filter(
        KeyFilter.of(new_keys, "import_key").passes(F.col("import_key"))
    )


def append_snapshots(
    run: WarehouseTransaction, snapshots: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Assign snapshots previously unused ids, increasing by ``order``, and append them to the ledger.

    Returns the snapshots with their ``import_id``, and their counts by kind.
    """
    if has_typed_fetches(run):
        raise ValueError(_MIXED_SOURCES_MESSAGE)
    first_id = run.counter(_LAST_IMPORT_ID, default=0) + 1
    numbered = materialize(with_increasing_ids(snapshots, order, "import_id", first_id))
    kind_stats = (
        numbered.groupBy("kind")
        .agg(F.expr("count(*) AS n"), F.expr("max(import_id) AS last_id"))
        .collect()
    )
    if kind_stats:
        run.set_counter(_LAST_IMPORT_ID, max(row.last_id for row in kind_stats))
    append_to_ledgers(
        run, _with_import_metadata(run, numbered), [row.kind for row in kind_stats]
    )
    return numbered, {row.kind: row.n for row in kind_stats}


def upsert_fetches(
    run: WarehouseTransaction, kind: str, fetches: DataFrame, has_existing: bool
) -> None:
    """Upsert typed fetches, which already have an ``import_id``, into the ledger."""
    if run.counter(_LAST_IMPORT_ID, default=0):
        raise ValueError(_MIXED_SOURCES_MESSAGE)
    run.set_counter(_HAS_FETCH_IDS, 1)
    write = run.upsert if has_existing else run.append
    write(LOADERS[kind].ledger, _with_import_metadata(run, fetches))


def reset_import_ids(run: WarehouseTransaction) -> None:
    """Reset the import id counters, keeping the ids of withdrawn imports reserved.

    The run must already have dropped the ledgers and every table that references them.
    """
    withdrawn = run.read(tables.WITHDRAWN_IMPORTS)
    run.set_counter(_LAST_IMPORT_ID, withdrawn.agg(F.max("import_id")).first()[0] or 0)
    run.set_counter(_HAS_FETCH_IDS, 0)


def _with_import_metadata(run: WarehouseTransaction, imports: DataFrame) -> DataFrame:
    labels = ", ".join(
        f"'{kind}', '{loader.label}'" for kind, loader in LOADERS.items()
    )
    description = F.format_string(
        f"%s data for %s fetched at {run.clock:%Y-%m-%d %H:%M:%S}",
        F.expr(f"map({labels})[kind]"),
        F.expr("coalesce(bank, '')"),
    )
    return with_audit_timestamps(run, imports).withColumn("description", description)
