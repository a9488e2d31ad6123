"""Loaders that write each kind of record to its target tables.

Input records are typed and nested, and include ``fetch_id`` (the import id), ``fetched_at`` and ``row_pos``;
transactions also include ``token_id``. ``order`` lists the columns that sort fetches into load order.
The same loaders handle landed files, provider responses, typed fetches and streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.times import time_literal
from bankloom.operators import merge, normalize
from bankloom.schema import tables
from bankloom.schema.tables import Table, VersionedTables
from bankloom.scratch import materialize
from bankloom.session import run_concurrently
from bankloom.sources.warehouse import WarehouseTransaction, StagedWrite

# Kinds whose superseded versions are kept in history tables.
VERSIONED_KINDS = {
    "transactions": tables.TRANSACTION_TABLES,
    "liabilities": tables.CREDIT_TABLES,
}


def with_audit_timestamps(run: WarehouseTransaction, df: DataFrame) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the run's timestamp."""
    return df.withColumns(
        dict.fromkeys(("created_at", "updated_at"), time_literal(run.clock))
    )


def _replace(
    run: WarehouseTransaction,
    target: VersionedTables,
    records: DataFrame,
    order: Sequence[str],
) -> None:
    """Write current and history rows in one pass while archiving the stored versions of the same keys.

    Incoming records always replace stored ones, even if they were fetched earlier. Child rows are read from
    the written files, so they keep the clustering of their parents.
    """
    key, order = target.current.key, [*order, "row_pos"]

    def write_versions() -> list[StagedWrite]:
        versions = with_audit_timestamps(
            run, merge.tag_wide_versions(records, key, order)
        )
        return run.write_split(
            versions, "is_current", target.current, target.history, target.child_list
        )

    tasks = [write_versions, partial(_archive_stored, run, target, records, order)]
    staged_writes, _ = run_concurrently(run.warehouse.spark, tasks)
    table_pairs = (
        (target.current, target.children),
        (target.history, target.children_history),
    )
    for (parent_table, child_table), staged in zip(table_pairs, staged_writes):
        run.append(parent_table, staged)
        run.append(
            child_table, _extract_child_rows(target, staged.rows), are_clustered=True
        )


def _archive_stored(
    run: WarehouseTransaction,
    target: VersionedTables,
    records: DataFrame,
    order: Sequence[str],
) -> None:
    if not run.has_data(target.current):
        return
    key = list(target.current.key)
    superseding_imports = materialize(
        merge.find_superseding_imports(records, key, order)
    )

    def archive(table: Table, history_table: Table) -> None:
        if (
            rows_to_rewrite := run.take(table, superseding_imports.select(*key))
        ) is not None:
            unchanged, superseded = merge.split_superseded(
                rows_to_rewrite, superseding_imports, key
            )
            run.append(table, unchanged, are_clustered=True)
            run.append(history_table, with_audit_timestamps(run, superseded))

    table_pairs = (
        (target.current, target.history),
        (target.children, target.children_history),
    )
    run_concurrently(
        run.warehouse.spark, [partial(archive, *pair) for pair in table_pairs]
    )


def _extract_child_rows(target: VersionedTables, versions: DataFrame) -> DataFrame:
    key = target.current.key
    owner_cols = (
        name
        for name in ("account_id", "token_id")
        if name in target.children.columns and name not in key
    )
    return merge.explode_children(versions, key, target.child_list, *owner_cols)


def append_to_history(run: WarehouseTransaction, kind: str, records: DataFrame) -> None:
    """Append versions to history, tagged with their own import. The caller must relink the version chains.

    Replaces any matching version orphaned by a deleted import (null ``source_fetch_id``).
    """
    target = VERSIONED_KINDS[kind]
    flat = (
        normalize.flatten_transactions(records) if kind == "transactions" else records
    )
    versions = with_audit_timestamps(
        run,
        flat.selectExpr(
            "*", "fetch_id AS source_fetch_id", "fetch_id AS file_import_id"
        ),
    )
    orphan_keys = materialize(
        versions.selectExpr(
            *target.current.key, "row_pos", "bigint(NULL) AS source_fetch_id"
        )
    )
    for table, rows in (
        (target.history, versions),
        (target.children_history, _extract_child_rows(target, versions)),
    ):
        run.remove(table, orphan_keys)
        run.append(table, rows)


def _insert_if_absent(
    run: WarehouseTransaction, table: Table, records: DataFrame, order: Sequence[str]
) -> DataFrame:
    new_records = merge.deduplicate_new_records(
        records, run.read(table), table.key, order
    )
    run.append(table, new_records.selectExpr("*", "fetch_id AS file_import_id"))
    return new_records


def _upsert(run: WarehouseTransaction, table: Table, records: DataFrame) -> None:
    stored = run.read(table)
    keys = merge.materialize_join_keys(records.select(*table.key).distinct(), stored)
    matched = run.remove(table, keys)
    run.append(
        table,
        merge.overwrite(
            records, stored.limit(0) if matched is None else matched, table.key
        ),
    )


def _load_accounts(
    run: WarehouseTransaction, records: DataFrame, order: Sequence[str]
) -> None:
    _upsert(
        run,
        tables.ACCOUNTS,
        normalize.flatten_accounts(records.withColumnRenamed("bank", "bank_name")),
    )


def _load_categories(
    run: WarehouseTransaction, records: DataFrame, order: Sequence[str]
) -> None:
    _upsert(run, tables.CATEGORIES, normalize.flatten_categories(records))


def _load_transactions(
    run: WarehouseTransaction, records: DataFrame, order: Sequence[str]
) -> None:
    _replace(
        run, tables.TRANSACTION_TABLES, normalize.flatten_transactions(records), order
    )


def _load_credit(
    run: WarehouseTransaction, records: DataFrame, order: Sequence[str]
) -> None:
    _replace(run, tables.CREDIT_TABLES, records.filter("account_id IS NOT NULL"), order)


def _load_series(
    run: WarehouseTransaction, records: DataFrame, order: Sequence[str]
) -> None:
    """Insert new recurring series and their members. Existing series are skipped, even if they have new members."""
    order = [*order, "row_pos"]
    new_series = _insert_if_absent(
        run, tables.RECURRING_STREAMS, normalize.flatten_series(records), order
    )
    _insert_if_absent(
        run, tables.STREAM_MEMBERS, normalize.explode_series_members(new_series), order
    )


def _load_asset_reports(
    run: WarehouseTransaction, reports: DataFrame, order: Sequence[str]
) -> None:
    load_report_parts(run, normalize.ReportParts.of_rows(reports), order)


def load_report_parts(
    run: WarehouseTransaction, parts: normalize.ReportParts, order: Sequence[str]
) -> None:
    """Insert the first version of each key at each report level. New children of an existing parent still load."""
    records_by_table = {
        tables.ASSET_REPORT: with_audit_timestamps(run, parts.reports),
        tables.ASSET_ITEM: parts.items,
        tables.ASSET_ACCOUNT: parts.accounts,
        tables.ASSET_TRANSACTION: parts.transactions,
    }
    for table, records in records_by_table.items():
        _insert_if_absent(run, table, records, [*order, "position"])
    run.append(
        tables.ASSET_HISTORICAL_BALANCE,
        parts.balances.withColumnRenamed("fetch_id", "file_import_id"),
    )


def _extract_category_records(document: Column) -> Column:
    return F.transform(
        document["categories"],
        lambda entry: entry.withField("category_group", entry["group"]),
    )


def _extract_series_records(document: Column) -> Column:
    def with_direction(series: Column, direction: str) -> Column:
        return F.transform(
            series, lambda entry: entry.withField("direction", F.lit(direction))
        )

    return F.concat(
        with_direction(document["inflow_streams"], "INFLOW"),
        with_direction(document["outflow_streams"], "OUTFLOW"),
    )


@dataclass(frozen=True)
class Loader:
    """Loader for one kind. ``records`` extracts a typed document's record array; ``label`` describes its imports."""

    load: Callable[[WarehouseTransaction, DataFrame, Sequence[str]], None]
    label: str
    records: Callable[[Column], Column] = lambda document: document
    ledger: Table = tables.IMPORTS


LOADERS = {
    "accounts": Loader(_load_accounts, "Accounts"),
    "categories": Loader(_load_categories, "Categories", _extract_category_records),
    "transactions": Loader(_load_transactions, "Transactions"),
    "liabilities": Loader(
        _load_credit, "Liabilities", lambda document: document["credit"]
    ),
    "recurring_transactions": Loader(
        _load_series, "Transactions", _extract_series_records
    ),
    "asset_report": Loader(
        _load_asset_reports, "Asset report", ledger=tables.ASSET_IMPORTS
    ),
}
