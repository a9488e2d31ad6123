"""Delete imports, reports and the data of unlinked logins."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.jobs.ledger import record_withdrawals
from bankloom.jobs.refresh import TOKEN_ID_FROM_IMPORT_KEY
from bankloom.operators.logins import linked
from bankloom.schema import tables
from bankloom.schema.tables import ForeignKey, Table
from bankloom.scratch import materialize
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse


def delete_imports(warehouse: Warehouse, imports: DataFrame) -> None:
    """Delete imports by ``import_id``, cascading to the rows tagged with them and their child rows.

    Versions superseded by these imports are not restored; use ``undo_imports`` for that. The same commit
    moves the imports to ``withdrawn_imports``, so later runs do not reload them automatically.
    """
    with warehouse.run() as run:
        if (deleted := _cascade_delete(run, tables.IMPORTS, imports)) is not None:
            record_withdrawals(run, deleted, "deleted")


def delete_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Delete asset reports by ``asset_report_id``, cascading to all dependent rows.

    This includes accounts that also appear in later reports, and the ledger rows, so a deleted report's
    file can be imported again. Reports fetched from the provider are recorded as withdrawn; otherwise the
    next refresh would reload them from the landing area.
    """
    with warehouse.run() as run:
        if (deleted := _cascade_delete(run, tables.ASSET_REPORT, reports)) is not None:
            fetched_imports = run.read(tables.ASSET_IMPORTS).filter(
                f"{TOKEN_ID_FROM_IMPORT_KEY} IS NOT NULL OR file_path IS NULL"
            )
            record_withdrawals(
                run,
                fetched_imports.join(deleted, "asset_report_id", "left_semi"),
                "deleted",
            )


def _cascade_delete(
    run: WarehouseTransaction, root: Table, keys: DataFrame
) -> DataFrame | None:
    """Cascade a delete, rewriting only files with rows to delete or nullify. Return the rows deleted from ``root``."""
    keys = materialize(keys.select(*root.key).distinct())
    if (deleted_root_rows := run.remove(root, keys)) is None:
        return None
    deleted_keys = {root: keys}
    for table in (*tables.LOADED_TABLES, tables.LOADED_POSITIONS):
        keys_by_fk = {
            fk: deleted_keys[fk.parent].toDF(*fk.columns)
            for fk in table.references
            if fk.parent in deleted_keys
        }
        remaining = run.take(table, *keys_by_fk.values()) if keys_by_fk else None
        if remaining is None:
            continue
        cascaded_keys = []
        for foreign_key, parent_keys in keys_by_fk.items():
            if foreign_key.cascades:
                cascaded_keys.append(
                    remaining.join(
                        parent_keys, list(foreign_key.columns), "left_semi"
                    ).select(*table.key)
                )
                remaining = remaining.join(
                    parent_keys, list(foreign_key.columns), "left_anti"
                )
            else:
                remaining = _nullify_references(remaining, foreign_key, parent_keys)
        run.append(table, remaining, are_clustered=True)
        if any(
            fk.parent is table
            for child in tables.LOADED_TABLES
            for fk in child.references
        ):
            deleted_keys[table] = materialize(
                reduce(DataFrame.unionByName, cascaded_keys)
            )
    return deleted_root_rows


def _nullify_references(
    df: DataFrame, foreign_key: ForeignKey, deleted_keys: DataFrame
) -> DataFrame:
    flagged = df.join(
        deleted_keys.withColumn("_gone", F.lit(True)), list(foreign_key.columns), "left"
    )
    nullified_cols = {
        column: F.expr(f"IF(_gone, NULL, {column})") for column in foreign_key.columns
    }
    return flagged.withColumns(nullified_cols).drop("_gone")


def purge_unlinked(
    warehouse: Warehouse, rows_by_table: Mapping[Table, DataFrame], logins: DataFrame
) -> DataFrame:
    """Rewrite fetched records or loaded transactions, dropping rows whose login is missing or has no token.

    Rows with a null ``token_id`` are kept. Returns a summary of the removed rows per table and login.
    Superseded files remain in storage until they are expired; see ``Warehouse.unused_paths``.
    """
    linked_logins = linked(logins).select("token_id")
    summary_inputs = []
    with warehouse.run() as run:
        for table, rows in rows_by_table.items():
            run.overwrite(table, rows.join(linked_logins, "token_id", "left_semi"))
            run.append(table, rows.filter("token_id IS NULL"))
            fetch_id_sql = (
                "fetch_id"
                if "fetch_id" in rows.columns
                else "source_fetch_id AS fetch_id"
            )
            fetched_at_sql = (
                "fetched_at" if "fetched_at" in rows.columns else "NULL AS fetched_at"
            )
            summary_inputs.append(
                rows.selectExpr(
                    f"'{table.name}' AS table_name",
                    "token_id",
                    fetch_id_sql,
                    fetched_at_sql,
                )
            )
    return (
        reduce(DataFrame.unionByName, summary_inputs)
        .filter("token_id IS NOT NULL")
        .join(linked_logins, "token_id", "left_anti")
        .groupBy("table_name", "token_id")
        .agg(
            F.expr("count(*) AS n_removed"),
            F.expr("count(DISTINCT fetch_id) AS n_fetches"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .join(logins.select("token_id", "access_token"), "token_id", "left")
        .selectExpr(
            "table_name",
            "token_id",
            "IF(access_token IS NULL, 'no_login', 'no_token') AS reason",
            "n_removed",
            "n_fetches",
            "last_fetched_at",
        )
    )
