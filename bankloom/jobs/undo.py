"""Roll back imports as if they had never been loaded, and reload withdrawn imports on request.

Import ids increase in load order, so a key's versions form a chain ordered by ``source_fetch_id`` and ``row_pos``.
The last version is current, and each earlier one is tagged with its successor's import. Undoing removes versions
from the chain and reloading reinserts them; in both cases only adjacent versions need to be retagged or moved
to another table. Unversioned kinds are replayed from their snapshots instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.times import time_literal
from bankloom.jobs.imports import RegisteredImports, ValidationResult, validate_files
from bankloom.jobs.ledger import (
    append_to_ledgers,
    has_typed_fetches,
    read_ledger,
    record_withdrawals,
)
from bankloom.jobs.loaders import VERSIONED_KINDS, append_to_history
from bankloom.jobs.refresh import check_landed
from bankloom.jobs.replay import REPLAYED_KINDS, replay
from bankloom.operators.merge import semi_join_stored
from bankloom.operators.sequences import SkewAwareWindow
from bankloom.operators.versions import latest
from bankloom.schema import tables
from bankloom.schema.tables import Table, VersionedTables
from bankloom.scratch import materialize
from bankloom.session import run_concurrently
from bankloom.sources.snapshots import LandingArea
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

_VERSION_KEY = ["source_fetch_id", "row_pos"]

# Locates and parses the snapshots for the given ledger rows and kinds.
SnapshotValidator = Callable[[DataFrame, Sequence[str]], ValidationResult]


def undo_imports(
    warehouse: Warehouse,
    imports: DataFrame,
    clock: datetime | None = None,
    *,
    files: DataFrame | None = None,
    landing: LandingArea | None = None,
) -> None:
    """Roll back imports by ``import_id`` and restore the versions they superseded, in a single commit.

    The imports move to ``withdrawn_imports``, which excludes them from later runs. Ids missing from the ledger
    are ignored. Transactions and liabilities are restored from history with their child rows and recorded in
    ``restored_versions``. All other kinds are replayed, so the landed ``files`` or the ``landing`` area must
    contain all their remaining snapshots. Otherwise nothing is rolled back.
    """
    with warehouse.run(clock) as run:
        if has_typed_fetches(run):
            raise ValueError(
                "The ids of typed fetches do not say in which order they loaded. Delete them instead."
            )
        ids = materialize(imports.select("import_id").distinct())
        removed = [
            run.remove(ledger, ids) for ledger in (tables.IMPORTS, tables.ASSET_IMPORTS)
        ]
        if all(rows is None for rows in removed):
            return
        kinds = _collect_kinds(
            undone := materialize(read_ledger(run).join(ids, "import_id", "left_semi"))
        )
        record_withdrawals(run, undone, "undone")
        if replay_kinds := [kind for kind in kinds if kind in REPLAYED_KINDS]:
            if files is None and landing is None:
                raise ValueError(
                    f"Imports of {', '.join(replay_kinds)} leave no history. Say where their snapshots are."
                )
            _replay_ledger(
                run,
                replay_kinds,
                (
                    partial(check_landed, landing)
                    if files is None
                    else _make_file_validator(files)
                ),
            )
        versioned_tables = [
            VERSIONED_KINDS[kind] for kind in kinds if kind in VERSIONED_KINDS
        ]
        if tasks := [
            partial(_relink_version_chains, run, family, undone, keep_own=False)
            for family in versioned_tables
        ]:
            restored = reduce(
                DataFrame.union, run_concurrently(warehouse.spark, tasks)
            ).filter("displaced_by IS NULL")
            run.append(
                tables.RESTORED_VERSIONS,
                restored.withColumn("restored_at", time_literal(run.clock)),
            )


def reload_files(warehouse: Warehouse, imports: DataFrame, files: DataFrame) -> None:
    """Reload deleted or undone imports (``import_id``) from the landed files with matching paths.

    Each import keeps its original id and position in history, so it never supersedes newer data. Imports undone
    by replay are also reloaded by replay. If any required snapshot is missing or invalid, nothing is loaded.
    """
    _reload(warehouse, imports, _make_file_validator(files))


def reload_landed(
    warehouse: Warehouse, imports: DataFrame, landing: LandingArea
) -> None:
    """Like ``reload_files``, but for imports landed by a refresh. Does not call the provider."""
    _reload(warehouse, imports, partial(check_landed, landing))


def _make_file_validator(files: DataFrame) -> SnapshotValidator:
    return lambda imports, kinds: validate_files(
        semi_join_stored(files, imports, ["file_path"]), kinds
    )


def _reload(
    warehouse: Warehouse, imports: DataFrame, validator: SnapshotValidator
) -> None:
    with warehouse.run() as run:
        withdrawn = run.remove(
            tables.WITHDRAWN_IMPORTS,
            materialize(imports.select("import_id").distinct()),
        )
        if withdrawn is None:
            return
        kinds = _collect_kinds(withdrawn := materialize(withdrawn))
        registered = _reparse_imports(withdrawn, kinds, validator)
        append_to_ledgers(run, registered.admitted, kinds)

        replay_kinds = [
            kind
            for kind in _collect_kinds(withdrawn.filter("withdrawal = 'undone'"))
            if kind in REPLAYED_KINDS
        ]
        if replay_kinds:
            _replay_ledger(run, replay_kinds, validator)
        replace(
            registered,
            counts=dict.fromkeys(set(kinds) - {*VERSIONED_KINDS, *replay_kinds}, 1),
        ).load(run)
        for kind in set(kinds) & set(VERSIONED_KINDS):
            append_to_history(run, kind, registered.records(kind))
            _relink_version_chains(
                run, VERSIONED_KINDS[kind], registered.admitted, keep_own=True
            )


def _reparse_imports(
    imports: DataFrame, kinds: Sequence[str], validator: SnapshotValidator
) -> RegisteredImports:
    """Reparse the snapshots of earlier imports, keeping their original import ids."""
    validation = validator(imports, kinds)
    valid_snapshots = latest(validation.valid(), ["file_path"], ["landed_at"])
    metadata = valid_snapshots.select(
        "file_path", "landed_at", "n_records", "asset_report_id"
    )
    ledger_rows = materialize(
        imports.drop(*metadata.columns[1:]).join(metadata, "file_path", "left")
    )
    if missing := ledger_rows.filter("n_records IS NULL").first():
        raise ValueError(
            f"Import {missing.import_id} cannot be loaded: {missing.file_path} is missing or invalid."
        )
    return RegisteredImports(
        validation, ledger_rows, dict(ledger_rows.groupBy("kind").count().collect())
    )


def _replay_ledger(
    run: WarehouseTransaction, kinds: list[str], validator: SnapshotValidator
) -> None:
    imports, asset_imports = map(
        run.read_changed, (tables.IMPORTS, tables.ASSET_IMPORTS)
    )
    active_imports = imports.unionByName(
        asset_imports, allowMissingColumns=True
    ).filter(F.col("kind").isin(kinds))
    replay(run, kinds, _reparse_imports(active_imports, kinds, validator))


def _collect_kinds(imports: DataFrame) -> list[str]:
    return sorted(row.kind for row in imports.select("kind").distinct().collect())


def _relink_version_chains(
    run: WarehouseTransaction,
    family: VersionedTables,
    imports: DataFrame,
    keep_own: bool,
) -> DataFrame:
    """Relink the version chains with a row tagged by ``imports``, keeping those imports' versions if ``keep_own``.

    Returns the repositioned versions, with ``displaced_by`` set to the import that now supersedes each, if any.
    """
    key = family.current.key
    ids = imports.select("import_id")
    tag_flags = ids.selectExpr("import_id AS file_import_id", "true AS is_tagged")
    source_flags = ids.selectExpr("import_id AS source_fetch_id", "true AS is_own")
    current, history = (
        run.read_changed(table).select(*key, *_VERSION_KEY, "file_import_id")
        for table in (family.current, family.history)
    )
    versions = current.union(history).join(tag_flags, "file_import_id", "left")
    chains = semi_join_stored(versions, versions.filter("is_tagged"), key).join(
        source_flags, "source_fetch_id", "left"
    )

    # A version whose source import was deleted cannot be ordered, so it is never restored.
    retained = materialize(
        chains.filter(f"source_fetch_id IS NOT NULL AND ({keep_own} OR is_own IS NULL)")
    )
    linked = (
        SkewAwareWindow.of(retained, key, _VERSION_KEY)
        .with_next("next", F.struct("source_fetch_id", "is_own"))
        .rows
    )
    moves = linked.filter("is_tagged OR next.is_own").selectExpr(
        *_VERSION_KEY,
        "next.source_fetch_id AS displaced_by",
        "coalesce(displaced_by, source_fetch_id) AS import_id",
    )
    ledger = run.read(tables.IMPORTS).unionByName(
        imports.filter(F.lit(keep_own)), allowMissingColumns=True
    )
    moves = materialize(
        moves.join(
            ledger.selectExpr("import_id", "created_at AS tagged_at"),
            "import_id",
            "left",
        )
    )

    table_pairs = (
        (family.current, family.history),
        (family.children, family.children_history),
    )
    run_concurrently(
        run.warehouse.spark,
        [partial(_apply_version_moves, run, *pair, moves, ids) for pair in table_pairs],
    )
    return moves


def _apply_version_moves(
    run: WarehouseTransaction,
    current: Table,
    history: Table,
    moves: DataFrame,
    ids: DataFrame,
) -> None:
    """Apply ``moves`` and delete all other rows sourced from or tagged with the imports in ``ids``."""
    source_ids = ids.toDF("source_fetch_id")
    tag_ids = ids.toDF("file_import_id")
    moved_dfs = []
    for table in (current, history):
        if (
            rows_to_rewrite := run.take(
                table, moves.select(*_VERSION_KEY), source_ids, tag_ids
            )
        ) is not None:
            unmatched = rows_to_rewrite.join(
                source_ids, "source_fetch_id", "left_anti"
            ).join(tag_ids, "file_import_id", "left_anti")
            run.append(
                table,
                unmatched.join(moves, _VERSION_KEY, "left_anti"),
                are_clustered=True,
            )
            moved_dfs.append(rows_to_rewrite.join(moves, _VERSION_KEY))
    if moved_dfs:
        audit_cols = dict.fromkeys(("created_at", "updated_at"), F.col("tagged_at"))
        rows = reduce(DataFrame.unionByName, moved_dfs).withColumns(
            {"file_import_id": F.col("import_id"), **audit_cols}
        )
        run.append(current, rows.filter("displaced_by IS NULL"))
        run.append(history, rows.filter("displaced_by IS NOT NULL"))
