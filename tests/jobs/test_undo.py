import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from bankloom.jobs.imports import import_files
from bankloom.jobs.refresh import refresh_banks, schedule_all
from bankloom.jobs.retention import delete_imports, delete_reports
from bankloom.jobs.undo import reload_files, reload_landed, undo_imports
from bankloom.schema import tables
from bankloom.session import run_concurrently
from bankloom.sources.warehouse import Warehouse
from tests.jobs.test_refresh import LIVE_PROVIDER, RUN_AT, make_logins
from tests.support.crashes import CrashingWarehouse
from tests.support.frames import snapshot_warehouse, collect_sorted_tuples
from tests.support.samples import card, files, landed, transaction

KINDS = ["transactions", "liabilities"]
METADATA_TABLES = ("imports", "withdrawn_imports", "restored_versions")


def ids(spark, *import_ids):
    return spark.sql(
        f"SELECT explode(CAST(array{(*import_ids, -1)} AS ARRAY<BIGINT>)) AS import_id"
    )


def snapshot_data_tables(warehouse):
    return {
        name: rows
        for name, rows in snapshot_warehouse(warehouse).items()
        if name not in METADATA_TABLES
    }


def random_file(day, is_emptied=False):
    rng = random.Random(day)
    records = (
        []
        if is_emptied
        else [(f"key {rng.randrange(14)}", range(rng.randrange(3))) for _ in range(6)]
    )
    if day % 3 == 0:
        return landed(
            "liabilities", day, {"credit": [card(key, rates) for key, rates in records]}
        )
    versions = [
        transaction(key, counterparties=[{"name": f"{day}.{n}"} for n in party_indices])
        for key, party_indices in records
    ]
    return landed("transactions", day, versions)


def test_undo_fully_reverts_imports_and_reload_restores_original_state(
    spark, warehouse, tmp_path
):
    undone_ids = (1, 5, 6, 7, 11, 12)
    baseline_warehouse = Warehouse(spark, str(tmp_path / "never loaded"))

    def load(target, empty_days):
        for days in (range(1, 7), range(7, 13)):
            files_df = files(
                spark, *(random_file(day, day in empty_days) for day in days)
            )
            import_files(target, files_df, KINDS, datetime(2025, 2, days.stop))

    run_concurrently(
        spark,
        [partial(load, warehouse, ()), partial(load, baseline_warehouse, undone_ids)],
    )
    original_snapshot = snapshot_warehouse(warehouse)
    undo_imports(warehouse, ids(spark, *undone_ids))
    assert (
        snapshot_data_tables(warehouse) == snapshot_data_tables(baseline_warehouse)
        and not warehouse.read(tables.RESTORED_VERSIONS).isEmpty()
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.WITHDRAWN_IMPORTS), "import_id"
    ) == list(zip(undone_ids))

    manifest = warehouse.manifest()
    all_files_df = files(spark, *map(random_file, range(1, 13)))
    undo_imports(warehouse, ids(spark, *undone_ids))
    assert (
        import_files(warehouse, all_files_df, KINDS) == {}
        and warehouse.manifest() == manifest
    )

    reload_files(warehouse, ids(spark, *undone_ids), all_files_df)
    assert {
        name: rows
        for name, rows in snapshot_warehouse(warehouse).items()
        if name != "restored_versions"
    } == original_snapshot


def test_undo_and_reload_are_atomic(spark, warehouse):
    import_files(
        warehouse,
        files(spark, random_file(3), landed("accounts", 4, [])),
        ["liabilities", "accounts"],
    )
    manifest = warehouse.manifest()
    with pytest.raises(ValueError, match="accounts leave no history"):
        undo_imports(warehouse, ids(spark, 1, 2))
    with pytest.raises(RuntimeError, match="crashed on purpose"):
        undo_imports(CrashingWarehouse(warehouse, after_commit=False), ids(spark, 1))
    assert warehouse.manifest() == manifest

    delete_imports(warehouse, ids(spark, 1, 2))
    with pytest.raises(ValueError, match="Import 2 cannot be loaded"):
        reload_files(warehouse, ids(spark, 1, 2), files(spark, random_file(3)))
    assert set(snapshot_warehouse(warehouse)) == {"withdrawn_imports"}


def test_refresh_after_delete_is_noop(spark, warehouse, landing):
    logins_df = make_logins(spark, "fine")
    kinds = ["liabilities", "asset_report"]
    schedule_df = schedule_all(logins_df, RUN_AT, kinds).union(
        schedule_all(logins_df, RUN_AT - timedelta(1), kinds[:1])
    )
    refresh = partial(
        refresh_banks, warehouse, LIVE_PROVIDER, logins_df, schedule_df, landing, kinds
    )
    refresh()
    delete_imports(warehouse, ids(spark, 1))
    delete_reports(warehouse, warehouse.read(tables.ASSET_REPORT))
    after_delete = snapshot_warehouse(warehouse)
    refresh()
    assert snapshot_warehouse(warehouse) == after_delete

    reload_landed(warehouse, ids(spark, 1, 2), landing)
    assert (
        snapshot_warehouse(warehouse)["credit"] == after_delete["credit"]
        and warehouse.read(tables.ASSET_REPORT).count() == 1
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.CREDIT_HISTORY), "source_fetch_id", "file_import_id"
    ) == [(1, 3)]
