"""Tests for undoing imports of file kinds that have no history table. All documents are synthetic."""

from datetime import datetime
from functools import partial

import pytest

from bankloom.jobs.imports import import_files
from bankloom.jobs.replay import REPLAYED_KINDS
from bankloom.jobs.undo import reload_files, undo_imports
from bankloom.schema import tables
from bankloom.session import run_concurrently
from bankloom.sources.warehouse import Warehouse
from tests.jobs.test_undo import ids
from tests.support.frames import snapshot_warehouse, collect_sorted_tuples
from tests.support.samples import asset_report, files, landed, series

LOADED_AT = datetime(2025, 2, 1)


def accounts(day, **balances):
    return landed(
        "accounts",
        day,
        [
            {"account_id": account_id, "balances": {"current": balance}}
            for account_id, balance in balances.items()
        ],
    )


def categories(day, **groups):
    records = [
        {"category_id": category_id, "group": group, "hierarchy": []}
        for category_id, group in groups.items()
    ]
    return landed("categories", day, {"categories": records})


def make_outflow_file(day, *streams):
    return landed(
        "recurring_transactions",
        day,
        {"inflow_streams": [], "outflow_streams": list(streams)},
    )


def on(day):
    return datetime(2025, 1, day)


# File kind -> (landed files, import IDs to undo, expected rows after the undo keyed by (table, *columns)).
CASES = {
    "accounts": (
        [
            accounts(1, a=1, only=5),
            accounts(2, a=2, b=2),
            accounts(3, b=3, c=3),
            accounts(4, c=4, d=4),
        ],
        (1, 4),
        {
            (
                tables.ACCOUNTS,
                "account_id",
                "current_balance",
                "created_at",
                "updated_at",
            ): [
                ("a", 2, on(2), on(2)),
                ("b", 3, on(2), on(3)),
                ("c", 3, on(3), on(3)),
            ]
        },
    ),
    "categories": (
        [categories(1, a="place")],
        (1,),
        {(tables.CATEGORIES, "category_id"): []},
    ),
    "recurring_transactions": (
        [
            make_outflow_file(1, series("rent", "t1", "t2")),
            make_outflow_file(2, series("rent", "t3", "t4")),
            make_outflow_file(3, series("gym", "t2", "t3")),
        ],
        (1,),
        {
            (tables.RECURRING_STREAMS, "stream_id", "file_import_id"): [
                ("gym", 3),
                ("rent", 2),
            ],
            (tables.STREAM_MEMBERS, "transaction_id", "stream_id"): [
                ("t2", "gym"),
                ("t3", "rent"),
                ("t4", "rent"),
            ],
        },
    ),
    "asset_report": (
        [
            landed("asset_report", day, asset_report(report_id, "a", day))
            for day, report_id in enumerate("rrs", 1)
        ],
        (1,),
        {
            (tables.ASSET_REPORT, "file_import_id", "created_at"): [
                (2, LOADED_AT),
                (3, LOADED_AT),
            ],
            (tables.ASSET_ACCOUNT, "asset_report_id", "current_balance"): [("r", 2)],
            (tables.ASSET_HISTORICAL_BALANCE, "asset_report_id", "balance"): [
                ("r", 2),
                ("s", 3),
            ],
        },
    ),
}


def test_undo_restores_overwritten_and_skipped_versions_and_reload_supersedes_them(
    spark, tmp_path
):
    def undo_and_reload(kind):
        (landed_files, undone_ids, expected), warehouse = CASES[kind], Warehouse(
            spark, str(tmp_path / kind)
        )
        import_files(warehouse, files(spark, *landed_files), [kind], LOADED_AT)
        original_snapshot = snapshot_warehouse(warehouse)
        remaining_files = (
            file
            for import_id, file in enumerate(landed_files, 1)
            if import_id not in undone_ids
        )
        undo_imports(
            warehouse, ids(spark, *undone_ids), files=files(spark, *remaining_files)
        )
        for (table, *columns), rows in expected.items():
            assert (
                collect_sorted_tuples(warehouse.read(table), *columns) == rows
            ), table.name
        reload_files(warehouse, ids(spark, *undone_ids), files(spark, *landed_files))
        assert snapshot_warehouse(warehouse) == original_snapshot, kind

    run_concurrently(spark, [partial(undo_and_reload, kind) for kind in REPLAYED_KINDS])


def test_undo_fails_on_missing_snapshot_and_does_not_rewrite_unaffected_files(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), rows_per_file=1)
    landed_files = [accounts(1, a=1, b=1, c=1), accounts(2, a=2)]
    import_files(warehouse, files(spark, *landed_files), ["accounts"])
    manifest_before = warehouse.manifest()
    with pytest.raises(ValueError, match="Import 1 cannot be loaded"):
        undo_imports(warehouse, ids(spark, 2), files=files(spark, landed_files[1]))
    assert warehouse.manifest() == manifest_before

    undo_imports(warehouse, ids(spark, 2), files=files(spark, *landed_files))
    assert (
        len(
            set(manifest_before.files["accounts"])
            & set(warehouse.manifest().files["accounts"])
        )
        == 2
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.ACCOUNTS), "account_id", "current_balance"
    ) == [("a", 1), ("b", 1), ("c", 1)]
