import json
from datetime import datetime
from pathlib import Path
from unittest.mock import ANY

import pytest

from bankloom.analytics.files import (
    find_invalid_documents,
    count_records_per_file,
    find_unreadable_files,
)
from bankloom.analytics.quality import find_constraint_violations
from bankloom.jobs.imports import FILE_KINDS, import_files, rebuild_tables
from bankloom.jobs.retention import delete_imports, delete_reports
from bankloom.jobs.undo import reload_files
from bankloom.schema import tables
from bankloom.sources.landing import read_landing_folder
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.warehouse import Warehouse
from tests.support.frames import snapshot_warehouse, collect_sorted_tuples
from tests.support.samples import asset_report, card, files, landed, series, transaction

NOW = datetime(2025, 7, 15)


def get_constraint_violations(warehouse):
    return collect_sorted_tuples(
        find_constraint_violations(
            {table: warehouse.read(table) for table in tables.LOADED_TABLES}
        )
    )


@pytest.fixture(params=["together", "one by one"])
def load(request, spark, warehouse):
    """Return a loader that imports files in a single run or one run per file. Both must produce the same tables."""
    if request.param == "one by one":
        request.getfixturevalue("as_if_large")

    def load_files(*rows):
        kinds = [kind for kind in FILE_KINDS if rows[0]["file_name"].startswith(kind)]
        for batch in [rows] if request.param == "together" else [[row] for row in rows]:
            import_files(warehouse, files(spark, *batch), kinds, NOW)

    return load_files


def test_history_is_tagged_with_superseding_import(warehouse, load):
    counterparties = [{"name": "x"}, {"name": "y"}]
    load(
        landed(
            "transactions",
            1,
            [
                transaction("t", counterparties=counterparties),
                transaction("stays", counterparties=[{}]),
            ],
        ),
        landed("transactions", 2, []),
        landed(
            "transactions",
            3,
            [
                transaction("t", counterparties=counterparties[:1]),
                transaction("t", amount=None),
            ],
        ),
    )
    lineage_columns = ("source_fetch_id", "file_import_id")
    assert collect_sorted_tuples(
        warehouse.read(tables.IMPORTS), "import_id", "n_records"
    ) == [(1, 2), (2, 0), (3, 2)]
    assert collect_sorted_tuples(
        warehouse.read(tables.TRANSACTIONS),
        "transaction_id",
        "amount",
        *lineage_columns,
        "created_at",
    ) == [
        ("stays", 1, 1, 1, NOW),
        ("t", None, 3, 3, NOW),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.TRANSACTIONS_HISTORY), *lineage_columns
    ) == [(1, 3), (3, 3)]
    assert collect_sorted_tuples(
        warehouse.read(tables.COUNTERPARTIES), "transaction_id"
    ) == [("stays",)]
    assert collect_sorted_tuples(
        warehouse.read(tables.COUNTERPARTIES_HISTORY), "name", *lineage_columns
    ) == [("x", 1, 3), ("x", 3, 3), ("y", 1, 3)]


def test_aprs_are_replaced_as_a_set(warehouse, load):
    load(
        landed("liabilities", 1, {"credit": [card("a", [10, 20])]}),
        landed("liabilities", 2, {"credit": [card("a")]}),
    )
    assert warehouse.read(tables.CREDIT_APRS).isEmpty()
    assert collect_sorted_tuples(
        warehouse.read(tables.CREDIT_APRS_HISTORY), "apr_percentage", "file_import_id"
    ) == [(10, 2), (20, 2)]


def test_members_are_not_added_to_existing_stream(warehouse, load):
    first = {"inflow_streams": [series("s", "t1")], "outflow_streams": []}
    second = {
        "inflow_streams": [series("s", "t1", "t2"), series("new", "t1", "t3")],
        "outflow_streams": [series("s", "t1")],
    }
    load(
        landed("recurring_transactions", 1, first),
        landed("recurring_transactions", 2, second),
    )
    assert collect_sorted_tuples(warehouse.read(tables.STREAM_MEMBERS)) == [
        ("INFLOW", "t1", "s", 1),
        ("INFLOW", "t3", "new", 2),
        ("OUTFLOW", "t1", "s", 2),
    ]


def test_accounts_keep_first_report_and_balances_are_appended(warehouse, load):
    load(
        landed("asset_report", 1, asset_report("r1", "a", 10)),
        landed("asset_report", 2, asset_report("r2", "a", 20)),
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.ASSET_ACCOUNT), "asset_report_id", "current_balance"
    ) == [("r1", 10)]
    assert collect_sorted_tuples(
        warehouse.read(tables.ASSET_HISTORICAL_BALANCE), "asset_report_id", "balance"
    ) == [("r1", 10), ("r2", 20)]


def test_rejected_file_name_can_be_resubmitted_but_loaded_name_is_skipped(
    spark, warehouse
):
    def import_transactions(folder, *records):
        return import_files(
            warehouse,
            files(spark, landed("transactions", 1, list(records), folder)),
            ["transactions"],
        )

    assert (
        import_transactions(
            "broken", transaction("good"), transaction("bad", category=None)
        )
        == {}
    )
    assert (
        warehouse.read(tables.TRANSACTIONS).isEmpty()
        and warehouse.read(tables.IMPORTS).isEmpty()
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.REJECTED_FILES), "problem", "detail"
    ) == [("invalid", "$[].category is null")]
    assert import_transactions("repaired", transaction("good")) == {"transactions": 1}
    assert import_transactions("changed", transaction("other")) == {}
    assert collect_sorted_tuples(
        warehouse.read(tables.TRANSACTIONS), "transaction_id"
    ) == [("good",)]


def test_rerun_and_rebuild_produce_same_valid_tables(
    spark, data_dirs, warehouse, tmp_path
):
    landed_files_df = read_raw(spark, data_dirs["awkward"], "landed_files")
    import_files(warehouse, landed_files_df, clock=NOW)
    manifest = warehouse.manifest()
    assert import_files(warehouse, landed_files_df) == {}
    assert (
        warehouse.manifest() == manifest and get_constraint_violations(warehouse) == []
    )

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "used"))
    import_files(
        rebuilt_warehouse,
        files(spark, landed("liabilities", 1, {"credit": [card("old")]})),
        ["liabilities"],
    )
    rebuild_tables(rebuilt_warehouse, landed_files_df, NOW)
    assert snapshot_warehouse(rebuilt_warehouse) == snapshot_warehouse(warehouse)


def test_detects_constraint_violations(spark, warehouse):
    import_files(
        warehouse,
        files(spark, landed("liabilities", 1, {"credit": [card("a", [1])]})),
        ["liabilities"],
    )
    with warehouse.run() as run:
        run.append(tables.CREDIT_APRS, run.read(tables.CREDIT_APRS))
        run.drop(tables.CREDIT)
    assert get_constraint_violations(warehouse) == [
        ("credit_aprs(account_id) references credit", "a", 2),
        ("unique key of credit_aprs", '["a","0"]', 2),
    ]


def test_deleting_import_cascades_without_restoring_previous_versions(spark, warehouse):
    rows = [
        landed("transactions", day, [transaction("t", counterparties=[{}])])
        for day in (1, 2, 3, 4)
    ]
    rows.append(
        landed(
            "recurring_transactions",
            5,
            {"inflow_streams": [series("s", "t")], "outflow_streams": []},
        )
    )
    import_files(
        warehouse, files(spark, *rows), ["transactions", "recurring_transactions"]
    )
    delete_ids_df = spark.sql("SELECT explode(array(2L, 4L, 5L)) AS import_id")

    delete_imports(warehouse, delete_ids_df)
    after_delete = snapshot_warehouse(warehouse)
    assert set(after_delete) == {
        "imports",
        "withdrawn_imports",
        "transactions_history",
        "counterparties_history",
    }
    assert collect_sorted_tuples(
        warehouse.read(tables.TRANSACTIONS_HISTORY), "source_fetch_id", "file_import_id"
    ) == [(None, 3)]
    assert get_constraint_violations(warehouse) == []

    stored_files = set(Path(warehouse.root).rglob("*"))
    delete_imports(warehouse, delete_ids_df)
    assert set(Path(warehouse.root).rglob("*")) == stored_files
    import_files(
        warehouse,
        files(spark, rows[3], landed("transactions", 6, [])),
        ["transactions"],
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.IMPORTS), "import_id", "n_records"
    ) == [(1, 1), (3, 1), (6, 0)]

    reload_files(warehouse, delete_ids_df, files(spark, *rows))
    lineage_columns = ("source_fetch_id", "file_import_id")
    assert (
        collect_sorted_tuples(warehouse.read(tables.TRANSACTIONS), *lineage_columns)
        == [(4, 4)]
        and get_constraint_violations(warehouse) == []
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.COUNTERPARTIES_HISTORY), *lineage_columns
    ) == [(2, 4)]
    assert collect_sorted_tuples(warehouse.read(tables.STREAM_MEMBERS)) == [
        ("INFLOW", "t", "s", 5)
    ]


def test_deleted_report_can_be_reimported(spark, warehouse):
    reports_df = files(
        spark,
        *(
            landed("asset_report", day, asset_report(f"r{day}", "a", day))
            for day in (1, 2)
        ),
    )
    import_files(warehouse, reports_df, ["asset_report"])
    delete_reports(warehouse, spark.sql("SELECT 'r1' AS asset_report_id"))
    assert (
        warehouse.read(tables.ASSET_ACCOUNT).isEmpty()
        and get_constraint_violations(warehouse) == []
    )

    assert import_files(warehouse, reports_df, ["asset_report"]) == {"asset_report": 1}
    assert collect_sorted_tuples(
        warehouse.read(tables.ASSET_ACCOUNT), "asset_report_id"
    ) == [("r1",)]
    assert collect_sorted_tuples(
        warehouse.read(tables.ASSET_HISTORICAL_BALANCE), "asset_report_id"
    ) == [("r1",), ("r2",)]


def test_deleting_import_does_not_rewrite_files_from_other_runs(spark, warehouse):
    for day in (1, 2):
        files_before = warehouse.manifest().files
        document = {"credit": [card(f"card {day}", [1])] * 2}
        import_files(
            warehouse,
            files(spark, landed("liabilities", day, document)),
            ["liabilities"],
        )
    delete_imports(warehouse, spark.sql("SELECT 2L AS import_id"))
    assert warehouse.manifest().files == {**files_before, "withdrawn_imports": [ANY]}


def test_large_array_loads_and_oversized_record_is_reported_as_too_large(
    spark, warehouse, tmp_path
):
    def write_and_read_folder(name, records):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"transactions_{name}_20250101000000.json").write_text(
            json.dumps(records)
        )
        return read_landing_folder(spark, str(tmp_path / name), ["transactions"])

    padding = "x" * 100_000
    large_array_df = write_and_read_folder(
        "many", [transaction(str(number), note=padding) for number in range(1700)]
    )
    assert import_files(warehouse, large_array_df, ["transactions"]) == {
        "transactions": 1
    }
    assert (
        warehouse.read(tables.TRANSACTIONS).count()
        == count_records_per_file(large_array_df).first().n_transactions
        == 1700
    )

    oversized_record_df = write_and_read_folder(
        "one", [transaction("t", notes=[padding] * 1400)]
    )
    assert (
        collect_sorted_tuples(find_invalid_documents(oversized_record_df), "fault")
        == [("$ is too large",)]
        and find_unreadable_files(oversized_record_df).isEmpty()
    )
    with pytest.raises(Exception, match="larger than Spark can parse"):
        count_records_per_file(oversized_record_df).collect()
