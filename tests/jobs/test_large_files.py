"""Tests for files too large to fit in a single Spark value. The data is synthetic and padded to size."""

import json
from datetime import datetime

from bankloom.jobs.combined_reports import land_report, get_latest_valid_items
from bankloom.jobs.imports import import_files
from bankloom.operators import json_chunks
from bankloom.schema import tables
from bankloom.sources.landing import list_landing_folder
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.statement_files import STATEMENT_COLUMNS, scan_statement_files
from tests.support.frames import collect_sorted_tuples
from tests.support.samples import asset_report, files, landed


def write_report(path, n_accounts, last_mask):
    """Write an asset report with all accounts under one login, so even a single item exceeds the variant size limit."""
    document = asset_report(path.stem[-2:], "", 1)
    item = document["report"]["items"][0]
    (account,) = item["accounts"]
    daily_balances = [
        {**account.pop("historical_balances")[0], "note": "x" * 2000}
    ] * 100
    item["accounts"] = [
        {"historical_balances": daily_balances, **account, "account_id": str(n)}
        for n in range(n_accounts)
    ]
    item["accounts"][-1]["mask"] = last_mask
    path.write_text(json.dumps(document))


def test_200_mb_report_loads_fully_and_invalid_report_loads_no_rows(
    spark, warehouse, tmp_path
):
    (folder := tmp_path / "reports").mkdir()
    write_report(valid_path := folder / "asset_report_01.json", 1000, "1234")
    write_report(folder / "asset_report_00.json", 50, "far too long")
    assert valid_path.stat().st_size > 200e6
    for expected in ({"asset_report": 1}, {}):
        assert (
            import_files(
                warehouse, list_landing_folder(spark, str(folder)), ["asset_report"]
            )
            == expected
        )
    assert [warehouse.read(table).count() for table in tables.ASSET_TABLES] == [
        1,
        1,
        1000,
        0,
        100_000,
    ]
    balance_counts_df = (
        warehouse.read(tables.ASSET_HISTORICAL_BALANCE)
        .groupBy("asset_report_id", "account_id")
        .count()
    )
    assert collect_sorted_tuples(balance_counts_df.drop("account_id").distinct()) == [
        ("01", 100)
    ]
    assert collect_sorted_tuples(warehouse.read(tables.REJECTED_FILES), "detail") == [
        ("$.report.items[].accounts[].mask is invalid",)
    ]


def test_chunked_report_is_quarantined_with_correct_reason(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(json_chunks, "CHUNK_BYTES", 100)
    monkeypatch.setattr(json_chunks, "MAX_ELEMENT_BYTES", 1000)
    text = json.dumps(asset_report("r", "a", 1))
    expected_problems = {
        " ": "empty",
        f"[{text}]": "wrong_root",
        text[:-1]: "malformed",
        text.replace('"mask"', '"unknown": [[1 2]], "mask"'): "malformed",
        text.replace(
            '"mask"', f'"unknown": {"[" * 1500}{"]" * 1500}, "mask"'
        ): "malformed",
        text.replace('"mask"', f'"unknown": "{"x" * 1000}", "mask"'): "too_large",
        text.replace('"transactions": []', '"transactions": [null]'): "invalid",
        text.replace(
            '"transactions": []', '"transactions": [null], "transactions": [ ]'
        ): None,
    }
    landed_files = [
        landed("asset_report", day, body)
        for day, body in enumerate(expected_problems, 1)
    ]
    assert import_files(warehouse, files(spark, *landed_files), ["asset_report"]) == {
        "asset_report": 1
    }
    rejected = collect_sorted_tuples(
        warehouse.read(tables.REJECTED_FILES), "landed_at", "problem"
    )
    assert [problem for _, problem in rejected] == list(expected_problems.values())[:-1]


def test_multiple_tasks_write_single_json_document(spark, data_dirs, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items_df = get_latest_valid_items(
        read_raw(session, data_dirs["sf0.01"], "asset_reports")
    )
    file_name = land_report(items_df, str(tmp_path), "null", datetime(2025, 7, 15))
    assert (
        [path.name for path in tmp_path.iterdir()]
        == [file_name]
        == ["asset_report_20250715000000.json"]
    )
    report = json.loads((tmp_path / file_name).read_text())["report"]
    assert [
        (item["item_id"],) for item in report.pop("items")
    ] == collect_sorted_tuples(items_df, "item_id")
    assert report == {
        "asset_report_id": "null",
        "date_generated": "2025-07-15T00:00:00",
        "days_requested": 731,
    }


def test_statement_file_is_not_read_as_single_value(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1_000_000)
    description = 'two\r\nlines, "quoted"\n' + "x" * 1000
    escaped = description.replace('"', '""')
    record = f'1,"{escaped}",2.50,CAD,INFLOW,,ON\r\n'
    (tmp_path / "statement_B_1.csv").write_text(
        f"﻿{','.join(STATEMENT_COLUMNS)}\r\n{record * 30_000}", newline=""
    )
    statements_df, invalid_files_df = scan_statement_files(
        list_landing_folder(session, str(tmp_path)), str(tmp_path)
    )
    expected = ("1", description, "2.50", "CAD", "INFLOW", None, "ON", 30_000)
    assert (
        collect_sorted_tuples(statements_df.groupBy(*STATEMENT_COLUMNS).count())
        == [expected]
        and invalid_files_df.isEmpty()
    )
