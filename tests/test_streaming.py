"""Test that streaming queries produce the same tables regardless of micro-batch boundaries, restarts and replays."""

import json
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from bankloom.schema import tables
from bankloom.streaming import balances, replies, runner, statements, transactions
from bankloom.streaming.files import watch_folder
from tests.support.crashes import CrashingWarehouse
from tests.support.frames import collect_sorted_tuples
from tests.support.samples import asset_report, transaction

STREAMS = {
    "stream_account_balances": (
        "fetched_accounts",
        balances.start_account_balances,
        balances.ACCOUNT_BALANCES,
    ),
    "stream_daily_spend": (
        "fetched_transactions",
        transactions.start_daily_spend,
        transactions.DAILY_SPEND,
    ),
    "stream_settlements": (
        "fetched_transactions",
        transactions.start_settlements,
        transactions.SETTLEMENTS,
    ),
    "stream_provider_errors": (
        "provider_replies",
        replies.start_reply_monitor,
        replies.HOURLY_REPLIES,
    ),
    "stream_enrich_statements": (
        "card_statements",
        statements.start_enrichment,
        statements.ENRICHED_STATEMENTS,
    ),
}


def crash_then_restart(start_query, source, warehouse, after_commit):
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        start_query(
            source, CrashingWarehouse(warehouse, after_commit)
        ).awaitTermination()
    return start_query(source, warehouse)


def test_watch_folder_loads_files_exactly_once_in_arrival_order(
    spark, warehouse, tmp_path
):
    landing_dir = Path(tmp_path, "landing")
    kinds = ["transactions", "asset_report"]
    landing_dir.mkdir()

    def write_file(name, document, mtime):
        (landing_dir / name).write_text(json.dumps(document))
        os.utime(landing_dir / name, (mtime, mtime))

    def ingest_with_restart(after_commit):
        crash_then_restart(
            partial(watch_folder, kinds=kinds),
            str(landing_dir),
            warehouse,
            after_commit,
        ).awaitTermination()

    write_file(
        "transactions_B_20250109000000.json",
        [transaction("t", amount=1)],
        mtime=1_700_000_000,
    )
    write_file(
        "asset_report_20250101000000.json",
        asset_report("r", "a", 5),
        mtime=1_700_000_000,
    )
    ingest_with_restart(after_commit=True)
    write_file(
        "transactions_B_20250101000000.json",
        [transaction("t", amount=2)],
        mtime=1_600_000_000,
    )
    ingest_with_restart(after_commit=False)

    assert collect_sorted_tuples(warehouse.read(tables.TRANSACTIONS), "amount") == [
        (2,)
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.TRANSACTIONS_HISTORY), "amount"
    ) == [(1,)]
    assert collect_sorted_tuples(
        warehouse.read(tables.ASSET_HISTORICAL_BALANCE), "balance"
    ) == [(5,)]


def test_watch_folder_loads_late_and_repaired_files_without_checkpointing_paths(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 4)
    landing_dir = tmp_path / "landing"

    def write_and_ingest(day, body, mtime):
        path = landing_dir / str(day) / f"transactions_B_2025010{day}000000.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        os.utime(path, (mtime, mtime))
        watch_folder(str(landing_dir), warehouse, ["transactions"]).awaitTermination()

    write_and_ingest(1, "", mtime=1_700_000_000)
    write_and_ingest(2, "[]", mtime=1_700_000_001)
    write_and_ingest(3, "[]", mtime=1)
    write_and_ingest(1, json.dumps([transaction("repaired")]), mtime=1_700_000_002)

    assert collect_sorted_tuples(
        warehouse.read(tables.IMPORTS).selectExpr("import_id", "day(fetched_at)")
    ) == [(1, 2), (2, 3), (3, 1)]
    assert collect_sorted_tuples(warehouse.read(tables.REJECTED_FILES), "problem") == [
        ("empty",)
    ]
    checkpoint_files = (
        path
        for path in Path(warehouse.root, "_checkpoints").rglob("*")
        if path.is_file()
    )
    assert not any(b"transactions_B" in path.read_bytes() for path in checkpoint_files)
    assert len(warehouse.manifest().files["seen_files"]) == 1
