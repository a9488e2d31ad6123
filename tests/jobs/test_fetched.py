"""Tests for loading and deleting typed fetches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from bankloom.analytics.matching import find_transfer_pairs
from bankloom.jobs.retention import delete_imports, purge_unlinked
from bankloom.operators import merge
from bankloom.plans import upkeep
from bankloom.schema import tables
from bankloom.scratch import materialize
from bankloom.sources.raw_tables import read_raw
from tests.support.frames import assert_same_rows, read_raw_rows, collect_sorted_tuples
from tests.support.samples import files


def account(fetch_id, day, current_balance, row_pos=0, **overrides):
    timestamp = datetime(2025, 1, day)
    metadata = {
        "fetch_id": fetch_id,
        "row_pos": row_pos,
        "token_id": 1,
        "fetched_at": timestamp,
        "received_at": timestamp,
    }
    return {
        **metadata,
        "account_id": "a",
        "balances": {"current": current_balance},
        **overrides,
    }


def test_purge_keeps_linked_rows_and_is_idempotent(
    spark, data_dirs, warehouse, tmp_path
):
    data_dir = data_dirs["awkward"]
    assert not upkeep.purge_unlinked_logins(
        spark, data_dir, output=str(tmp_path)
    ).isEmpty()

    linked_token_ids = {
        login["token_id"]
        for login in read_raw_rows(data_dir, "bank_logins")
        if login["access_token"]
    }
    stored_tables = {
        table: warehouse.read(table) for table in warehouse.tables().values()
    }
    assert len(stored_tables) == 4
    for table, df in stored_tables.items():
        assert_same_rows(
            df,
            [
                row
                for row in read_raw_rows(data_dir, table.name)
                if row["token_id"] in linked_token_ids
            ],
        )
    assert purge_unlinked(
        warehouse, stored_tables, read_raw(spark, data_dir, "bank_logins")
    ).isEmpty()


def test_split_superseded_does_not_shuffle_retained_rows(
    spark, as_if_large, monkeypatch
):
    stored_df = materialize(spark.range(5000).selectExpr("id", "1L AS file_import_id"))
    incoming_df = materialize(
        spark.range(4900, 5100).selectExpr("id", "2L AS file_import_id")
    )
    materialized_counts = []
    monkeypatch.setattr(
        merge,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    retained_df, superseded_df = merge.split_superseded(stored_df, incoming_df, ["id"])
    assert collect_sorted_tuples(retained_df) == [
        (n, 1) for n in range(4900)
    ] and collect_sorted_tuples(superseded_df) == [(n, 2) for n in range(4900, 5000)]
    assert 100 <= sum(materialized_counts) < 250
