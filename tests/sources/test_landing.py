import gzip
import json
import os
from datetime import datetime, timezone
from pathlib import Path

import pytest
from bankloom.jobs.imports import import_files
from bankloom.schema.documents import TRANSACTION
from bankloom.schema.tables import REJECTED_FILES
from bankloom.sources.filesystem import Folder
from bankloom.sources.landing import read_landing_folder, restore_landing_folder
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.snapshots import Feed, LandingArea
from tests.support.frames import assert_same_rows, collect_sorted_tuples
from tests.support.model import landed_files

POSITIONS_FEED = Feed("positions", {"row_pos": "INT"}, ("row_pos",), ("row_pos",))


def test_read_landing_folder_returns_decoded_names_and_utc_timestamps(spark, tmp_path):
    name = "transactions_My 100%+Bank_20250101000000.json"
    (tmp_path / "monday").mkdir()
    for file_name in (
        f"acme_{name}",
        f"acme_{name}.tmp",
        "acme_liabilities_B_1.json",
        name,
    ):
        (tmp_path / "monday" / file_name).write_text("[\n]")
    mtime = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc).timestamp()
    os.utime(tmp_path / "monday" / f"acme_{name}", (mtime, mtime))

    files_df = read_landing_folder(
        spark, str(tmp_path), ["transactions"], prefix="acme_"
    )
    assert collect_sorted_tuples(files_df, "file_name", "landed_at", "body") == [
        (name, datetime(2025, 3, 9, 2, 30), "[\n]")
    ]
    for minute, n_files in ((29, 1), (31, 0)):
        since = datetime(2025, 3, 9, 2, minute)
        assert (
            read_landing_folder(
                spark, str(tmp_path), ["transactions"], "acme_", since
            ).count()
            == n_files
        )


def test_zero_byte_file_is_quarantined(spark, warehouse, tmp_path):
    folder = tmp_path / "a folder"
    folder.mkdir()
    (folder / "transactions_100%+Bank_20250101000000.json").touch()
    (folder / "transactions_Other 5%_20250101000000.json").write_text("[]")
    for expected in ({"transactions": 1}, {}):
        files_df = read_landing_folder(spark, str(folder), ["transactions"])
        assert import_files(warehouse, files_df, ["transactions"]) == expected
    path = f"file:{folder}/transactions_100%+Bank_20250101000000.json"
    assert collect_sorted_tuples(
        warehouse.read(REJECTED_FILES), "file_path", "problem"
    ) == [(path, "empty")]


def test_restore_matches_archive_and_prevents_path_traversal(
    spark, data_dirs, tmp_path
):
    archive_df = read_raw(spark, data_dirs["awkward"], "landed_files")
    restored_df = restore_landing_folder(
        archive_df, str(tmp_path / "a folder"), ["transactions", "statement"]
    )
    expected = landed_files(data_dirs["awkward"], "transactions", "statement")
    assert_same_rows(
        restored_df,
        [{name: file[name] for name in archive_df.columns} for file in expected],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["a folder"]


def test_filtered_read_prunes_partitions(spark, landing, tmp_path):
    fetches = [
        (kind, bank, datetime(2025, month, 5), 0)
        for kind in ("accounts", "liabilities")
        for bank in ("A", "B/1", "Crédit", "")
        for month in (1, 2)
    ]
    df = spark.createDataFrame(
        fetches, "kind STRING, bank STRING, fetched_at TIMESTAMP_NTZ, row_pos INT"
    )
    for bank_groups in (2, 64):
        LandingArea(spark, landing.root, bank_groups).land(
            POSITIONS_FEED, df.coalesce(1)
        )
    # Corrupt every file that partition pruning should skip.
    for part_file in tmp_path.rglob("part-*.json"):
        if "kind=accounts/month=2025-02" not in str(
            part_file
        ) or '"B/1"' not in part_file.read_text(encoding="utf-8"):
            Path(part_file).write_text("not JSON")

    february = (datetime(2025, 2, 1), datetime(2025, 2, 28))
    filtered_df = landing.read(
        POSITIONS_FEED, kind="accounts", bank="B/1", fetched_between=february
    )
    assert (
        collect_sorted_tuples(filtered_df)
        == [("accounts", "B/1", datetime(2025, 2, 5), 0)] * 2
    )


def test_uncommitted_batch_is_not_read(spark, landing, monkeypatch):
    df = spark.sql(
        "SELECT 'accounts' kind, 'B' bank, TIMESTAMP_NTZ '2025-01-01' fetched_at, 0 row_pos"
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "publish")
        landing.land_new(POSITIONS_FEED, df)
    assert landing.read(POSITIONS_FEED).isEmpty()
    for _ in range(2):
        landing.land_new(POSITIONS_FEED, df.union(df))
    assert collect_sorted_tuples(landing.read(POSITIONS_FEED)) == collect_sorted_tuples(
        df
    )
