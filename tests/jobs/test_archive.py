from datetime import datetime
from threading import Barrier
from types import SimpleNamespace

import pyarrow as pa
import pytest

from bankloom.jobs.archive import import_and_archive, read_archive
from bankloom.sources.inbox import Inbox, _remove_files
from tests.support.crashes import CrashingWarehouse
from tests.support.frames import collect_sorted_tuples
from tests.support.model import landed_files
from tests.support.samples import files, landed


def test_deletes_only_job_delivered_files_and_only_after_commit(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    delivered_file = landed("liabilities", 1, {"credit": []})
    inbox.deliver(files(spark, delivered_file))
    external_file = tmp_path / "inbox" / "liabilities_Other_20250102000000.json"
    external_file.write_text('{"credit": []}')
    for after_commit in (False, True):
        with pytest.raises(RuntimeError, match="crashed on purpose"):
            import_and_archive(
                CrashingWarehouse(warehouse, after_commit), inbox, ["liabilities"]
            )
        assert inbox.files().count() == 2

    remaining_df = import_and_archive(warehouse, inbox, ["liabilities"])
    assert (
        collect_sorted_tuples(remaining_df, "file_name")
        == collect_sorted_tuples(inbox.files(), "file_name")
        == [(external_file.name,)]
    )
    expected_archive = [
        (delivered_file["file_path"], delivered_file["body"]),
        (f"file:{external_file}", external_file.read_text()),
    ]
    assert collect_sorted_tuples(
        read_archive(warehouse), "file_path", "body"
    ) == sorted(expected_archive)


def test_deletes_files_concurrently_and_ignores_only_file_not_found(monkeypatch):
    barrier = Barrier(3, timeout=30)
    errors = {"root/gone": FileNotFoundError, "root/locked": PermissionError}

    def delete_file(path):
        barrier.wait()
        if path in errors:
            raise errors[path]

    def remove(*names):
        return sum(
            map(len, _remove_files("store://", [pa.record_batch({"stored_as": names})]))
        )

    monkeypatch.setattr(
        "bankloom.sources.inbox.opened",
        lambda uri: (SimpleNamespace(delete_file=delete_file), "root"),
    )
    assert remove("a", "gone", "b") == 3
    with pytest.raises(PermissionError):
        remove("a", "locked", "b")
