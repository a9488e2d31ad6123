"""Import a landing folder and archive processed files, so that only unprocessed files remain in it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.file_names import is_of_kind
from bankloom.jobs.imports import FILE_KINDS, register_files
from bankloom.operators.merge import prune_stored
from bankloom.schema.tables import TIMESTAMP_TYPE, Clustering, Table
from bankloom.scratch import materialize
from bankloom.sources.inbox import FILE_KEY, Inbox
from bankloom.sources.stored_files import with_content
from bankloom.sources.warehouse import Warehouse

_FILE_COLUMNS = {"file_path": "STRING", "landed_at": TIMESTAMP_TYPE}
# Store small files as rows in a few compressed files to avoid per-file listing and open overhead.
ARCHIVED_FILES = Table(
    "archived_files",
    {**_FILE_COLUMNS, "file_name": "STRING", "content": "BINARY"},
    FILE_KEY,
)
# Each file's latest ``status``, and the run that archived it, if any.
FILE_OUTCOMES = Table(
    "file_outcomes",
    {**_FILE_COLUMNS, "status": "STRING", "archived_in": "INT"},
    FILE_KEY,
    clustering=Clustering(("archived_in",)),
)

_RUNS_COUNTER = "archive_runs"


def import_and_archive(
    warehouse: Warehouse,
    inbox: Inbox,
    kinds: Sequence[str] = FILE_KINDS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Import the inbox, then archive and release files that were imported or skipped as duplicates by name.

    Rejected files and files of other kinds remain and are re-evaluated on the next run. The tables, ledger and
    archive are updated in one atomic commit before any file is released. A run never reads the archive.

    Returns the archived files that remain in the folder because an external producer delivered them.
    The producer can now delete them; until then, later runs skip them.
    """
    inbox_files = materialize(inbox.files())
    with warehouse.run(run_at) as run:
        run_number = run.counter(_RUNS_COUNTER, default=0) + 1
        prior_outcomes = prune_stored(
            run.read(FILE_OUTCOMES), inbox_files, FILE_KEY
        ).withColumnRenamed("status", "old_status")
        pending_files = materialize(
            inbox_files.join(prior_outcomes, list(FILE_KEY), "left").filter(
                "archived_in IS NULL"
            )
        )
        registration = register_files(
            run, pending_files.select(inbox_files.columns), kinds
        )
        registration.load(run)

        import_statuses = registration.admitted.selectExpr(
            *FILE_KEY, "'imported' AS status"
        ).union(registration.rejected.selectExpr(*FILE_KEY, "'rejected'"))
        status = F.coalesce(
            "status",
            F.when(is_of_kind("file_name", kinds), "skipped").otherwise("ignored"),
        )
        changed_outcomes = materialize(
            pending_files.join(import_statuses, list(FILE_KEY), "left")
            .withColumn("status", status)
            .withColumn(
                "archived_in",
                F.expr(f"IF(status IN ('imported', 'skipped'), {run_number}, NULL)"),
            )
            .filter("status IS DISTINCT FROM old_status")
        )
        run.append(
            ARCHIVED_FILES,
            with_content(changed_outcomes.filter("archived_in IS NOT NULL")),
        )
        run.upsert(FILE_OUTCOMES, changed_outcomes)
        run.set_counter(_RUNS_COUNTER, run_number)
    archived = prune_stored(
        warehouse.read(FILE_OUTCOMES).filter("archived_in IS NOT NULL"),
        inbox_files,
        FILE_KEY,
    )
    return inbox.release(inbox_files.join(archived, list(FILE_KEY), "left_semi"))


def count_finished_runs(warehouse: Warehouse) -> int:
    return warehouse.manifest().counters.get(_RUNS_COUNTER, 0)


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read archived files, byte for byte, in the landed file schema for reimport or delivery to another inbox."""
    return warehouse.read(ARCHIVED_FILES).selectExpr(
        "file_path", "file_name", "landed_at", "string(content) AS body"
    )


def locate_file_copies(warehouse: Warehouse, inbox: Inbox) -> DataFrame:
    """Return each file's outcome, with the size and SHA-256 checksum of every copy in the archive or inbox."""
    copies = warehouse.read(ARCHIVED_FILES).unionByName(
        with_content(inbox.files()), allowMissingColumns=True
    )
    checksums = copies.selectExpr(
        *FILE_KEY, "bigint(length(content)) AS n_bytes", "sha2(content, 256) AS sha256"
    )
    return warehouse.read(FILE_OUTCOMES).join(checksums, list(FILE_KEY), "full")
