"""Import files incrementally as they arrive in the landing area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bankloom.jobs.imports import FILE_KINDS, register_files
from bankloom.operators.merge import filter_new_keys
from bankloom.schema.tables import TIMESTAMP_TYPE, Table
from bankloom.scratch import materialize
from bankloom.sources.landing import ARRIVAL_ORDER, list_landing_folder
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse
from bankloom.streaming.runner import for_each_batch, start_stream

_SEEN_FILE_COLUMNS = {
    "file_path": "STRING",
    "landed_at": TIMESTAMP_TYPE,
    "n_bytes": "BIGINT",
}
SEEN_FILES = Table("seen_files", _SEEN_FILE_COLUMNS, key=tuple(_SEEN_FILE_COLUMNS))


def start_file_import(
    files: DataFrame,
    warehouse: Warehouse,
    kinds: Sequence[str] = FILE_KINDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the batch importer on each micro-batch. Files are loaded in arrival order rather than by name."""

    def apply_batch(run: WarehouseTransaction, batch: DataFrame) -> None:
        register_files(run, batch, kinds, ARRIVAL_ORDER).load(run)

    return start_stream(
        files, warehouse, "-".join(["import", *sorted(kinds)]), apply_batch, interval
    )


def watch_folder(
    folder: str,
    warehouse: Warehouse,
    kinds: Sequence[str] = FILE_KINDS,
    interval: str | None = None,
    prefix: str = "",
) -> StreamingQuery:
    """Import a folder's individual files in arrival order, polling once or at every ``interval``.

    Spark's file source either tracks every path on the driver or ignores files past a maximum age. Here the
    stream is only a trigger: executors list the folder, and seen files are tracked in a table committed with the
    data. Driver state is therefore a single offset, there is no age limit, and files modified in place are detected again.
    """

    def poll_folder(batch: DataFrame, batch_id: int) -> None:
        with warehouse.run() as run:
            listing_df = list_landing_folder(warehouse.spark, folder, kinds, prefix)
            new_files_df = materialize(
                filter_new_keys(listing_df, run.read(SEEN_FILES), SEEN_FILES.key)
            )
            if not new_files_df.isEmpty():
                register_files(run, new_files_df, kinds, ARRIVAL_ORDER).load(run)
                run.append(SEEN_FILES, new_files_df)

    trigger_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        trigger_stream,
        warehouse,
        "-".join(["watch", *sorted(kinds)]),
        poll_folder,
        interval,
    )
