"""Write a stream to the warehouse, applying each micro-batch exactly once.

None of these streams uses a watermark. Banks correct transactions that are years old and fetches
arrive months late, so dropping late rows would lose valid data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.jobs.compaction import compact
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

# Number of micro-batches between compactions, which are needed because every batch adds small files.
COMPACT_EVERY = 32


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[WarehouseTransaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch in one warehouse transaction, resuming from the checkpoint for ``name``.

    The batch id is committed with the data, so a batch that Spark replays after a crash is not applied
    twice. Without a trigger ``interval`` such as ``"1 minute"``, the query stops once it has caught up.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.run() as run:
            if batch_id > run.counter(f"last_batch:{name}", default=-1):
                apply_batch(run, batch)
                run.set_counter(f"last_batch:{name}", batch_id)
            else:
                # The batch is already applied, but Spark only commits its state store if the batch is consumed.
                batch.write.format("noop").mode("append").save()

    return for_each_batch(stream, warehouse, name, on_batch, interval)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    action: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``action`` must be idempotent because batches can be replayed."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        action(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(warehouse, min_files=COMPACT_EVERY // 2)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The state tracks the first and last batch containing the row,
    identified by the batch timestamp, which Spark preserves on replay.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
