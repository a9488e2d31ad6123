"""Replay a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.sources.filesystem import Folder


def backfill(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int,
    inbox_path: str,
) -> None:
    """Write ``df`` to ``inbox_path`` in batches of roughly equal size, split by date ranges of ``arrival_col``.

    After each batch the query starts, catches up and stops, so every later batch resumes from the
    checkpoint. Rows with a null arrival time go first. Batches that are already fully written are
    not rewritten, so the backfill is resumable and idempotent.
    """
    spark = df.sparkSession
    day_expr = f"unix_date(to_date({arrival_col}))"
    quantiles = [index / n_batches for index in range(1, n_batches)]
    boundaries = (
        df.select(F.percentile(F.expr(day_expr), quantiles)).first()[0]
        if quantiles
        else None
    )
    for batch_index, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *sorted(set(boundaries or [])), None])
    ):
        batch_df = df
        if lower_bound is not None:
            batch_df = batch_df.filter(f"{day_expr} > {lower_bound}")
        if upper_bound is not None:
            batch_df = batch_df.filter(
                f"{day_expr} <= {upper_bound} OR {arrival_col} IS NULL"
            )
        if not Folder(spark, f"{inbox_path}/{batch_index}").has("_SUCCESS"):
            batch_df.write.mode("append").parquet(f"{inbox_path}/{batch_index}")
        start_query(
            spark.readStream.schema(df.schema).parquet(
                inbox_path, recursiveFileLookup=True
            )
        ).awaitTermination()
