"""Estimate a DataFrame's input size from its file listing, without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Roughly the amount of compressed JSON needed to justify the overhead of a task.
MIN_BYTES_PER_TASK = 384 * 1024
# Default Parquet row group size. A row group is the smallest split that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this size, detecting hot keys or avoiding a shuffle costs more than it saves.
SMALL_INPUT_BYTES = 8 * 1024 * 1024


def count_input_files(rows: DataFrame) -> int:
    """Count the input files. Avoids ``DataFrame.inputFiles``, which copies each path into Python one at a time."""
    return len(rows._jdf.inputFiles())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of all inputs. Spark reports a very large value when a size is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    return estimate_input_bytes(rows) < SMALL_INPUT_BYTES


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input has too few files to use all cores.

    Inputs with many files, or large files that Spark splits, are already read in parallel and are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_input_bytes(rows)
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    if (
        n_tasks < 2
        or n_bytes >= n_cores * ROW_GROUP_BYTES
        or not 0 < count_input_files(rows) < n_cores
    ):
        return rows
    return rows.repartition(n_tasks)
