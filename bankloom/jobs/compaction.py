"""Compact the small files produced by frequent incremental loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from bankloom.operators.input_size import ROW_GROUP_BYTES
from bankloom.sources.warehouse import Warehouse


def compact(warehouse: Warehouse, min_files: int = 2) -> list[str]:
    """Rewrite files below a quarter of both the target size and row count, and return the compacted table names.

    A table is skipped unless its small files come from at least ``min_files`` separate writes. Other files are
    never rewritten, and only their footers are read. Like every job, this requires exclusive write access.
    """
    compacted = []
    with warehouse.run() as run:
        files = warehouse.manifest().files
        for name, table in warehouse.tables().items():
            if len(files[name]) < min_files:
                continue
            small_file_rows = run.read(table).filter(
                f"_metadata.file_size < {ROW_GROUP_BYTES // 4}"
            )
            row_counts = small_file_rows.groupBy("_metadata.file_path").count()
            paths = [
                row[0]
                for row in row_counts.filter(
                    F.col("count") * 4 < warehouse.rows_per_file
                ).collect()
            ]
            if len({path.rpartition("/")[0] for path in paths}) >= min_files:
                rows = run.take_files(
                    table, {path.rpartition("/")[2] for path in paths}
                )
                run.append(table, rows.hint("rebalance", *table.clustering.columns[:1]))
                compacted.append(name)
    return compacted
