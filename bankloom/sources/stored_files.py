"""List, read and write individual files on the executors, keeping file names and contents off the driver.

A file *listing* has one row per file, with its URI (``stored_at``) and size (``n_bytes``). Contents are read on demand.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import accumulate
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from bankloom.functions.times import to_iso_json
from bankloom.operators.sequences import ROW_INDEX_BITS, with_increasing_ids
from bankloom.scratch import materialize, temporary_scratch
from bankloom.session import distribute_package
from bankloom.sources.filesystem import Folder

# Flush buffered file contents to Spark once this many bytes have been read.
BATCH_BYTES = 16 * 1024 * 1024

_FILE_ENTRY_SCHEMA = pa.schema(
    {"stored_at": pa.string(), "landed_at": pa.timestamp("us"), "n_bytes": pa.int64()}
)


def opened(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to its file system and path."""
    scheme, authority, path, _, _ = urlsplit(uri)
    filesystem, root = _get_filesystem(scheme.replace("s3a", "s3"), authority)
    return filesystem, root.rstrip("/") + unquote(path)


@lru_cache
def _get_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")


def uri_to_path_sql(uri: str) -> str:
    """Build SQL that normalizes a URI column to the path Spark reports: with its scheme, but not percent-encoded."""
    return f"regexp_replace(url_decode(replace({uri}, '+', '%2B')), '^([a-z0-9]+):///', '$1:/')"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under a directory, with their UTC modification time as ``landed_at``.

    Subdirectories at each level are listed in parallel. As in Spark, names that start with ``_`` or ``.`` are skipped.
    """
    distribute_package(spark)
    schema = from_arrow_schema(_FILE_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    n_tasks = spark.sparkContext.defaultParallelism
    folders = spark.range(1, numPartitions=1).select(
        F.lit(Folder(spark, folder).uri.rstrip("/"))
    )
    levels = []
    while True:
        levels.append(materialize(folders.mapInArrow(_entries, schema)))
        subfolders = levels[-1].where("n_bytes IS NULL").select("stored_at")
        if not (n_subfolders := subfolders.count()):
            return reduce(DataFrame.union, levels).where("n_bytes IS NOT NULL")
        folders = subfolders.repartition(min(n_subfolders, n_tasks))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        filesystem, path = opened(uri)
        entries = [
            entry
            for entry in filesystem.get_file_info(FileSelector(path))
            if entry.base_name[0] not in "_."
        ]
        columns = (
            [f"{uri}/{quote(entry.base_name, safe='')}" for entry in entries],
            [
                entry.mtime_ns and entry.mtime_ns // 1_000_000 * 1000
                for entry in entries
            ],
            [
                None if entry.type == FileType.Directory else entry.size or 0
                for entry in entries
            ],
        )
        yield pa.record_batch(list(columns), schema=_FILE_ENTRY_SCHEMA)


def with_content(
    listing: DataFrame, start: str = "0", length: str = "n_bytes"
) -> DataFrame:
    """Add each file's bytes as ``content``. The SQL expressions ``start`` and ``length`` select a byte range."""
    spark = listing.sparkSession
    distribute_package(spark)
    ranges = listing.selectExpr(
        "*", f"bigint({start}) AS _start", f"bigint({length}) AS _length"
    )
    partitioned = ranges.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "stored_at", "_start"
    )
    return partitioned.mapInArrow(
        _read_ranges, StructType([*listing.schema]).add("content", "binary")
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.drop_columns(["_start", "_length"])
        contents = []
        n_bytes = 0
        for end, byte_range in enumerate(
            batch.select(["stored_at", "_start", "_length"]).to_pylist(), 1
        ):
            filesystem, path = opened(byte_range["stored_at"])
            with filesystem.open_input_file(path) as file:
                contents.append(
                    file.read_at(byte_range["_length"], byte_range["_start"])
                )
            n_bytes += byte_range["_length"]
            if n_bytes >= BATCH_BYTES or end == len(batch):
                yield rows[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0


def write_json_list(
    records: DataFrame,
    key: str,
    folder: str,
    name: str,
    prefix: str = "[",
    suffix: str = "]",
) -> None:
    """Write rows as JSON objects between ``prefix`` and ``suffix``, sorted by the unique string column ``key``.

    Does nothing if the file already exists.
    """
    spark = records.sparkSession
    if Folder(spark, folder).has(name):
        return
    envelope = spark.sql(
        "SELECT * FROM VALUES (0, '', :head), (2, '', :tail)",
        {"head": prefix, "tail": suffix},
    )
    with temporary_scratch(spark):
        serialized = materialize(
            records.select(key, to_iso_json(F.struct(*records.columns)).alias("text"))
        )
        separator = F.when(F.col(key) > serialized.agg(F.min(key)).scalar(), ",\n")
        elements = serialized.select(
            F.lit(1).alias("section"),
            key,
            F.concat_ws("", separator, "text").alias("text"),
        )
        write_single_file(elements.union(envelope), ["section", key], folder, name)


def write_single_file(
    df: DataFrame, sort_keys: list[str], folder: str, name: str
) -> None:
    """Atomically write the ``text`` column, ordered by ``sort_keys``, to a single new file.

    Rows are sorted into chunks whose sizes determine their byte offsets. On a mounted file system, tasks write their
    chunks at those offsets in parallel. Other stores allow only one writer, so a single task streams all rows.
    """
    spark = df.sparkSession
    target = Folder(df.sparkSession, folder)
    distribute_package(spark)
    numbered = materialize(
        with_increasing_ids(df, sort_keys, "place").select("place", "text")
    )
    chunked = numbered.withColumn("stretch", F.shiftright("place", ROW_INDEX_BITS))
    sizes = dict(
        sorted(chunked.groupBy("stretch").agg(F.sum(F.octet_length("text"))).collect())
    )
    target.create()
    with target.drafting(name) as temp_name:
        uri = f"{target.uri.rstrip('/')}/{temp_name}"
        if uri.startswith("file:"):
            starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
            partitioned, write = chunked.repartition(len(sizes), "stretch"), partial(
                _write_at_offsets, uri, starts
            )
        else:
            partitioned, write = chunked.repartition(1), partial(_write_as_stream, uri)
        partitioned.sortWithinPartitions("place").mapInArrow(
            write, "place BIGINT"
        ).count()


def _write_at_offsets(
    uri: str, starts: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each chunk at its byte offset. Idempotent: a retried task writes the same bytes at the same offsets."""
    current_chunk_id = None
    with open(os.open(opened(uri)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
        for batch in batches:
            for chunk_id, text in zip(batch["stretch"].to_pylist(), batch["text"]):
                if chunk_id != current_chunk_id:
                    file.seek(starts[current_chunk_id := chunk_id])
                file.write(text.as_buffer())
            yield batch.select(["place"])


def _write_as_stream(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = opened(uri)
    with filesystem.open_output_stream(path, compression=None) as stream:
        for batch in batches:
            for text in batch["text"]:
                stream.write(text.as_buffer())
            yield batch.select(["place"])
