"""Read landed files as rows of ``file_path``, ``file_name``, ``landed_at`` and ``body``.

The rows come from a folder of individual files or from an archive table with one row per file.
Prefer the archive once there are millions of files: it avoids listing them and opening each one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.functions.file_names import (
    FILE_EXTENSIONS,
    parse_file_bank,
    parse_file_kind,
    parse_file_timestamp,
    is_of_kind,
)
from bankloom.operators.input_size import count_input_files
from bankloom.session import distribute_package
from bankloom.sources.filesystem import Folder
from bankloom.sources.stored_files import list_files, opened, uri_to_path_sql

FILE_ORDER = ("fetched_at", "file_name", "landed_at", "file_path")
ARRIVAL_ORDER = ("landed_at", "file_path")

# By default, Spark packs at most 32 files into a partition, however small they are.
FILES_PER_TASK = 1_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"

# Archived files are extracted to "<percent-encoded path>@<arrival time>.<extension>".
_ENCODED_PATH_SQL = "replace(url_encode(file_path), '%2F', '/')"
_PORTABLE_SEGMENT_PATTERN = "[A-Za-z0-9%][A-Za-z0-9_.+%-]{0,200}"
_CAN_UNPACK_SQL = rf"""body != '' AND endswith(file_path, '/' || file_name) AND NOT contains(file_name, '/')
    AND {_ENCODED_PATH_SQL} RLIKE r'^({_PORTABLE_SEGMENT_PATTERN}/){{1,12}}{_PORTABLE_SEGMENT_PATTERN}\z'"""
_STORED_AS_SQL = f"""concat(
    {_ENCODED_PATH_SQL}, '@', translate(string(landed_at), ' :', 'T_'), '.', substring_index(file_name, '.', -1)
)"""


def add_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add columns parsed from the file name: ``kind``, ``bank`` and ``fetched_at`` (defaults to ``landed_at``)."""
    return files_df.withColumns(
        {
            "kind": parse_file_kind("file_name"),
            "bank": parse_file_bank("file_name"),
            "fetched_at": F.coalesce(parse_file_timestamp("file_name"), "landed_at"),
        }
    )


def filter_files_by_kind(files_df: DataFrame, *kinds: str) -> DataFrame:
    """Return the files of the given kinds, with metadata parsed from their names."""
    return add_file_metadata(files_df.filter(is_of_kind("file_name", kinds)))


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    kinds: Sequence[str],
    prefix: str = "",
    landed_after: datetime | None = None,
) -> DataFrame:
    """Recursively read the files of the given kinds from a folder.

    ``prefix`` is any text preceding the kind in the file names. ``landed_at`` is the modification
    time in UTC; files modified before ``landed_after`` are skipped without being opened.
    """
    options = _build_listing_options(kinds, prefix)
    if landed_after:
        options |= {
            "modifiedAfter": landed_after.isoformat(timespec="seconds"),
            "timeZone": "UTC",
        }
    files_df = _scan_files(spark, folder, options)
    if files_df.count() < count_input_files(files_df):
        files_df = files_df.unionByName(_find_empty_files(files_df))
    return _to_landed_files(files_df, prefix)


def _scan_files(spark: SparkSession, folder: str, options: dict[str, str]) -> DataFrame:
    files_df = spark.read.format("binaryFile").options(**options).load(folder)
    return files_df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            count_input_files(files_df) // FILES_PER_TASK,
        )
    )


def _find_empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never scans. The listing stays in the JVM."""
    spark = files_df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    listing_jdf = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    scanned_df = files_df.selectExpr(
        "regexp_replace(_metadata.file_path, ':/(?!/)', ':///')"
    )
    distribute_package(spark)
    return (
        DataFrame(listing_jdf, spark)
        .subtract(scanned_df)
        .mapInArrow(_stat_empty_files, _BINARY_FILE_SCHEMA)
    )


def _stat_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        filesystem, path = opened(uri)
        columns = {
            "modificationTime": [filesystem.get_file_info(path).mtime],
            "length": [0],
            "content": [b""],
        }
        yield pa.record_batch(
            {"path": [unquote(uri).replace(":///", ":/", 1)], **columns}
        )


def list_landing_folder(
    spark: SparkSession,
    folder: str,
    kinds: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """List landed files on the executors, returning ``stored_at`` and ``n_bytes`` instead of ``body``.

    Unlike with ``read_landing_folder``, an import opens only new files and reads asset reports of any size in ranges.
    """
    basename = F.substring_index("file_path", "/", -1)
    listing_df = list_files(spark, folder).withColumn(
        "file_path", F.expr(uri_to_path_sql("stored_at"))
    )
    files_df = listing_df.filter(basename.startswith(prefix)).withColumn(
        "file_name", F.substr(basename, F.lit(len(prefix) + 1))
    )
    return (
        files_df if kinds is None else files_df.filter(is_of_kind("file_name", kinds))
    )


def _build_listing_options(kinds: Sequence[str], prefix: str) -> dict[str, str]:
    patterns = ",".join(f"{prefix}{kind}_*.{FILE_EXTENSIONS[kind]}" for kind in kinds)
    return {"pathGlobFilter": f"{{{patterns}}}", "recursiveFileLookup": "true"}


def _to_landed_files(binary_files_df: DataFrame, prefix: str) -> DataFrame:
    return binary_files_df.selectExpr(
        "path AS file_path",
        f"substring(substring_index(path, '/', -1), {len(prefix) + 1}) AS file_name",
        f"timestampadd(MICROSECOND, unix_micros(modificationTime), {_EPOCH_SQL}) AS landed_at",
        "CAST(content AS STRING) AS body",
    )


def restore_landing_folder(
    archive_df: DataFrame, folder: str, kinds: Sequence[str]
) -> DataFrame:
    """Extract archived files of the given kinds into a new folder and read them back.

    Each new path encodes the original path and arrival time, so the rows match the archive without
    a join. Empty files, and paths that would be hidden or escape the folder, are read from the archive.
    """
    spark = archive_df.sparkSession
    target = Folder(spark, folder)
    target.create()
    files_df = archive_df.filter(is_of_kind("file_name", kinds)).select(
        "file_path", "file_name", "landed_at", "body"
    )
    distribute_package(spark)
    extractable_df = files_df.filter(_CAN_UNPACK_SQL).selectExpr(
        f"{_STORED_AS_SQL} AS stored_as", "body"
    )
    extracted_count = extractable_df.mapInArrow(
        partial(write_files, target.uri), "stored_as STRING"
    ).count()

    stored_as_sql = f"substring(file_path, {len(target.qualified_path) + 2})"
    restored_df = _to_landed_files(
        _scan_files(spark, folder, _build_listing_options(kinds, "")), ""
    ).selectExpr(
        f"url_decode(substring_index({stored_as_sql}, '@', 1)) AS file_path",
        "url_decode(substring_index(file_name, '@', 1)) AS file_name",
        r"CAST(translate(regexp_extract(file_name, r'@(.*)\.', 1), '_', ':') AS TIMESTAMP_NTZ) AS landed_at",
        "body",
    )
    return (
        restored_df
        if extracted_count == files_df.count()
        else restored_df.unionByName(files_df.filter(f"NOT ({_CAN_UNPACK_SQL})"))
    )


def write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``body`` to its ``stored_as`` path. The writes are idempotent, so task retries are safe."""
    filesystem, root = opened(folder_uri)
    for batch in batches:
        paths = [f"{root}/{path}" for path in batch["stored_as"].to_pylist()]
        for parent in set(map(posixpath.dirname, paths)):
            filesystem.create_dir(parent)
        for path, body in zip(paths, batch["body"]):
            with filesystem.open_output_stream(path, compression=None) as stream:
                stream.write(body.as_buffer())
        yield batch.drop_columns("body")
