"""Read statement CSV files whose headers differ from file to file.

Spark's CSV source assumes one column order for all the files it reads. Here fields are read by
position and mapped to columns using each file's header. Files in a directory are streamed through
the CSV source; file contents already stored in a table are parsed with regular expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.scratch import materialize
from bankloom.sources.landing import filter_files_by_kind
from bankloom.sources.stored_files import uri_to_path_sql, with_content

STATEMENT_COLUMNS = (
    "id",
    "description",
    "amount",
    "iso_currency_code",
    "direction",
    "city",
    "region",
)

# Maximum number of bytes read from the start of a file to find its header.
HEADER_BYTES = 64 * 1024

# A fixed line separator keeps Spark from changing the line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "recursiveFileLookup": True,
}

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


class StatementRows(NamedTuple):
    """Parsed rows of string fields, and the files rejected for missing a required column.

    Rows have ``file_path``, the ``record`` as CSV and ``STATEMENT_COLUMNS``. Unusable files have
    ``file_path``, ``reason`` and their header as ``record``.
    """

    rows: DataFrame
    unusable_files: DataFrame


def _fields(record: str) -> str:
    """Build SQL that splits a CSV record into unquoted fields, converting empty fields to null."""
    unescaped = (
        f"""replace(regexp_extract(field, r'^{_QUOTED_FIELD_PATTERN}', 1), '""', '"')"""
    )
    unquoted = f"""IF(startswith(field, '"'), {unescaped} || regexp_replace(field, r'^{_QUOTED_FIELD_PATTERN}', ''), field)"""
    return f"transform(regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1), field -> nullif({unquoted}, ''))"


def read_statement_files(files: DataFrame) -> StatementRows:
    """Parse the statement files among the landed files. Each file is held in memory as a single value."""
    parsed = _parse_csv_layout(filter_files_by_kind(files, "statement"))
    records = "explode(IF(size(lacking) = 0, slice(records, 2, size(records)), NULL)) AS record"
    rows = parsed.selectExpr("file_path", "places", records).selectExpr(
        "*", f"{_fields('record')} AS fields"
    )
    return StatementRows(_select_statement_columns(rows), _find_invalid_headers(parsed))


def scan_statement_files(
    listing: DataFrame, folder: str, names: str = "*statement_*.csv"
) -> StatementRows:
    """Stream records from the statement files in ``listing``, located under ``folder`` by the ``names`` glob.

    Only the start of each file is read up front, to parse its header. Files can therefore be far larger than
    task memory, and one scan handles any number of column layouts. Supports LF and CRLF line endings.
    """
    prefixes = with_content(
        filter_files_by_kind(listing, "statement"),
        length=f"least(n_bytes, {HEADER_BYTES})",
    )
    parsed = _parse_csv_layout(
        prefixes.withColumn("body", F.col("content").cast("STRING"))
    )
    layouts = materialize(
        parsed.selectExpr(
            *("file_path", "places", "lacking"),
            "slice(records, 1, 1) AS records",
            f"{uri_to_path_sql('stored_at')} AS stored_path",
        )
    )
    valid_layouts = layouts.filter("size(lacking) = 0").drop("lacking", "records")
    # Read one more field than any layout needs, to detect whether a required field is the last on its line.
    n_fields = (valid_layouts.agg(F.max(F.array_max("places"))).first()[0] or 0) + 1
    schema = ", ".join(f"field_{index} STRING" for index in range(n_fields))
    scanned = (
        listing.sparkSession.read.schema(schema)
        .options(**_CSV_OPTIONS, pathGlobFilter=names)
        .csv(folder)
    )

    is_last = "size(array_compact(slice(raw, place + 2, size(raw)))) = 0"
    trimmed = rf"IF(endswith(field, '\r') AND {is_last}, left(field, length(field) - 1), field)"
    rows = (
        scanned.selectExpr(
            f"{uri_to_path_sql('_metadata.file_path')} AS stored_path",
            "array(*) AS raw",
        )
        .filter(r"NOT (raw[0] <=> '\r' AND size(array_compact(raw)) = 1)")
        .selectExpr(
            "stored_path",
            f"transform(raw, (field, place) -> nullif({trimmed}, '')) AS fields",
        )
        .join(valid_layouts, "stored_path")
    )
    record = F.to_csv(
        F.struct(*(F.col("fields")[index] for index in range(n_fields))),
        {"escape": '"'},
    )
    return StatementRows(
        _select_statement_columns(rows.withColumn("record", record)),
        _find_invalid_headers(layouts),
    )


def _parse_csv_layout(files: DataFrame) -> DataFrame:
    """Split ``body`` into ``records`` and add header column positions (``places``) and missing columns (``lacking``)."""
    names = ", ".join(f"'{name}'" for name in STATEMENT_COLUMNS)
    text = r"regexp_replace(body, r'^\x{FEFF}', '')"
    return (
        files.selectExpr(
            "*", f"regexp_extract_all({text}, r'{_RECORD_PATTERN}', 0) AS records"
        )
        .selectExpr("*", f"coalesce({_fields('get(records, 0)')}, array()) AS header")
        .selectExpr(
            "*",
            f"array_except(array({names}), header) AS lacking",
            f"transform(array({names}), name -> CAST(array_position(header, name) AS INT)) AS places",
        )
    )


def _select_statement_columns(df: DataFrame) -> DataFrame:
    columns = (
        f"try_element_at(fields, places[{index}]) AS {name}"
        for index, name in enumerate(STATEMENT_COLUMNS)
    )
    return df.selectExpr("file_path", "record", *columns)


def _find_invalid_headers(layouts: DataFrame) -> DataFrame:
    return layouts.filter("size(lacking) > 0").selectExpr(
        "file_path",
        "'header lacks ' || array_join(lacking, ', ') AS reason",
        "get(records, 0) AS record",
    )
