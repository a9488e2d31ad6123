"""Strictly parse JSON bodies and extract nested values, entirely in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.operators.validation import first_validation_error
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.session import ALLOW_DUPLICATE_KEYS_CONF

ARRAY_ROOTED_KINDS = ("transactions", "accounts", "enriched")
TOO_LARGE = "too_large"
# If several parts of a document have problems, the lowest-ranked problem is reported.
PROBLEM_RANK = f"array_position(array('empty', 'malformed', 'wrong_root', '{TOO_LARGE}', 'invalid'), problem)"

_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_FIRST_CHARACTER = r"left(ltrim(' \t\r\n', body), 1)"
_IS_UNPARSED = "document IS NULL AND records IS NULL"
# A body smaller than this cannot exceed Spark's 128 MiB variant size limit.
_SAFE_VARIANT_SIZE = 16 * 1024 * 1024


def parse_documents(df: DataFrame) -> DataFrame:
    """Parse ``body`` if it is exactly one JSON value: an array into ``records``, anything else into ``document``.

    ``document`` is a variant and ``records`` is an array of variants; the unused column is null. Spark's
    variant size limit therefore applies to each record rather than to the whole array.

    Spark's parsers stop after the first value and ignore trailing text. To detect it, the body is parsed
    as the first element of an array whose second element is a random sentinel: any trailing text either
    makes that array invalid or displaces the sentinel.

    Duplicate keys resolve to their last value, which Spark supports only through a session config.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"Reading provider documents needs {ALLOW_DUPLICATE_KEYS_CONF}=true, as build_session sets it."
        )
    is_array = f"{_FIRST_CHARACTER} = '['"
    as_array = f"""from_json(concat('[', body, ',["{_SENTINEL}"]]'), 'ARRAY<ARRAY<VARIANT>>', {_STRICT_JSON_OPTIONS})"""
    as_value = f"""try_parse_json(concat('[', body, ',"{_SENTINEL}"]'))"""
    return df.selectExpr(
        "*",
        f"IF({is_array}, {as_array}, NULL) AS _array",
        f"IF({is_array}, NULL, {as_value}) AS _value",
    ).selectExpr(
        "* EXCEPT (_array, _value)",
        f"IF(try_cast(get(get(_array, 1), 0) AS STRING) = '{_SENTINEL}', _array[0], NULL) AS records",
        f"IF(try_variant_get(_value, '$[1]', 'STRING') = '{_SENTINEL}', variant_get(_value, '$[0]'), NULL) AS document",
    )


def get_parsed_column_name(kind: str) -> str:
    """Return the name of the column that ``parse_documents`` populates for this document kind."""
    return "records" if kind in ARRAY_ROOTED_KINDS else "document"


def is_well_formed() -> Column:
    """Check whether ``body`` is exactly one JSON value, even if it was too large for ``parse_documents``."""
    wrapped = f"""concat('[{{"body":', body, '}},{{"seal":"{_SENTINEL}"}}]')"""
    has_sentinel = f"get(from_json({wrapped}, 'ARRAY<STRUCT<seal: STRING>>', {_STRICT_JSON_OPTIONS}), 1).seal <=> '{_SENTINEL}'"
    return F.expr(
        f"NOT ({_IS_UNPARSED}) OR IF(octet_length(body) > {_SAFE_VARIANT_SIZE}, {has_sentinel}, false)"
    )


def corruption_reason(is_array_rooted: Column | None = None) -> Column:
    """Return why ``body`` cannot be parsed as its ``kind`` (empty, malformed, wrong_root or too_large), or null.

    A body is too large if it is well-formed, but it or one of its records does not fit in a variant.
    """
    if is_array_rooted is None:
        is_array_rooted = F.col("kind").isin(*ARRAY_ROOTED_KINDS)
    expected_root = F.when(is_array_rooted, "[").otherwise("{")
    return (
        F.when(F.expr(_FIRST_CHARACTER) == "", "empty")
        .when(~is_well_formed(), "malformed")
        .when(F.expr(_FIRST_CHARACTER) != expected_root, "wrong_root")
        .when(F.expr(_IS_UNPARSED), TOO_LARGE)
    )


def parse_documents_or_fail(df: DataFrame, kind: str) -> DataFrame:
    """Run ``parse_documents``, but fail on oversized well-formed files so that reports never silently omit them."""
    parsed_col = get_parsed_column_name(kind)
    size_error = F.raise_error(
        F.concat(F.lit("A JSON value is larger than Spark can parse in "), "file_path")
    )
    return parse_documents(df).withColumn(
        parsed_col,
        F.coalesce(parsed_col, F.when(corruption_reason() == TOO_LARGE, size_error)),
    )


def document_validation_error(kinds: Iterable[str]) -> Column:
    """Return a parsed body's first schema validation error, if its ``kind`` is in ``kinds``."""
    errors = (
        F.when(
            F.expr(f"kind = '{kind}'"),
            first_validation_error(
                get_parsed_column_name(kind), DOCUMENT_SCHEMAS[kind]
            ),
        )
        for kind in kinds
    )
    return F.coalesce(*errors)


def explode_json_arrays(df: DataFrame, *paths: str) -> DataFrame:
    """Explode the arrays at ``paths`` in ``document`` into one row per ``element``, with its ``path`` and ``pos``.

    Non-array values produce no rows.
    """
    arrays = ", ".join(
        f"'{path}', try_variant_get(document, '{path}', 'ARRAY<VARIANT>')"
        for path in paths
    )
    return df.selectExpr(
        "* EXCEPT (body, document, records)", f"explode(map({arrays})) AS (path, _all)"
    ).selectExpr("* EXCEPT (_all)", "posexplode(_all) AS (pos, element)")
