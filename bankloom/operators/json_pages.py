"""Split a large document into pages, each a small document of the same kind, so it can be parsed in parallel.

Each page holds the records of one list that start in the same file chunk. One extra page holds the document
with its lists emptied. The document is valid if and only if every page is, so pages need no extra validation rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators import json_chunks
from bankloom.operators.documents import (
    ARRAY_ROOTED_KINDS,
    TOO_LARGE,
    corruption_reason,
    parse_documents,
)
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.scratch import materialize

_PAGE_KEY = ["file_path", "list_at", "chunk"]


def parse_pages(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Split ``files`` of the given kinds into pages and parse them with ``parse_documents``.

    Files may have an inline ``body`` or come from a file listing. Each page has its file's columns, the position of
    its first record in the file (``first_pos``), and its parse error, if any (``problem``). The page with emptied
    lists comes first, at position -1. Each kind's schema must be a list of records, or an object whose declared
    fields are all lists of records.
    """
    chunks = materialize(json_chunks.read_file_chunks(files.drop("first_pos")))
    file_metadata = chunks.filter("start = 0").drop("start", "is_last", "content")
    elements = json_chunks.extract_list_elements(chunks, max_nesting=1)
    roots = materialize(
        elements.filter("nesting = 0")
        .select("file_path", "body")
        .join(file_metadata, "file_path")
    )
    page_texts = materialize(_concat_page_records(elements.filter("nesting = 1")))

    page_metadata = _locate_pages(page_texts.drop("text"), roots, kinds).join(
        file_metadata, "file_path"
    )
    record_pages = page_texts.join(page_metadata, _PAGE_KEY).selectExpr(
        *file_metadata.columns, "first_pos", "opening || text || closing AS body"
    )
    root_pages = roots.selectExpr(
        *file_metadata.columns, "-1", r"regexp_replace(body, r'\[[0-9]++\]', '[]')"
    )
    problem = F.when(F.isnull("body"), TOO_LARGE).otherwise(corruption_reason())
    # A page's body is not the original payload, so it is not passed downstream.
    return parse_documents(record_pages.union(root_pages)).withColumns(
        {"problem": problem, "body": F.expr("string(NULL)")}
    )


def _concat_page_records(elements: DataFrame) -> DataFrame:
    """Concatenate each page's ``n`` elements into ``text``, which is null if any element exceeds the size limit."""
    # Replace the blank element left by a stray comma, which would parse as an empty list if alone on a page.
    text_expr = r"IF(body RLIKE r'^[ \t\r\n]*+\z', ',', body) AS text"
    concat_expr = "IF(count(text) = count(*), array_join(sort_array(collect_list((element_at, text))).text, ','), NULL)"
    page_elements = elements.selectExpr(
        "*", f"element_at DIV {json_chunks.CHUNK_BYTES} AS chunk", text_expr
    )
    return page_elements.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("n"), F.expr(concat_expr).alias("text")
    )


def _locate_pages(
    page_sizes: DataFrame, roots: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Compute each page's ``first_pos``, and the ``opening`` and ``closing`` text that wrap its records as a document.

    Records are numbered list by list in schema order. An undeclared list stays undeclared and adds no records.
    Only one narrow row per page is shuffled into the per-file window partition.
    """
    list_cases = " ".join(
        f"WHEN '{kind}' THEN array({', '.join(_declared_lists_sql(kind))})"
        for kind in kinds
    )
    parsed_roots = roots.selectExpr("file_path", "kind", "try_parse_json(body) AS root")
    declared_lists = parsed_roots.selectExpr(
        "file_path", f"inline(CASE kind {list_cases} END)"
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("list_no", "chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = F.sum(F.expr("IF(list_no IS NULL, 0, n)")).over(preceding_window)
    prefix_cases = " ".join(
        f"WHEN '{kind}' THEN {_page_prefix_sql(kind)}" for kind in kinds
    )
    return (
        page_sizes.join(declared_lists, ["file_path", "list_at"], "left")
        .join(roots.select("file_path", "kind"), "file_path")
        .select(
            *_PAGE_KEY,
            F.coalesce(n_preceding, F.lit(0)).cast("INT").alias("first_pos"),
            F.expr(f"CASE kind {prefix_cases} END AS opening"),
            F.when(F.col("kind").isin(*ARRAY_ROOTED_KINDS), "]")
            .otherwise("]}")
            .alias("closing"),
        )
    )


def _declared_lists_sql(kind: str) -> Iterator[str]:
    """Yield a SQL struct for each list in a kind's schema: its offset (read from the parsed ``root``), index and name."""
    paths = (
        {"": "$"}
        if kind in ARRAY_ROOTED_KINDS
        else {name: f"$.{name}" for name in DOCUMENT_SCHEMAS[kind].fields}
    )
    for index, (name, path) in enumerate(paths.items()):
        yield f"(try_variant_get(root, '{path}[0]', 'BIGINT') AS list_at, {index} AS list_no, '{name}' AS list_name)"


def _page_prefix_sql(kind: str) -> str:
    """Build the SQL for the text before a page's records. Their list's key appears twice; parsing keeps the last value."""
    if kind in ARRAY_ROOTED_KINDS:
        return "'['"
    empty_lists = "".join(f'"{name}":[],' for name in DOCUMENT_SCHEMAS[kind].fields)
    return f"""concat_ws('', '{{{empty_lists}"', list_name, '":[')"""
