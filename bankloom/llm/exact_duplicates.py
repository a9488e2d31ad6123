"""Find exact duplicate texts by progressive refinement: by length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import column, digest, as_utf8_text
from bankloom.llm.keepers import select_canonical, mark_canonical
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = collapse_spaces,
    prefix_length: int = 128,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the smallest id among texts equal after ``normalize``.

    Documents with a unique length are pruned first, then those with a unique length and prefix.
    A Bloom filter of the remaining candidate ids selects the texts to hash in full on the map side, so
    grouping does not shuffle any text. If the candidates exceed the filter's capacity, every text is
    hashed, which is still cheaper than shuffling it.

    Null and empty texts form one group. Null ids sort last. Repeated rows all count toward
    ``group_size``, and only one of them is kept.
    """
    doc_id = column(id_col)
    text = normalize(as_utf8_text(text_col))
    candidates = docs.select(doc_id.alias("id"), text.alias("text")).select(
        "id",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, prefix_length)).alias("prefix"),
    )
    for key in (["length"], ["length", "prefix"]):
        candidates = _filter_duplicate_candidates(materialize(candidates), key)
    is_candidate = KeyFilter.of(materialize(candidates.select("id")), "id").passes(
        doc_id
    )

    groups = select_canonical(
        docs.filter(is_candidate).select(
            digest(text).alias("group"), doc_id.alias("id")
        )
    )
    return mark_canonical(
        docs,
        id_col,
        materialize(groups).withColumn("key", F.col("group")),
        digest(text),
        is_candidate,
    )


def _filter_duplicate_candidates(candidates: DataFrame, key: list[str]) -> DataFrame:
    duplicate_keys = candidates.groupBy(*key).count().filter("count > 1").select(*key)
    return lookup(candidates, duplicate_keys, key, "left_semi")
