"""Mix sources to target sizes by pivotal rounding (Deville and Tillé, "Unequal probability sampling", 1998).

All documents in a source have the same expected number of copies. Each step randomly redistributes the
fractional parts of two documents until one is an integer, preserving their size-weighted sum and each
document's expectation. The other document moves on to the next pair, in a distributed tree reduction.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import (
    attach,
    column,
    sliced_udf,
    as_utf8_text,
    make_unique_column_name,
)
from bankloom.llm.words import count_words
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.sequences import with_positions
from bankloom.scratch import materialize
from bankloom.session import distribute_package

# Approximate number of rows per tree node: input documents, or unrounded documents from child nodes.
FAN_IN = 1024
# Above this many distinct copy counts, one Bloom filter per count would cost more than joining every row.
MAX_OUTCOMES = 4


def with_word_counts(
    docs: DataFrame, *, text_col: str = "text", size_col: str = "size"
) -> DataFrame:
    """Add each text's word count, splitting on ASCII whitespace."""
    return docs.withColumn(
        size_col,
        sliced_udf(docs.sparkSession, count_words, "long")(as_utf8_text(text_col)),
    )


def compute_source_sizes(
    docs: DataFrame, *, source_col: str = "source", size_col: str = "size"
) -> DataFrame:
    """Aggregate ``source_size`` and ``n_documents`` per ``source``, including the null source."""
    total_size = F.coalesce(F.sum(column(size_col)), F.lit(0))
    by_source = docs.groupBy(column(source_col).alias("source"))
    return by_source.agg(
        total_size.alias("source_size"), F.count("*").alias("n_documents")
    )


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to the sources sorted by name, nulls last."""
    indexed = with_positions(sources, [F.asc_nulls_last("source")], "weight")
    weight_index = (F.col("weight") % len(weights)).cast("int")
    return indexed.withColumn(
        "weight", F.get(F.lit(list(map(float, weights))), weight_index)
    )


def with_targets(
    sources: DataFrame, *, scale: float = 1.0, max_copies: float = 2.0
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``scale`` times the total size of all sources.

    Targets are capped at ``max_copies`` times the source size. The excess is redistributed by weight, and is
    left unused once all sources are capped. A source with a null or non-positive weight gets a target of 0.

    Each redistribution is one aggregation, so this scales to as many sources as documents. It iterates until
    no further source reaches its cap, so ``sources`` should be cheap to recompute.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    size = F.when(weight > 0, F.col("source_size")).otherwise(0)
    max_target = size * float(max_copies)
    size_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * size_per_weight
        budget = F.sum("source_size") * float(scale)
        allocated = F.sum(F.when(is_capped, size).otherwise(0)) * float(max_copies)
        # Decimal sums are order-independent, which keeps the result deterministic.
        uncapped_weight = F.sum(
            F.when(~is_capped, weight).cast("decimal(38, 18)")
        ).cast("double")
        next_size_per_weight = sources.agg(
            F.try_divide(budget - allocated, uncapped_weight)
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(weight * size_per_weight, max_target)
            )
        size_per_weight = next_size_per_weight


def assign_copies(
    docs: DataFrame,
    targets: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, which is ``target / source_size`` rounded up or down.

    ``targets`` comes from ``with_targets``. The last unrounded document of each source is rounded to the
    nearest integer at the root of the tree, so a source misses its target by at most half a document.
    All randomness comes from hashing the rows with ``seed``, so results are reproducible under any partitioning.

    A document whose size is null or 0, or whose source has no target, gets 0 copies. Rows with the same
    source, id and size are rounded together, as one document of their total size.
    """
    targets = materialize(
        targets.selectExpr(
            "source", "source_size", "target", f"n_documents DIV {FAN_IN} + 1 AS n"
        )
    )
    key = F.struct(
        column(source_col).alias("source"),
        column(id_col).alias("id"),
        column(size_col).alias("size"),
    )
    sampling_rate = "IF(key.size > 0, coalesce(try_divide(target, source_size), 0), 0)"
    pending = (
        docs.groupBy(key.alias("key"))
        .count()
        .join(targets, F.expr("key.source <=> source"))
        .selectExpr(
            *("key", "source", "source_size", "target"),
            f"floor({sampling_rate}) AS whole",
            f"{sampling_rate} - floor({sampling_rate}) AS fraction",
            "double(coalesce(key.size, 0) * count) AS words",
            f"shiftrightunsigned(xxhash64(key, {seed}), 11) / pow(2, 53) AS luck",
            f"pmod(xxhash64({seed}, key), n) AS node",
        )
    )
    distribute_package(docs.sparkSession)
    rounded_dfs = []
    n_nodes = targets.agg(F.max("n")).first()[0] or 1
    while n_nodes > 1:
        level = materialize(_round_within_nodes(pending))
        rounded_dfs.append(level.filter("fraction IN (0, 1)"))
        pending = level.filter("fraction NOT IN (0, 1)").withColumns(
            {
                "node": F.expr(f"node DIV {FAN_IN}"),
                "luck": F.expr("shiftrightunsigned(xxhash64(luck), 11) / pow(2, 53)"),
            }
        )
        n_nodes = (n_nodes - 1) // FAN_IN + 1
    decisions = reduce(
        DataFrame.union, rounded_dfs, _round_within_nodes(pending)
    ).selectExpr(
        "key", "source_size", "target", "int(whole + round(fraction)) AS copies"
    )
    temp_col = make_unique_column_name(docs, "decision")
    decision = F.col(temp_col)
    output_cols = {
        "source_size": decision.source_size,
        "target": decision.target,
        "copies": F.coalesce(decision.copies, F.lit(0)),
    }
    return (
        attach(docs, temp_col, decisions, key, F.lit(True))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def replicate_rows(docs: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``copies_col``."""
    temp_col = make_unique_column_name(docs, "copy")
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(True), column(copies_col)))
    ).drop(temp_col)


def replicate_by_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column, *, id_col: str = "doc_id"
) -> DataFrame:
    """Repeat each row by its copy count in ``decisions``, which must have one row for every ``key`` in ``docs``.

    ``decisions`` contains ``key``, the id and ``copies``. One Bloom filter of ids is built per copy count. With no
    false negatives, a row matching exactly one filter has a known count, so only the rest are shuffled for a join.
    """
    copy_counts = [
        row.copies
        for row in decisions.select("copies")
        .distinct()
        .limit(MAX_OUTCOMES + 1)
        .collect()
    ]
    needs_join = F.lit(True)
    inferred_copies = F.lit(0)
    if 0 < len(copy_counts) <= MAX_OUTCOMES:
        ids = decisions.select("copies", column(id_col).alias("id"))
        matches = {
            n: KeyFilter.of(ids.filter(f"copies = {n}"), "id").passes(column(id_col))
            for n in copy_counts
        }
        needs_join = sum(is_match.cast("int") for is_match in matches.values()) != 1
        inferred_copies = sum(
            is_match.cast("int") * n for n, is_match in matches.items()
        )
    temp_col = make_unique_column_name(docs, "decision")
    joined = attach(docs, temp_col, decisions.select("key", "copies"), key, needs_join)
    return replicate_rows(
        joined.withColumn(
            temp_col, F.coalesce(F.col(temp_col).copies, inferred_copies)
        ),
        temp_col,
    ).drop(temp_col)


def _round_within_nodes(pending: DataFrame) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Sort longest first so that the remaining unrounded document, and hence the final error, tends to be small.
        node = node.sort_by([("words", "descending"), ("luck", "ascending")])
        # The high bits of the random value determined the sort order, so draw from the remaining bits.
        draws = [(value * 2**24) % 1 for value in node["luck"].to_pylist()]
        fractions = pivotal_round(
            node["fraction"].to_pylist(), node["words"].to_pylist(), draws
        )
        return node.set_column(
            node.column_names.index("fraction"),
            "fraction",
            pa.array(fractions, pa.float64()),
        )

    return pending.groupBy("source", "node").applyInArrow(round_node, pending.schema)


def pivotal_round(
    fractions: Sequence[float], sizes: Sequence[float], luck: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``fractions`` to 0 or 1, preserving their size-weighted sum.

    The rounding is unbiased when ``luck`` holds uniform random draws from [0, 1).
    """
    fractions = list(fractions)
    pivot = None
    for current, fraction in enumerate(fractions):
        if not 0 < fraction < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        pivot_size = sizes[pivot]
        current_size = sizes[current]
        pivot_mass = fractions[pivot] * pivot_size
        total_mass = pivot_mass + fraction * current_size
        max_mass = min(pivot_size, total_mass)
        min_mass = max(total_mass - current_size, 0.0)
        increase_pivot = luck[current] * (max_mass - min_mass) < pivot_mass - min_mass
        up_idx, down_idx = (pivot, current) if increase_pivot else (current, pivot)
        fractions[up_idx] = min(total_mass / sizes[up_idx], 1.0)
        fractions[down_idx] = min(
            max(total_mass - sizes[up_idx], 0.0) / sizes[down_idx], 1.0
        )
        pivot = next((i for i in (up_idx, down_idx) if 0 < fractions[i] < 1), None)
    return fractions
