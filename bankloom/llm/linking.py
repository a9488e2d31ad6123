"""Cluster similar texts from candidate buckets, using exact comparisons without materializing candidate pairs.

Texts are compared one block at a time as a matrix, and each block emits at most one edge per text.

1. A bucket's leader is its most connected text, and a text's pivot (``home``) is the leader it co-occurs with most.
   Each text is shuffled once, to a block containing its pivot, so near-duplicates are linked through that pivot.
2. This resolves every bucket whose texts are now in one group or were compared in one block. The remaining oversized
   buckets are split by their texts' rarest units (set elements, such as shingles), which prunes most candidates.
3. In each remaining bucket, every text outside the largest group is compared with all the others.

Only the last step can be quadratic, and only when many texts share even their rarest units
but still fall below the similarity threshold.
"""

from __future__ import annotations

from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import digest, sliced_udf
from bankloom.llm.unit_counts import find_uncommon_units
from bankloom.operators.graphs import find_component_leaders, merge_rank
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

# A tile holds about this many texts, or fewer if they are long. A block consists of one or two tiles.
TILE_TEXTS = 256
TILE_UNITS = 500_000
# Unresolved buckets with more texts than this are split by their texts' rarest units.
CROWD = 32
MATRIX_COLUMNS = 4096

_MEMBER_COLUMNS = ("bucket", "key", "weight", "group")

Number = TypeVar("Number", np.ndarray, Column)


class SimilarityMeasure(Protocol):
    def units(self, texts: pa.Array) -> pa.Array:
        """Convert each text to a list of distinct longs."""

    def reached(self, overlap: Number, union: Number) -> Number:
        """Return whether two sets with these intersection and union sizes meet the similarity threshold."""


def compute_text_fingerprints(text: Column) -> tuple[Column, Column]:
    """Return the ``digest`` and the cheaper 64-bit hash (``mark``) used to look up a text."""
    return digest(text).alias("digest"), F.xxhash64(text).alias("mark")


def linked_groups(
    members: DataFrame,
    summaries: DataFrame,
    corpus: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return the ``group`` of every ``key`` that is similar to another in one of its buckets. Grouping is transitive.

    A key identifies a distinct set. ``members`` has one row per key and ``bucket``, with the set size as ``weight``.
    The materialized ``summaries`` map keys to their ``compute_text_fingerprints`` columns, and ``corpus`` holds
    each ``text``.
    """
    members = materialize(_find_shared_buckets(materialize(members)))
    texts = _lookup_texts(members, summaries, corpus)
    tiles = materialize(_assign_tiles(members))
    pivot_blocks = tiles.selectExpr(
        "tile AS block", "explode(array(key, tile.home)) AS key"
    ).distinct()
    groups = _find_components(_compared(pivot_blocks, texts, measure))

    assignments = materialize(
        tiles.join(groups, "key", "left").withColumn(
            "group", F.coalesce("group", "key")
        )
    )
    unresolved_buckets = materialize(
        _find_spanning_buckets(
            members.join(assignments, "key"), "group", "tile"
        ).select("bucket")
    )
    if unresolved_buckets.isEmpty():
        return groups
    # Members already carry their bucket's stats, so a Bloom filter avoids a shuffle. False positives are possible.
    may_be_unresolved = KeyFilter.of(unresolved_buckets, "bucket").passes(
        F.col("bucket")
    )
    unresolved = materialize(
        members.filter(may_be_unresolved)
        .join(assignments, "key")
        .select(*_MEMBER_COLUMNS, "n", "lightest")
    )
    oversized = unresolved.filter(f"n > {CROWD}")
    if not oversized.isEmpty():
        unresolved = (
            unresolved.filter(f"n <= {CROWD}")
            .select(*_MEMBER_COLUMNS)
            .union(_split_by_rarest_units(oversized, texts, measure))
        )
    residual_members = lookup(
        unresolved, _find_spanning_buckets(unresolved, "group"), ["bucket"]
    )
    residual_edges = _compared(_build_residual_blocks(residual_members), texts, measure)
    merged = _find_components(_get_cross_group_edges(residual_edges, groups))
    remapped = groups.join(merged.toDF("group", "wider"), "group", "left").selectExpr(
        "key", "coalesce(wider, group)"
    )
    return materialize(merged.union(remapped).distinct())


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with ``n`` > 1 texts, with each bucket's minimum weight as ``lightest``.

    Identical buckets are deduplicated, and ``votes`` counts how many there were.
    """
    agg_exprs = (
        "count(*) AS n",
        "sum(weight) AS total",
        "min(weight) AS lightest",
        "bit_xor(xxhash64(key)) AS content",
    )
    buckets = (
        members.groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
        .filter("n > 1")
        .groupBy("content", "n", "total", "lightest")
        .agg(F.min("bucket").alias("bucket"), F.count("*").alias("votes"))
    )
    return lookup(
        members, buckets.select("bucket", "n", "lightest", "votes"), ["bucket"]
    )


def _lookup_texts(
    members: DataFrame, summaries: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return one ``text`` per member ``key``. A Bloom filter prunes other texts before the shuffle."""
    fingerprints = summaries.groupBy("key").agg(
        F.min(F.struct("digest", "mark")).alias("labels")
    )
    member_fingerprints = materialize(
        fingerprints.join(members.select("key").distinct(), "key").select(
            "key", "labels.*"
        )
    )
    candidates = corpus.filter(
        KeyFilter.of(member_fingerprints, "mark").passes(F.xxhash64("text"))
    )
    distinct_texts = candidates.select(
        digest(F.col("text")).alias("digest"), "text"
    ).dropDuplicates(["digest"])
    return materialize(
        distinct_texts.join(member_fingerprints, "digest").select("key", "text")
    )


def _n_tiles(n_texts: str, weight: str) -> str:
    return f"least(ceil(greatest({n_texts} / {TILE_TEXTS}, {weight} / {TILE_UNITS})), {n_texts})"


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each key a ``tile``: its pivot (``home``) and a hash partition of that pivot's texts."""
    degrees = members.groupBy("key").agg(F.expr("sum(votes * n) AS contacts"))
    leaders = (
        members.join(degrees, "key")
        .groupBy("bucket")
        .agg(F.expr("max((contacts, key)) AS leader"))
    )
    leader_counts = (
        lookup(members, leaders, ["bucket"])
        .groupBy("key", "weight", "leader")
        .agg(F.sum("votes").alias("votes"))
    )
    pivots = materialize(
        leader_counts.groupBy("key", "weight").agg(
            F.expr("max((votes, leader)).leader.key AS home")
        )
    )
    tile_counts = pivots.groupBy("home").agg(
        F.expr(f"{_n_tiles('count(*)', 'sum(weight)')} AS n_tiles")
    )
    return lookup(pivots, tile_counts, ["home"]).selectExpr(
        "key", "(home, pmod(xxhash64(key), n_tiles) AS part) AS tile"
    )


def _compared(
    blocks: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Compare the texts in each ``block`` exactly and link each ``key`` to its component's root in that block."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        units = measure.units(block["text"].combine_chunks())
        overlaps = _compute_overlap_matrix(units)
        set_sizes = units.value_lengths().to_numpy()
        roots = _find_component_roots(
            measure.reached(overlaps, set_sizes[:, None] + set_sizes - overlaps)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "key": block["key"].take(non_roots),
                "other": block["key"].take(roots[non_roots]),
            }
        )

    ranked = blocks.join(texts, "key").select(
        "block", "key", "text", merge_rank("key").alias("rank")
    )
    return ranked.groupBy("block").applyInArrow(
        find_block_edges, "key binary, other binary"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return find_component_leaders(edges).toDF("key", "group")


def _get_cross_group_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    for endpoint in ("key", "other"):
        joined = edges.join(groups.toDF(endpoint, "group"), endpoint, "left")
        edges = joined.withColumn(endpoint, F.coalesce("group", endpoint)).drop("group")
    return edges.filter("key != other").distinct()


def _find_spanning_buckets(members: DataFrame, *kinds: str) -> DataFrame:
    """Return each ``bucket`` with multiple distinct values in every ``kinds`` column, and its ``first_text``."""
    spans_expr = " AND ".join(
        f"min(xxhash64({name})) != max(xxhash64({name}))" for name in kinds
    )
    first_text = F.min(merge_rank("key")).alias("first_text")
    return (
        members.groupBy("bucket")
        .agg(first_text, F.expr(spans_expr).alias("spans"))
        .filter("spans")
        .drop("spans")
    )


def _split_by_rarest_units(
    oversized: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Split oversized buckets by prefix filtering, so that any two similar members still share a bucket.

    A unit is rare if its document frequency is below a quarter of the bucket size. Texts that share rare units go to
    a new bucket for the rarest one, provided that it and the more frequent units could meet the threshold against the
    smallest candidate set. A text stays in its original buckets only if its common units alone could meet it.
    This separates texts that share a passage or a source document but have too much unique content, and avoids
    joining on hot units.
    """
    can_meet_threshold = measure.reached(
        F.col("overlap"), F.expr("weight + greatest(lightest - overlap, 0)")
    )
    units_udf = sliced_udf(texts.sparkSession, measure.units, "array<long>")
    key_stats = oversized.groupBy("key", "weight", "group").agg(
        F.expr("min(lightest) lightest"), F.expr("max(n) crowd")
    )
    unit_cols = {"units": units_udf("text"), "holder": F.monotonically_increasing_id()}
    unit_sets = materialize(
        texts.join(key_stats, "key").withColumns(unit_cols).drop("text")
    )
    ranked = materialize(
        find_uncommon_units(unit_sets).withColumn(
            "shared", F.expr("weight - n_private")
        )
    )

    common_overlaps = ranked.selectExpr("key", "shared - size(rare) AS overlap")
    rebucketed = ranked.selectExpr(
        "*", "posexplode(rare) AS (rank, bucket)"
    ).withColumn("overlap", F.expr("shared - rank"))
    retained = oversized.join(common_overlaps, "key").filter(can_meet_threshold)
    return materialize(
        retained.select(*_MEMBER_COLUMNS).union(
            rebucketed.filter(can_meet_threshold).select(*_MEMBER_COLUMNS)
        )
    )


def _build_residual_blocks(unresolved: DataFrame) -> DataFrame:
    """Build blocks that compare every text outside its bucket's largest group with all other texts in the bucket.

    Buckets with the same first text are pooled, since they mostly overlap. A small pool forms a single block.
    In a larger pool, texts outside the largest group fill the first tiles (``stray_tiles``) and the largest group
    fills the rest. Every tile is then paired with each of those first tiles.
    """
    members = materialize(
        unresolved.selectExpr("first_text AS pool", "key", "weight", "group").distinct()
    )
    layouts = (
        members.groupBy("pool", "group")
        .agg(F.expr("count(*) AS n"), F.expr("sum(weight) AS total"))
        .groupBy("pool")
        .agg(
            F.expr("max((n, total, group)) AS main"),
            F.expr("sum(n) AS n"),
            F.expr("sum(total) AS total"),
        )
        .selectExpr(
            "pool",
            f"IF({_n_tiles('n', 'total')} > 1, main.group, NULL) AS main_group",
            f"{_n_tiles('(n - main.n)', '(total - main.total)')} AS stray_tiles",
            f"IF(main_group IS NULL, 0, {_n_tiles('main.n', 'main.total')}) AS main_tiles",
        )
    )
    tile_expr = "IF(group = main_group, stray_tiles + pmod(xxhash64(key), main_tiles), pmod(xxhash64(key), stray_tiles))"
    paired_tiles_expr = (
        "sequence(0, stray_tiles - 1 + IF(group = main_group, 0, main_tiles))"
    )
    return (
        lookup(members, layouts, ["pool"])
        .selectExpr(
            "pool",
            "key",
            f"{tile_expr} AS tile",
            f"explode({paired_tiles_expr}) AS partner",
        )
        .selectExpr(
            "key",
            "(pool, least(tile, partner) AS low, greatest(tile, partner) AS high) AS block",
        )
    )


def _compute_overlap_matrix(units: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of the units that occur at least twice."""
    row_indices = units.value_parent_indices().to_numpy()
    _, unit_ids, unit_counts = np.unique(
        units.values.to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = unit_counts > 1
    row_indices = row_indices[is_shared[unit_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[unit_ids[is_shared[unit_ids]]]
    n_shared = int(is_shared.sum())
    overlaps = np.zeros((len(units), len(units)))
    for start in range(0, n_shared, MATRIX_COLUMNS):
        in_chunk = (start <= col_indices) & (col_indices < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(units), min(MATRIX_COLUMNS, n_shared - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        next_roots = roots[np.minimum(next_roots, roots)]
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots
