"""Select the canonical document to keep from each group of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import attach, column, make_unique_column_name
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize


def select_canonical(members: DataFrame) -> DataFrame:
    """Return the smallest ``id``, that id's row count and the group size for each ``group`` with multiple members."""
    id_counts = members.groupBy("group", "id").count()
    return (
        id_counts.groupBy("group")
        .agg(
            F.expr("min((id IS NULL AS is_null, id, count)) AS first"),
            F.sum("count").alias("group_size"),
        )
        .filter("group_size > 1")
        .selectExpr(
            "group", "first.id AS keep_id", "group_size", "first.count AS n_tied"
        )
    )


def select_canonical_across_keys(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Like ``select_canonical``, but return one row per ``key``, where ``groups`` maps some keys to a ``group``.

    Members are pre-aggregated by key, so even a hot key's rows are never shuffled to a single partition.
    """

    def aggregate_canonical(df: DataFrame, group_col: str) -> DataFrame:
        id_counts = df.groupBy(group_col, "keep_id").agg(
            *(F.sum(name).alias(name) for name in ("n_tied", "group_size"))
        )
        canonical_expr = F.expr(
            "min((keep_id IS NULL AS is_null, keep_id, n_tied)) AS first"
        )
        totals = id_counts.groupBy(group_col).agg(
            canonical_expr, F.sum("group_size").alias("group_size")
        )
        return totals.select(group_col, "first.keep_id", "group_size", "first.n_tied")

    canonical_by_key = aggregate_canonical(
        members.selectExpr("key", "id AS keep_id", "1L AS n_tied", "1L AS group_size"),
        "key",
    )
    duplicate_keys = canonical_by_key.join(groups, "key", "left").filter(
        "group IS NOT NULL OR group_size > 1"
    )
    grouped_keys = materialize(
        duplicate_keys.withColumn("group", F.coalesce("group", "key"))
    )
    return lookup(
        grouped_keys.select("key", "group"),
        aggregate_canonical(grouped_keys, "group"),
        ["group"],
    )


def mark_canonical(
    docs: DataFrame,
    id_col: str,
    canonical_df: DataFrame,
    key: Column,
    may_match: Column,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` by joining the materialized ``canonical_df`` on ``key``.

    An unmatched document is treated as a group of one. Exactly one row per group is kept.
    """
    temp_col = make_unique_column_name(docs, "election")
    canonical = F.col(temp_col)
    doc_id = column(id_col)
    marked = attach(docs, temp_col, canonical_df, key, may_match).withColumns(
        {
            "keep_id": F.when(canonical.isNull(), doc_id).otherwise(canonical.keep_id),
            "group_size": F.coalesce(canonical.group_size, F.lit(1)),
            "kept": canonical.isNull() | doc_id.eqNullSafe(canonical.keep_id),
        }
    )
    if not canonical_df.filter("n_tied > 1").isEmpty():
        is_tied = F.col("kept") & F.coalesce(canonical.n_tied > 1, F.lit(False))
        marked = marked.filter(~is_tied).union(
            _break_ties(marked.filter(is_tied), canonical.group)
        )
    return marked.drop(temp_col)


def _break_ties(tied: DataFrame, group: Column) -> DataFrame:
    """Mark one row per group as kept, by content hash. Identical rows fall back to an id set at materialization."""
    positional_cols = [f"column_{i}" for i in range(len(tied.columns))]
    renamed = tied.select("*", group).toDF(*positional_cols, "group")
    tiebreaker = F.struct(
        F.xxhash64(F.to_json(F.struct(*positional_cols))).alias("content"),
        F.monotonically_increasing_id(),
    )
    with_tiebreaker = materialize(renamed.withColumn("ticket", tiebreaker))
    min_tiebreakers = with_tiebreaker.groupBy("group").agg(
        F.min("ticket").alias("winner")
    )
    kept_col = positional_cols[tied.columns.index("kept")]
    resolved = lookup(with_tiebreaker, min_tiebreakers, ["group"]).withColumn(
        kept_col, F.expr("ticket = winner")
    )
    return resolved.select(*positional_cols).toDF(*tied.columns)
