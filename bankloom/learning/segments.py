"""Cluster accounts by spending category mix, using k-means implemented with joins and aggregations.

Profiles and centroids are stored in long format (one row per category), so the number of categories
is unbounded and only a few values per segment are collected to the driver. MLlib's k-means
initialization depends on partitioning. Here, initialization depends only on the data and sums use
decimals, so the results are deterministic.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.analytics.transactions import PRIMARY_CATEGORY, filter_purchases
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

MAX_ITERATIONS = 30
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 0.002


class Segmentation(NamedTuple):
    """Each account's ``segment`` and ``distance``, and each segment's size and ``mean_profile``."""

    accounts: DataFrame
    segments: DataFrame


class _ClusterState(NamedTuple):
    """Segment assignments, centroids (``mean`` per category), their squared norms, and the total squared error."""

    assigned: DataFrame
    centres: DataFrame
    squared_lengths: dict[int, float]
    error: float


def _exact_sum(expr: str) -> str:
    return f"double(sum(CAST({expr} AS DECIMAL(28,24))))"


def segment_accounts(transactions: DataFrame, n_segments: int = 6) -> Segmentation:
    """Cluster accounts with k-means, initialized from each account's most frequent category."""
    shares = _compute_category_shares(transactions)
    sum_squares = shares.agg(F.expr(_exact_sum("share * share"))).first()[0] or 0.0
    state = _compute_cluster_state(
        shares, _assign_by_top_category(shares, n_segments), sum_squares
    )
    for _ in range(MAX_ITERATIONS if sum_squares else 0):
        prev_state = state
        if empty_segments := set(range(n_segments)) - set(state.squared_lengths):
            state = _compute_cluster_state(
                shares,
                _seed_empty_segment(shares, state, min(empty_segments)),
                sum_squares,
            )
        state = _compute_cluster_state(shares, _nearest(shares, state), sum_squares)
        if state.error >= prev_state.error * (1 - TOLERANCE):
            break
    mean_profile = F.expr(
        "map_from_entries(sort_array(collect_list((category, mean)))) AS mean_profile"
    )
    segments = state.centres.groupBy("segment", "n_accounts").agg(mean_profile)
    return Segmentation(_compute_centroid_distances(shares, state), segments)


def _compute_category_shares(transactions: DataFrame) -> DataFrame:
    """Return each account's ``share`` of purchases per ``category``, omitting categories with no purchases."""
    counts = (
        filter_purchases(transactions)
        .filter(f"{PRIMARY_CATEGORY} IS NOT NULL")
        .groupBy("account_id", F.expr(f"{PRIMARY_CATEGORY} AS category"))
        .count()
    )
    totals = counts.groupBy("account_id").agg(F.expr("sum(count) AS n_transactions"))
    return materialize(
        lookup(counts, totals, ["account_id"]).selectExpr(
            "*", "count / n_transactions AS share"
        )
    )


def _assign_by_top_category(shares: DataFrame, n_segments: int) -> DataFrame:
    """Group accounts by top category, assigning the largest groups their own segments and the rest segment 0."""
    top_categories = shares.groupBy("account_id").agg(
        F.expr("min(struct(-count, category)).category AS main")
    )
    seeds = [
        row.main
        for row in top_categories.groupBy("main")
        .count()
        .orderBy(F.desc("count"), "main")
        .take(n_segments - 1)
    ]
    seed_index = F.array_position(F.lit(seeds).cast("ARRAY<STRING>"), F.col("main"))
    return top_categories.select("account_id", seed_index.cast("INT").alias("segment"))


def _compute_cluster_state(
    shares: DataFrame, assignments: DataFrame, sum_squares: float
) -> _ClusterState:
    assignments = materialize(assignments)
    sizes = assignments.groupBy("segment").agg(F.expr("count(*) AS n_accounts"))
    sums = (
        shares.join(assignments, "account_id")
        .groupBy("segment", "category")
        .agg(F.expr(f"{_exact_sum('share')} sum"))
    )
    centroids = materialize(
        lookup(sums, sizes, ["segment"]).selectExpr(
            "* EXCEPT (sum)", "sum / n_accounts AS mean"
        )
    )
    sq_norms = sorted(
        centroids.groupBy("segment", "n_accounts")
        .agg(F.expr(_exact_sum("mean * mean")))
        .collect()
    )
    error = max(
        sum_squares - sum(n_accounts * sq_norm for _, n_accounts, sq_norm in sq_norms),
        0.0,
    )
    return _ClusterState(
        assignments,
        centroids,
        {segment: sq_norm for segment, _, sq_norm in sq_norms},
        error,
    )


def _nearest(shares: DataFrame, state: _ClusterState) -> DataFrame:
    """Assign each account to its nearest centroid. The profile's norm is constant across centroids and is omitted."""
    candidates = ", ".join(
        f"struct({sq_norm!r}D - 2 * {_exact_sum(f'IF(segment = {segment}, share * mean, 0)')} gap, {segment} segment)"
        for segment, sq_norm in state.squared_lengths.items()
    )
    by_account = shares.join(state.centres, "category").groupBy("account_id")
    return by_account.agg(F.expr(f"array_min(array({candidates})).segment AS segment"))


def _seed_empty_segment(
    shares: DataFrame, state: _ClusterState, segment: int
) -> DataFrame:
    """Seed an empty segment with the account that is farthest from its assigned centroid."""
    farthest_id = (
        _compute_centroid_distances(shares, state)
        .selectExpr("max(struct(distance, account_id)).account_id")
        .scalar()
    )
    new_segment = F.when(F.col("account_id") == farthest_id, segment).otherwise(
        F.col("segment")
    )
    return state.assigned.withColumn("segment", new_segment)


def _compute_centroid_distances(shares: DataFrame, state: _ClusterState) -> DataFrame:
    """Compute each account's Euclidean distance to its centroid.

    Categories missing from the account contribute the remainder of the centroid's squared norm.
    """
    sq_norms = state.centres.groupBy("segment").agg(
        F.expr(f"{_exact_sum('mean * mean')} AS length")
    )
    account_sums = (
        shares.join(state.assigned, "account_id")
        .join(state.centres, ["segment", "category"])
        .groupBy("account_id", "n_transactions", "segment")
        .agg(
            F.expr(f"{_exact_sum('pow(share - mean, 2)')} AS gaps"),
            F.expr(f"{_exact_sum('mean * mean')} AS met"),
        )
    )
    distance = "sqrt(gaps + greatest(length - met, 0)) AS distance"
    return lookup(account_sums, sq_norms, ["segment"]).selectExpr(
        "account_id", "n_transactions", "segment", distance
    )
