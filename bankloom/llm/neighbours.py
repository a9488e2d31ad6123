"""Approximate nearest neighbour search: find candidates with multi-probe LSH, then rank by exact cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.llm.frames import as_lists, attach, column, sliced_udf
from bankloom.llm.stable_hashing import LSHTables, rescale_vectors, l2_normalize
from bankloom.llm.words import find_run_starts
from bankloom.operators.key_filters import KeyFilter
from bankloom.scratch import materialize

# Buckets are split into tiles of about this many rows by this many queries. Tiles are batched into cells for tasks.
TILE_SIDE = 1024
ENTRIES_PER_CELL = 8192
# Matrix products may differ from exact scores by rounding error, so candidates just below the cutoff are scored too.
ROUNDING_TOLERANCE = 1e-12
MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index over the valid rows of a vector table, for ``k``-nearest-neighbour queries.

    A row or query is ignored if its id is null, or its vector is null, empty, all zeros, not of the most
    common dimension, or contains a null or non-finite value. Duplicate rows count once.
    """

    rows: DataFrame
    tables: LSHTables
    k: int
    id_col: str
    vector_col: str

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        k: int = 5,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        recall: float = 0.98,
        n_tables: int = 6,
        max_probes: int = 256,
        sample_size: int = 256,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Index ``vectors``, tuning the bucket width, projections and probes to reach the target ``recall``.

        Tuning uses ``sample_size`` rows and their exact neighbours among all rows. Among rows with identical
        vectors, only the ``k + 1`` smallest ids can appear in a result, so the rest are dropped.
        """
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        n_dimensions = valid_vectors.agg(F.mode(F.size("vector"), True)).first()[0] or 1
        id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        ranked = valid_vectors.filter(F.size("vector") == n_dimensions).withColumn(
            "place", id_rank
        )
        rows = materialize(
            ranked.filter(F.col("place") <= k + 1).select("id", "vector").distinct()
        )

        exact_index = cls(rows, LSHTables(n_dimensions), k, id_col, vector_col)
        sample = materialize(
            rows.orderBy(F.xxhash64("id", F.lit(seed)), "id", "vector").limit(
                sample_size
            )
        )
        ground_truth = exact_index._nearest(sample).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        by_pair = rows.join(F.broadcast(ground_truth), "id").groupBy(
            "query_id", "query", "id"
        )
        pairs = by_pair.agg(F.min("vector").alias("vector")).toArrow()
        if not len(pairs):
            return exact_index
        queries, neighbours = (
            l2_normalize(_to_matrix(pairs[name].combine_chunks()))
            for name in ("query", "vector")
        )
        untuned_tables = LSHTables(
            n_dimensions, n_tables, n_probes=max_probes, seed=seed
        )
        return replace(
            exact_index,
            tables=untuned_tables.tuned(queries, neighbours, rows.count(), recall),
        )

    def exhaustive(self) -> NeighbourIndex:
        """Return an exact, brute-force index that puts all rows in one bucket and searches it in tiles."""
        return replace(self, tables=LSHTables(self.tables.n_dimensions))

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``neighbour_id`` and cosine ``score`` for each query's nearest rows.

        ``queries`` must have the columns of the indexed table. Rows with the query's own id are excluded, and ties
        are broken by smallest id. Queries whose probes find fewer than ``k`` rows fall back to exhaustive search.
        """
        valid_queries = _filter_valid_vectors(queries, self.id_col, self.vector_col)
        queries = materialize(
            valid_queries.filter(
                F.size("vector") == self.tables.n_dimensions
            ).distinct()
        )
        results = materialize(self._nearest(queries))
        complete_ids = results.filter(F.col("rank") == self.k).select("query_id")
        incomplete_queries = materialize(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if self.tables.n_hashes and not incomplete_queries.isEmpty():
            results = results.join(complete_ids, "query_id", "left_semi").unionByName(
                self.exhaustive()._nearest(incomplete_queries)
            )
        return results.selectExpr("query_id", "rank", "id AS neighbour_id", "score")

    def measure_recall(self, queries: DataFrame) -> float:
        """Return the fraction of the exact neighbours of ``queries`` found by ``search``, or 1 if there are none."""
        results = self.search(queries).selectExpr(
            "query_id", "neighbour_id", "1 AS is_found"
        )
        joined = (
            self.exhaustive()
            .search(queries)
            .join(results, ["query_id", "neighbour_id"], "left")
        )
        return joined.agg(F.expr("coalesce(avg(coalesce(is_found, 0)), 1)")).first()[0]

    def _nearest(self, queries: DataFrame) -> DataFrame:
        """Group queries and indexed rows by bucket, then merge the results into each query's top ``k``."""
        spark = queries.sparkSession
        tables = self.tables
        k = self.k
        buckets_udf, probes_udf = (
            sliced_udf(
                spark,
                lambda vectors, f=hash_fn: _matrix_to_list_array(
                    f(l2_normalize(_to_matrix(vectors)))
                ),
                "array<long>",
            )
            for hash_fn in (tables.buckets, tables.probes)
        )
        indexed = self.rows.select(
            "id",
            "vector",
            F.lit(False).alias("is_query"),
            buckets_udf("vector").alias("buckets"),
        )
        entries = materialize(
            indexed.union(
                queries.select("id", "vector", F.lit(True), probes_udf("vector"))
            )
        )
        id_type = entries.schema["id"].dataType.simpleString()

        def search_cell(cell: pa.Table) -> pa.Table:
            return _top_k_in_cell(cell, k)

        cells = _assign_cells(
            entries.selectExpr("id", "vector", "is_query", "explode(buckets) AS bucket")
        ).groupBy("cell")
        scored = cells.applyInArrow(
            search_cell, f"query_id {id_type}, id {id_type}, score double"
        )
        rank = F.dense_rank().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return scored.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return vectors.select(
        column(id_col).alias("id"), column(vector_col).alias("vector")
    ).filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def _assign_cells(entries: DataFrame) -> DataFrame:
    """Add ``tile`` and ``cell``. Skewed buckets are salted into one tile per pair of query and row partitions."""
    bucket_sizes = materialize(
        entries.groupBy(F.col("bucket").alias("key"))
        .agg(
            F.expr("count_if(is_query) AS n_queries"),
            F.expr("count_if(NOT is_query) AS n_rows"),
        )
        .selectExpr(
            "*",
            f"ceil(n_queries / {TILE_SIDE}) AS query_parts",
            f"ceil(n_rows / {TILE_SIDE}) AS row_parts",
        )
    )
    n_entries = bucket_sizes.agg(
        F.expr(
            "sum(n_queries * greatest(row_parts, 1) + n_rows * greatest(query_parts, 1))"
        )
    )
    n_cells = (n_entries.first()[0] or 0) // ENTRIES_PER_CELL + 1
    skewed_buckets = bucket_sizes.filter("query_parts > 1 OR row_parts > 1").select(
        "key", "query_parts", "row_parts"
    )
    may_be_skewed = KeyFilter.of(skewed_buckets, "key").passes(F.col("bucket"))
    own_parts, other_parts = (
        f"coalesce(IF(is_query, split.{first}, split.{second}), 1)"
        for first, second in (
            ("query_parts", "row_parts"),
            ("row_parts", "query_parts"),
        )
    )
    return (
        attach(entries, "split", skewed_buckets, F.col("bucket"), may_be_skewed)
        .filter(f"{other_parts} > 0")
        .withColumn("own", F.expr(f"pmod(xxhash64(id, vector), {own_parts})"))
        .withColumn("other", F.expr(f"explode(sequence(0, {other_parts} - 1))"))
        .selectExpr(
            "*",
            "IF(is_query, xxhash64(bucket, own, other), xxhash64(bucket, other, own)) AS tile",
        )
        .selectExpr(
            "id", "vector", "is_query", "tile", f"pmod(tile, {n_cells}) AS cell"
        )
    )


def _top_k_in_cell(cell: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` rows across the tiles of one cell."""
    cell = cell.sort_by("id")
    ids = cell["id"].combine_chunks()
    id_ranks = ids.dictionary_encode().indices.to_numpy()
    vectors = rescale_vectors(_to_matrix(cell["vector"].combine_chunks()))
    query_idx, row_idx = _find_candidate_pairs(
        l2_normalize(vectors),
        id_ranks,
        cell["tile"].to_numpy(),
        cell["is_query"].to_numpy(),
        k,
    )
    scores = _cosine_similarities(vectors, query_idx, row_idx)

    order = np.lexsort((id_ranks[row_idx], -scores, id_ranks[query_idx]))
    order = order[
        find_run_starts(
            id_ranks[query_idx[order]], id_ranks[row_idx[order]], scores[order]
        )
    ]
    query_keys = id_ranks[query_idx[order]]
    top_k = order[np.arange(len(order)) - np.searchsorted(query_keys, query_keys) < k]
    return pa.table(
        {
            "query_id": ids.take(query_idx[top_k]),
            "id": ids.take(row_idx[top_k]),
            "score": scores[top_k],
        }
    )


def _find_candidate_pairs(
    units: np.ndarray, ids: np.ndarray, tiles: np.ndarray, is_query: np.ndarray, k: int
) -> np.ndarray:
    """Return (query, row) indices into the unit vectors ``units`` for each query's top ``k`` rows per tile."""
    order = np.argsort(tiles)
    pairs = [np.empty((2, 0), np.int64)]
    for tile in np.split(order, find_run_starts(tiles[order])[1:]):
        queries = tile[is_query[tile]]
        rows = tile[~is_query[tile]]
        if len(queries) and len(rows):
            ids_differ = ids[queries, None] != ids[rows]
            similarities = np.where(ids_differ, units[queries] @ units[rows].T, -np.inf)
            kth = max(len(rows) - k, 0)
            cutoff = (
                np.partition(similarities, kth, axis=1)[:, kth, None]
                - ROUNDING_TOLERANCE
            )
            query_idx, row_idx = np.nonzero(ids_differ & (similarities >= cutoff))
            pairs.append(np.stack([queries[query_idx], rows[row_idx]]))
    return np.concatenate(pairs, axis=1)


def _cosine_similarities(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity per pair, so that identical vectors get identical scores in every task."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    batch_size = max(MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
    splits = range(batch_size, len(first), batch_size)
    dots = [
        (vectors[a] * vectors[b]).sum(axis=1)
        for a, b in zip(np.split(first, splits), np.split(second, splits))
    ]
    return np.concatenate(dots) / (norms[first] * norms[second])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
