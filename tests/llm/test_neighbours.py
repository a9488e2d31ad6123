import math

import numpy as np
import pytest

from bankloom.llm import neighbours, plans
from bankloom.llm.neighbours import NeighbourIndex
from bankloom.llm.stable_hashing import LSHTables, l2_normalize
from tests.llm.corpora import make_dataframe, add_conflicting_columns
from tests.support.frames import read_raw_rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=5):
    """Return each query's exact top k as (query ID, rank, neighbour ID, cosine similarity); IDs are row indices."""
    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-14))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    queries = l2_normalize(rng.standard_normal((2000, 32)))
    neighbour_vectors = l2_normalize(
        queries + 0.3 * l2_normalize(rng.standard_normal((2000, 32)))
    )
    tables = LSHTables(32, n_tables=2, n_hashes=6, n_probes=64, radius=0.3)
    probes = tables.probes(queries)
    assert (probes[:, :1] == tables.buckets(queries)).any(axis=1).all()
    hits = (
        (probes[:, :, None] == tables.buckets(neighbour_vectors)[:, None])
        .any(axis=2)
        .reshape(-1, 4, 16)
        .sum(axis=(0, 2))
    )
    assert (np.diff(hits) < 0).all() and hits[-1] > 0


def test_search_on_clustered_vectors_has_high_recall_and_scans_few_rows(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((400, 24)), 10, axis=0
    ) + 0.15 * rng.standard_normal((4000, 24))
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.of(vectors_df)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    actual_recall = recall(
        collect_sorted_tuples(index.search(queries_df)),
        brute_force_knn(vectors, range(0, 4000, 25)),
    )
    assert actual_recall >= 0.9 and index.measure_recall(queries_df) == pytest.approx(
        actual_recall
    )

    buckets = index.tables.buckets(l2_normalize(vectors))
    scanned_fractions = [
        np.isin(buckets, probes).any(axis=1).mean()
        for probes in index.tables.probes(l2_normalize(vectors[::25]))
    ]
    assert np.mean(scanned_fractions) < 0.05


def test_search_is_exact_for_skewed_buckets_duplicate_vectors_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_SIDE", 4)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 8))
    vectors = np.vstack(
        [np.repeat(centres, [150] + [7] * 39, axis=0), rng.standard_normal((3, 8))]
    )
    vectors_df = make_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.of(vectors_df)
    assert index.tables.n_hashes > 0
    assert collect_sorted_tuples(index.search(vectors_df)) == brute_force_knn(
        vectors, range(len(vectors))
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = add_conflicting_columns(
        make_dataframe(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])],
            VECTOR_SCHEMA,
        ),
        "vector",
        "rank",
    )
    diagonal_cosine = pytest.approx(math.sqrt(0.5))
    result_df = NeighbourIndex.of(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, diagonal_cosine),
        (0, 2, 2, diagonal_cosine),
        (0, 3, 3, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], VECTOR_SCHEMA)
    assert NeighbourIndex.of(empty_df).search(empty_df).collect() == []


def test_plan_meets_recall_target_with_exact_scores(spark, data_dirs):
    rows = sorted(
        read_raw_rows(data_dirs["sf0.1"], "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_knn(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 50)
    )
    actual = collect_sorted_tuples(plans.nearest_neighbours(spark, data_dirs["sf0.1"]))
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    assert all(
        score == expected_scores.get((query_id, vec_id), score)
        for query_id, _, vec_id, score in actual
    )
