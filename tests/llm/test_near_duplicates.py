import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from bankloom.llm import linking, plans
from bankloom.llm.darts import WeightedSets, signatures
from bankloom.llm.near_duplicates import mark_near_duplicates
from tests.llm.corpora import (
    replace_words,
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows, collect_sorted_tuples


def brute_force_clusters(texts):
    """Pair each ID with the minimum ID in its connected component, linking at weighted Jaccard similarity >= 0.8."""
    shingle_counts = {}
    inverted_index = defaultdict(set)
    for doc_id, text in texts.items():
        words = text.lower().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[doc_id]:
            inverted_index[shingle].add(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(sorted(ids), 2)
    }:
        if (
            5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        ):
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def make_weighted_sets(*sets):
    set_indices, elements, weights = zip(
        *(
            (i, *item)
            for i, weighted_set in enumerate(sets)
            for item in weighted_set.items()
        )
    )
    return WeightedSets(
        len(sets),
        np.array(set_indices),
        np.array(elements, np.uint64),
        np.array(weights),
    )


@pytest.mark.parametrize(
    "first, second, similarity",
    [
        ({1: 1.0}, {1: 4.0}, 0.25),
        ({1: 0.3, 2: 2.5}, {1: 0.9, 2: 1.7, 3: 0.6}, 0.5),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1), 0.8),
        ({1: 2.0}, {2: 2.0}, 0.0),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(
    first, second, similarity
):
    first_signature, second_signature = signatures(
        make_weighted_sets(first, second), 1024
    )
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=0.05
    )
    assert (
        first_signature.all()
        and (signatures(make_weighted_sets(second), 1024) == second_signature).all()
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    base_text = generate_text(1, 104)
    long_text = generate_text(2, 150_000)
    rows = [
        *[
            (1, base_text),
            (2, base_text.upper()),
            (3, " ".join(base_text.split()[:84])),
            (4, " ".join(base_text.split()[:68])),
        ],
        *[
            (5, " ".join(base_text.split()[21:])),
            (6, long_text),
            (7, replace_words(long_text, range(0, 150_000, 100), "long")),
        ],
        *[
            (8, None),
            (9, ""),
            (10, " \n"),
            (11, "few words"),
            (12, "Few  words"),
            (13, "few more words"),
        ],
        *[
            (14, "twice"),
            (14, "twice"),
            (None, base_text),
            (15, "ha " * 50),
            (16, "ha " * 20),
        ],
    ]
    marked_df = mark_near_duplicates(
        add_conflicting_columns(
            make_dataframe(spark, rows), "keep_id", "bucket", "mark"
        )
    )
    actual = collect_dicts(marked_df)
    assert {
        row["doc_id"]: row["keep_id"]
        for row in actual
        if row["doc_id"] != row["keep_id"]
    } == {
        **dict.fromkeys([2, 3, 4, None], 1),
        **{7: 6, 9: 8, 10: 8, 12: 11},
    }
    representatives = sorted(
        (row["doc_id"], row["group_size"]) for row in actual if row["kept"]
    )
    assert representatives == [
        (1, 5),
        (5, 1),
        (6, 2),
        (8, 3),
        (11, 2),
        (13, 1),
        (14, 2),
        (15, 1),
        (16, 1),
    ]
    assert len(actual) == len(rows) and preserves_conflicting_columns(
        actual, "bucket", "mark"
    )


def test_splitting_skewed_buckets_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_TEXTS", 3)
    monkeypatch.setattr(linking, "CROWD", 3)
    rng = random.Random(0)
    base_text = generate_text(3, 120)
    shared_prefix = generate_text(4, 70)
    variants = [
        replace_words(base_text, rng.sample(range(120), rng.randint(1, 4)), i)
        for i in range(70)
    ]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(seed, 25)}" for seed in range(100, 140)
    ]
    texts = dict(
        enumerate(
            [*variants, *prefixed_texts, replace_words(prefixed_texts[0], {90}, "twin")]
        )
    )
    marked_df = mark_near_duplicates(make_dataframe(spark, texts.items()))
    assert collect_sorted_tuples(
        marked_df, "doc_id", "keep_id"
    ) == brute_force_clusters(texts)


def test_shuffled_text_count_scales_linearly_with_variants(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_TEXTS", 16)
    shuffled_counts = []
    original_compare = linking._compared
    words = generate_text(5, 300).split()
    monkeypatch.setattr(
        linking,
        "_compared",
        lambda *args: shuffled_counts.append(args[0].count())
        or original_compare(*args),
    )

    def randomize_formatting(seed):
        rng = random.Random(seed)
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", "  ", "\n"])
            for word in words
        )

    for n in (200, 800):
        shuffled_counts.clear()
        texts = [
            *map(randomize_formatting, range(n)),
            *(replace_words(randomize_formatting(i), {i % 300}, i) for i in range(n)),
        ]
        marked_df = mark_near_duplicates(make_dataframe(spark, enumerate(texts)))
        assert collect_sorted_tuples(
            marked_df.groupBy("keep_id", "group_size").count()
        ) == [(0, 2 * n, 2 * n)]
        assert n < sum(shuffled_counts) < 1.1 * n


def test_cluster_with_outliers_needs_at_most_three_bucket_joins(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_TEXTS", 16)
    join_row_counts = []
    original_lookup = linking.lookup

    def lookup_spy(df, summary_df, join_keys):
        joined_df = original_lookup(df, summary_df, join_keys)
        if join_keys == ["bucket"]:
            join_row_counts.append((df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(linking, "lookup", lookup_spy)
    rng = random.Random(0)
    base_text = generate_text(6, 120)
    texts = {
        doc_id: replace_words(
            base_text, rng.sample(range(120), rng.randint(1, 4)), doc_id
        )
        for doc_id in range(200)
    }
    assert collect_sorted_tuples(
        mark_near_duplicates(make_dataframe(spark, texts.items())), "doc_id", "keep_id"
    ) == brute_force_clusters(texts)
    assert len(join_row_counts) == 3 and all(
        n_out <= n_in for n_in, n_out in join_row_counts
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_dataframe(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, data_dirs):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_raw_rows(data_dirs["sf0.01"], "documents")
    }
    assert collect_sorted_tuples(
        plans.near_duplicates(spark, data_dirs["sf0.01"]), "doc_id", "class_id"
    ) == brute_force_clusters(texts)
