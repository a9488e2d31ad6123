import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bankloom.llm import jaccard_join, linking
from bankloom.llm.jaccard_join import Shingling, find_jaccard_components
from bankloom.llm.part_enum import PartEnum
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_sorted_tuples

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts, n_words=4, threshold=Fraction(85, 100)):
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        shingle_sets.append(
            {
                tuple(words[n : n + n_words])
                for n in range(max(len(words) - n_words + 1, 1))
            }
            - {()}
        )
    components = [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (n, len(shingle_sets[n]), min(components[n]), len(components[n]))
        for n in range(len(shingle_sets))
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(Fraction(85, 100)),
        PartEnum(Fraction(1, 2), n_cells=5, tolerated=2, spare=0),
        PartEnum(Fraction(9, 10), n_cells=1, tolerated=0),
        PartEnum(Fraction(1)),
    ],
)
def test_signature_overlap_guarantee_holds_for_evenly_spread_differences(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 150), 1000, 5003]:
        n_different = int(union_size * (1 - scheme.threshold))
        common = rng.integers(-(2**63), 2**63, union_size - n_different).tolist()
        different = [
            (2 * n + 1) * 2**63 // n_different - 2**63 for n in range(n_different)
        ]
        for split_index in {0, n_different // 2}:
            sets = pa.array(
                [common + different[:split_index], common + different[split_index:]],
                pa.list_(pa.int64()),
            )
            entries = scheme.entries(sets.value_lengths().to_numpy())
            signatures = np.split(
                scheme.signatures(sets, entries), np.cumsum(entries.n_signatures)
            )
            left, right = np.flatnonzero(
                entries.band == entries.band[entries.owner == 1][0]
            )
            assert (
                len(set(signatures[left]) & set(signatures[right]))
                >= entries.guaranteed[[left, right]].max()
                > 0
            )


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    words = generate_text(1, 103, vocabulary=10**9).split()
    long_text = generate_text(2, 150_000)
    texts = [
        *(" ".join(words[:n]) for n in (103, 88, 76)),
        *[
            " ".join(words[16:]),
            "\t".join(words).upper(),
            long_text,
            replace_words(long_text, range(0, 150_000, 100), "long"),
        ],
        *[
            "few words",
            "Few\nWORDS ",
            "few words more",
            "É a b c",
            "é a b c",
            "ha " * 50,
            "ha " * 4,
            "ha " * 3,
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[:15]] == [
        0,
        0,
        0,
        3,
        0,
        5,
        5,
        7,
        7,
        9,
        10,
        11,
        12,
        12,
        14,
    ]
    duplicate_id_rows = [(None, "twice"), (90, "twice"), (90, "twice"), (None, "alone")]
    components_df = find_jaccard_components(
        add_conflicting_columns(
            make_dataframe(spark, [*enumerate(texts), *duplicate_id_rows]),
            "n_shingles",
            "weight",
        )
    )
    assert collect_sorted_tuples(components_df) == [
        *expected,
        *[(90, 1, 90, 3)] * 2,
        (None, 1, 90, 3),
        (None, 1, None, 1),
    ]


@pytest.mark.parametrize(
    "n_words, threshold", [(4, Fraction(85, 100)), (2, Fraction(9, 10))]
)
def test_components_match_brute_force_with_hot_signatures_and_skewed_buckets(
    spark, monkeypatch, n_words, threshold
):
    monkeypatch.setattr(linking, "TILE_TEXTS", 4)
    monkeypatch.setattr(linking, "CROWD", 10)
    monkeypatch.setattr(jaccard_join, "RANGE_SIGNATURES", 500)
    rng = random.Random(0)
    base_text = generate_text(3, 120)
    passage = generate_text(4, 90)
    near_duplicates = [
        replace_words(
            base_text, rng.sample(range(120), rng.randint(1, 4)), variant % 30
        )
        for variant in range(90)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(seed, rng.randint(4, 30))}"
        for seed in range(100, 160)
    ]
    sliding_windows = [
        " ".join(generate_text(5, 400).split()[start : start + 100])
        for start in range(0, 300, 5)
    ]
    texts = [
        *near_duplicates,
        *shared_passage_texts,
        *sliding_windows,
        *(generate_text(seed, 12, vocabulary=2) for seed in range(100)),
    ]
    shingling = Shingling(n_words, PartEnum(threshold), sample_one_in=2)
    assert collect_sorted_tuples(
        find_jaccard_components(
            make_dataframe(spark, enumerate(texts)), shingling=shingling
        )
    ) == brute_force_clusters(texts, n_words, threshold)


def test_prunes_candidates_that_only_share_a_passage(spark, monkeypatch):
    candidate_counts = []

    def spy_linked_groups(members_df, *args):
        candidate_counts.append(members_df.select("key").distinct().count())
        return linking.linked_groups(members_df, *args)

    monkeypatch.setattr(jaccard_join, "linked_groups", spy_linked_groups)
    texts = [
        f"{generate_text(0, 60)} {generate_text(seed, 100)}" for seed in range(1, 2000)
    ]
    components_df = find_jaccard_components(
        make_dataframe(
            spark, enumerate([*texts, replace_words(texts[0], {80}, "twin")])
        )
    )
    assert (
        collect_sorted_tuples(components_df.filter("component_size > 1"), "doc_id")
        == [(0,), (1999,)]
        and candidate_counts[0] < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(make_dataframe(spark, [])).collect() == []
