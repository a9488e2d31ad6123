"""Text and date joins match a brute-force comparison, allowing for the similarity join's documented false negatives."""

import random
import string
from datetime import date, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bankloom.operators.date_joins import as_of_join, join_within_days
from bankloom.operators.text_joins import (
    containment_join,
    find_similarity_candidates,
    similarity_join,
)
from tests.support.frames import collect_sorted_tuples


def random_texts(seed, n, alphabet, max_length):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, max_length))) for _ in range(n)}
    )


def make_single_column_df(spark, name, values):
    return spark.createDataFrame(
        [(value,) for value in [*values, None]], f"{name} STRING"
    )


def test_containment_join_matches_brute_force(spark):
    texts = random_texts(1, 150, "ab%🌿\n", 60)
    needles = sorted(
        {*random_texts(2, 80, "ab%🌿\n", 5), *(text[3:45] for text in texts[::5])}
    )
    joined_df = containment_join(
        make_single_column_df(spark, "text", texts),
        "text",
        make_single_column_df(spark, "needle", needles),
        "needle",
    )
    assert collect_sorted_tuples(joined_df) == [
        (text, needle)
        for text in texts
        for needle in needles
        if needle and needle in text
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similarity_join_has_high_recall_and_no_false_positives(spark, threshold):
    left = random_texts(3, 300, "abc", 14)
    right = random_texts(4, 300, "abc", 14)
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in left + right
    }
    pairs = (
        (
            a,
            b,
            Fraction(
                len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]) or 1
            ),
        )
        for a in left
        for b in right
    )
    expected = [
        (a, b, float(jaccard))
        for a, b, jaccard in pairs
        if jaccard >= Fraction(str(threshold))
    ]
    actual = collect_sorted_tuples(
        similarity_join(
            make_single_column_df(spark, "x", left),
            make_single_column_df(spark, "y", right),
            threshold,
        )
    )
    false_negatives = set(expected) - set(actual)
    assert actual == sorted(set(expected) - false_negatives)
    assert len(false_negatives) <= 0.01 * len(expected) and all(
        a != b for a, b, _ in false_negatives
    )


def test_similarity_candidate_count_scales_linearly(spark):
    rng, counts = random.Random(0), []
    for n in (10_000, 100_000):
        names = ["".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(n)]
        known_df = spark.createDataFrame(pa.table({"known": names}))
        counts.append(
            find_similarity_candidates(
                known_df.selectExpr("'pos' || known AS seen"), known_df, 0.6
            ).count()
        )
    assert 9_900 < counts[0] < 10_500 and counts[1] < 11 * counts[0]


def random_dated_rows(seed, n, min_epoch_day, max_epoch_day):
    rng = random.Random(seed)
    return sorted(
        {
            (
                rng.choice("xyz"),
                date(1970, 1, 1) + timedelta(rng.randint(min_epoch_day, max_epoch_day)),
            )
            for _ in range(n)
        }
    )


def test_as_of_join_matches_brute_force(spark):
    events = random_dated_rows(5, 300, -200, 400)
    states = random_dated_rows(6, 20, -100, 150)
    joined_df = as_of_join(
        spark.createDataFrame([*events, ("z", None)], "key STRING, day DATE"),
        "day",
        spark.createDataFrame(states, "key STRING, since DATE"),
        "since",
        ["key"],
    )
    expected = [
        (key, day, max((s for k, s in states if k == key and s <= day), default=None))
        for key, day in events
    ]
    assert collect_sorted_tuples(joined_df, "key", "day", "since") == [
        *expected,
        ("z", None, None),
    ]


@pytest.mark.parametrize("max_days", [0, 3, 40])
def test_join_within_days_matches_brute_force(spark, max_days):
    left = random_dated_rows(7, 200, -70, 70)
    right = random_dated_rows(8, 200, -70, 70)
    left_df, right_df = (
        spark.createDataFrame(rows, "key STRING, day DATE") for rows in (left, right)
    )
    joined_df = join_within_days(left_df, "day", right_df, "day", ["key"], max_days)
    expected = [
        (
            key,
            day,
            [d for k, d in right if k == key and abs((d - day).days) <= max_days],
        )
        for key, day in left
    ]
    assert (
        collect_sorted_tuples(joined_df, "key", "day", F.sort_array("nearby.day"))
        == expected
    )
