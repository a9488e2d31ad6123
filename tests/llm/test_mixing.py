import random
from collections import defaultdict

import numpy as np
import pytest

from bankloom.llm import mixing, plans
from tests.llm.corpora import (
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows, collect_sorted_tuples

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes, weights):
    """Compute target sizes by iteratively redistributing the excess from capped sources to the others."""
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    for source_rows in rows_by_source.values():
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0]["target"])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row["copies"] - row["target"] / row["source_size"]) < 1
            for row in source_rows
        )


def test_pivotal_rounding_preserves_total_and_inclusion_probabilities():
    rng = random.Random(0)
    probabilities = [0.2, 0.5, 1.0, 0.9, 0.35, 0.0, 0.6]
    sizes = [10, 3, 2, 7, 1, 5, 4]
    draws = np.array(
        [
            mixing.pivotal_round(probabilities, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert ((0 < draws) & (draws < 1)).sum(axis=1).max() == 1
    assert draws @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert draws.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_multilevel_rounding_meets_targets_deterministically_with_skewed_source(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = random.Random(1)
    docs_df = make_dataframe(
        spark,
        ((i, "hot" if i % 3 else f"s{i % 5}", rng.randint(1, 90)) for i in range(3000)),
        DOCUMENT_SIZE_SCHEMA,
    )
    mixed_df = mixing.assign_copies(docs_df, plans.compute_mix_targets(docs_df))
    rows = collect_dicts(mixed_df)
    assert len(rows) == 3000
    assert_near_targets(rows)
    assert collect_sorted_tuples(
        mixing.assign_copies(docs_df.repartition(7), plans.compute_mix_targets(docs_df))
    ) == collect_sorted_tuples(mixed_df)


def test_computes_targets_for_many_sources_without_single_partition_shuffle(spark):
    rng = random.Random(2)
    sizes = {
        f"site{number:04d}": int(rng.paretovariate(1.2) * 20) for number in range(3000)
    } | {None: 77}
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sizes)}
    docs_df = make_dataframe(
        spark,
        ((index, *source) for index, source in enumerate(sizes.items())),
        DOCUMENT_SIZE_SCHEMA,
    )
    targets_df = plans.compute_mix_targets(docs_df)
    assert {
        row["source"]: row["target"] for row in collect_dicts(targets_df)
    } == pytest.approx(reference_targets(sizes, weights))
    assert (
        "SinglePartition"
        not in targets_df._jdf.queryExecution().executedPlan().toString()
    )


def test_zero_or_null_weight_gets_zero_target_even_when_other_sources_are_capped(spark):
    rows = [
        ("a", 10, 1.0),
        ("b", 100, 0.0),
        ("c", 100, None),
        ("d", 0, 3.0),
        (None, 20, 0.1),
    ]
    sources_df = make_dataframe(
        spark, rows, "source string, source_size long, weight double"
    )
    targets_df = mixing.with_targets(sources_df, scale=1, max_copies=3)
    assert collect_sorted_tuples(targets_df, "source", "target") == [
        ("a", 30),
        ("b", 0),
        ("c", 0),
        ("d", 0),
        (None, 60),
    ]


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, generate_text(0, 200_000), "B"),
        *[(None, "x\u00a0y\tz", None)] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, rows, "doc_id long, text string, source string"),
        "size",
        "copies",
        "node",
    )
    sized_df = mixing.with_word_counts(docs_df)
    mixed_df = mixing.assign_copies(sized_df, plans.compute_mix_targets(sized_df))
    assert preserves_conflicting_columns(collect_dicts(mixed_df), "node")
    assert collect_sorted_tuples(
        mixed_df, "doc_id", "size", "source_size", "target", "copies"
    ) == [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (3, 200_000, 200_000, pytest.approx(299_998), 1),
        *[(None, 2, 4, 8, 2)] * 2,
    ]
    assert collect_sorted_tuples(mixing.replicate_rows(mixed_df), "doc_id") == [
        (3,),
        *[(None,)] * 4,
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_dataframe(spark, [], DOCUMENT_SIZE_SCHEMA)
    assert (
        mixing.assign_copies(docs_df, plans.compute_mix_targets(docs_df)).collect()
        == []
    )


def test_plan_allocates_by_cyclic_weights_capped_at_twice_source_size(spark, data_dirs):
    sizes = defaultdict(int)
    for row in read_raw_rows(data_dirs["sf0.01"], "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    rows = collect_dicts(plans.source_mix(spark, data_dirs["sf0.01"]))
    assert {row["source"]: row["source_size"] for row in rows} == sizes
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        reference_targets(sizes, weights)
    )
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 2 * row["size"] for row in rows
    )
    assert_near_targets(rows)


@pytest.mark.parametrize("n_outcomes, most_shuffled", [(3, 200), (7, 5003)])
def test_applies_copy_counts_to_all_rows_with_bounded_shuffle(
    spark, monkeypatch, n_outcomes, most_shuffled
):
    shuffled_counts = []
    original_attach = mixing.attach

    def spy_attach(rows, name, details, key, may_match):
        shuffled_counts.append(rows.filter(may_match).count())
        return original_attach(rows, name, details, key, may_match)

    monkeypatch.setattr(mixing, "attach", spy_attach)
    rows = [*((n, n) for n in range(5000)), (0, 5000), (None, 5001), (None, 5002)]
    docs_df = make_dataframe(spark, rows, "doc_id long, key long")
    decisions_df = docs_df.selectExpr("*", f"int(key % {n_outcomes}) AS copies")
    mixed_df = mixing.replicate_by_decisions(docs_df, decisions_df, docs_df["key"])
    expected = [row for row in rows for _ in range(row[1] % n_outcomes)]
    assert (
        sorted(map(tuple, mixed_df.collect()), key=lambda row: row[1]) == expected
        and shuffled_counts[0] <= most_shuffled
    )
