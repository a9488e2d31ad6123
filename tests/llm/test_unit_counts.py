import random
from collections import defaultdict

import pyarrow as pa
import pytest

from bankloom.llm import unit_counts
from bankloom.llm.unit_counts import find_uncommon_units
from tests.llm.corpora import make_dataframe

WEIGHTED_UNITS_SCHEMA = "holder long, crowd long, weight long, units array<long>"


@pytest.mark.parametrize("range_units, sieve_words", [(1 << 19, 1 << 20), (200, 1)])
def test_singleton_and_rare_units_match_brute_force(
    spark, monkeypatch, range_units, sieve_words
):
    monkeypatch.setattr(unit_counts, "RANGE_UNITS", range_units)
    monkeypatch.setattr(unit_counts, "MAX_SIEVE_WORDS", sieve_words)
    rng = random.Random(0)
    unit_pool = [rng.randrange(-(2**63), 2**63) for _ in range(600)]
    unit_sets = [
        set(rng.choices(unit_pool, [1 / n for n in range(1, 601)], k=rng.randrange(30)))
        for _ in range(120)
    ]
    rows = [
        (doc_id, rng.choice([8, 12, 60]), len(units), list(units))
        for doc_id, units in enumerate(unit_sets)
    ]
    bucket_sizes_by_unit = defaultdict(list)
    for _, bucket_size, _, units in rows:
        for unit in units:
            bucket_sizes_by_unit[unit].append(bucket_size)
    rare_units = sorted(
        (len(sizes), unit)
        for unit, sizes in bucket_sizes_by_unit.items()
        if 4 < 4 * len(sizes) < max(sizes)
    )
    expected = [
        (
            doc_id,
            sum(len(bucket_sizes_by_unit[unit]) == 1 for unit in units),
            [unit for _, unit in rare_units if unit in units],
        )
        for doc_id, units in enumerate(unit_sets)
    ]
    result_df = find_uncommon_units(
        make_dataframe(spark, rows, WEIGHTED_UNITS_SCHEMA).coalesce(2)
    ).select("holder", "n_private", "rare")
    assert rare_units and sorted(map(tuple, result_df.collect())) == expected


def test_pre_aggregation_emits_shared_unit_once_per_task():
    batch = pa.record_batch(
        {"holder": range(1000), "crowd": [1000] * 1000, "units": [[4, 7, -3]] * 1000}
    )
    rows = [
        row
        for output_batch in unit_counts._pre_aggregate_counts(2, 30, [batch, batch])
        for row in output_batch.to_pylist()
    ]
    counts_by_range = {row["range"]: dict(zip(row["unit"], row["n"])) for row in rows}
    assert len(rows) == 2 and counts_by_range == {0: {4: 2000}, 1: {7: 2000, -3: 2000}}
