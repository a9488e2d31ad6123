import random
from collections import defaultdict

import numpy as np
import pytest

from bankloom.llm import repeated_lines
from bankloom.llm.cuckoo import CuckooFilter
from bankloom.llm.repeated_lines import LineIndex, RepeatedLineRule
from tests.llm.corpora import (
    make_dataframe,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_tuples

FOOTER = "é" * 39 + "z"
TWO_DOCUMENT_RULE = RepeatedLineRule(min_length=1, min_documents=2)


def count_fingerprints(index):
    return sum(
        np.count_nonzero(CuckooFilter.from_bytes(row.slots).buckets)
        for row in index.filters.collect()
    )


def test_cuckoo_filter_inserts_deletes_and_reports_overflow():
    initial_keys, new_keys, absent_keys = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 60_000), [3000, 7000]
    )
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(initial_keys).to_bytes())
    assert (
        cuckoo.insert(new_keys)
        and cuckoo.contains(initial_keys).all()
        and cuckoo.contains(absent_keys).sum() < 20
    )
    cuckoo.delete(initial_keys)
    assert cuckoo.contains(new_keys).all() and cuckoo.contains(initial_keys).sum() < 3
    assert not cuckoo.insert(absent_keys)


@pytest.mark.parametrize("shipped_bytes", [0, 64, 10**6])
def test_deduplicates_lines_with_at_least_40_code_points_in_at_least_5_documents(
    spark, monkeypatch, shipped_bytes
):
    monkeypatch.setattr(repeated_lines, "MAX_SHIPPED_FILTER_BYTES", shipped_bytes)
    short_line, rare_line = FOOTER[1:], "r" * 40
    body = f"{short_line}\n{rare_line}\n{rare_line}"
    rows = [
        (1, f"{FOOTER}\n{body}\n"),
        (2, f"{body}\n \t{FOOTER[:-1]}Z\r"),
        (3, f"{FOOTER}\n" * 50_000 + body),
        *[(4, f"{FOOTER.upper()}\n{body}")] * 2,
        (5, None),
        (6, ""),
        (9, f"{FOOTER}\n{short_line}\n{FOOTER}"),
        (None, FOOTER),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, rows), "n_lines", "high", "position", "_lines"
    )
    deduped_df = LineIndex.of(docs_df).deduplicate(docs_df)
    assert preserves_conflicting_columns(
        collect_dicts(deduped_df), "high", "position", "_lines"
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == [
        (1, 5, 1, f"{body}\n"),
        (2, 4, 1, body),
        (3, 50_003, 50_000, body),
        *[(4, 4, 0, rows[3][1])] * 2,
        (5, 1, 0, ""),
        (6, 1, 0, ""),
        (9, 3, 0, rows[7][1]),
        (None, 1, 1, ""),
    ]


def test_deleting_documents_reverts_insert(spark, tmp_path):
    initial_df = make_dataframe(spark, [(1, "a\nb\nc"), (2, "a\nd")])
    shared_text = "\n".join(map(str, range(400)))
    new_df = make_dataframe(spark, [(3, f"a\nb\n{shared_text}"), (4, shared_text)])
    initial_index = LineIndex.of(initial_df, TWO_DOCUMENT_RULE)
    initial_index.insert(new_df).insert(new_df).save(str(tmp_path))

    updated_index = LineIndex.load(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(updated_index.counts)
        == collect_sorted_tuples(
            LineIndex.of(initial_df.union(new_df), TWO_DOCUMENT_RULE).counts
        )
        and count_fingerprints(updated_index) == 402
    )
    assert collect_sorted_tuples(
        updated_index.deduplicate(initial_df.union(new_df)), "doc_id", "text"
    ) == [(1, "c"), (2, "d"), (3, "a\nb"), (4, shared_text)]

    reverted_index = updated_index.delete(
        make_dataframe(spark, [(3,), (4,), (77,), (None,)], "doc_id long")
    )
    assert (
        collect_sorted_tuples(reverted_index.counts)
        == collect_sorted_tuples(initial_index.counts)
        and count_fingerprints(reverted_index) == 1
    )
    assert collect_sorted_tuples(
        reverted_index.deduplicate(initial_df), "doc_id", "text"
    ) == [(1, "b\nc"), (2, "a\nd")]


def test_insert_into_empty_index_adds_shards_as_needed(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "KEYS_PER_SHARD", 2)
    empty_df = make_dataframe(spark, [])
    shared_text = "\n".join(map(str, range(100)))
    empty_index = LineIndex.of(empty_df, TWO_DOCUMENT_RULE)
    docs_df = make_dataframe(spark, [(1, shared_text), (2, shared_text)])
    assert empty_index.deduplicate(empty_df).collect() == []
    updated_index = empty_index.insert(docs_df)
    assert updated_index.n_shards > empty_index.n_shards and collect_sorted_tuples(
        updated_index.deduplicate(docs_df), "n_dropped"
    ) == [(0,), (100,)]


def test_deduplication_matches_brute_force(spark):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    rng = random.Random(0)
    inverted_index = defaultdict(set)
    base_lines = [
        f"{letter}{n}".ljust(length, "x")
        for letter in "aéÉ"
        for n in range(8)
        for length in (39, 40)
    ]
    transforms = [str, lambda line: f" {line}\r", lambda line: line.replace("x", "X")]
    docs = [
        [
            rng.choice(transforms)(rng.choice(base_lines))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(70)
    ]
    for doc_id, lines in enumerate(docs):
        for line in lines:
            inverted_index[normalize_line(line)].add(doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in inverted_index.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    deduped_docs = [
        [line for line in lines if canonical_ids.get(normalize_line(line), i) == i]
        for i, lines in enumerate(docs)
    ]
    docs_df = make_dataframe(spark, enumerate(map("\n".join, docs)))
    expected = [
        (i, "\n".join(retained_lines), len(docs[i]) - len(retained_lines))
        for i, retained_lines in enumerate(deduped_docs)
    ]
    assert (
        collect_sorted_tuples(
            LineIndex.of(docs_df).deduplicate(docs_df), "doc_id", "text", "n_dropped"
        )
        == expected
    )
    assert {4, 5} <= set(map(len, inverted_index.values()))
