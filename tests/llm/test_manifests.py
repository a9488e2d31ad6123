import pytest
from pyspark.sql import functions as F

from bankloom.llm import time_forward
from bankloom.llm.manifests import (
    build_manifest,
    compute_root_from_proof,
    verify_manifest,
)
from bankloom.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, add_conflicting_columns
from tests.llm.plain_models import sha256_hex, manifest_of
from tests.support.frames import assert_same_rows, collect_dicts, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(source_sizes):
    texts = iter(EDGE_CASE_TEXTS * sum(source_sizes.values()))
    return [
        (7 - 3 * n, source, None, n, next(texts))
        for source, size in source_sizes.items()
        for n in range(size)
    ]


@pytest.mark.parametrize(
    "subtree_nodes, arity", [(time_forward.SUBTREE_NODES, 3), (9, 3), (4, 2)]
)
def test_manifest_matches_reference_merkle_tree_regardless_of_pass_count(
    spark, monkeypatch, subtree_nodes, arity
):
    monkeypatch.setattr(time_forward, "SUBTREE_NODES", subtree_nodes)
    # The two non-ASCII source names sort differently in UTF-16 and UTF-8.
    source_sizes = {
        None: 4,
        "": 1,
        "hot": 100,
        "\U0001f642": 27,
        "～": 28,
        **{f"s{n}": n for n in range(1, 11)},
    }
    edge_case_rows = [
        (None, "hot", "en", None, "no id"),
        *[(1, "hot", "en", 5, "twice")] * 2,
        (9, "s1", "de", 0, "x " * 10**6),
    ]
    docs_df = make_dataframe(
        spark, [*documents(source_sizes), *edge_case_rows], DOCUMENT_SCHEMA
    )
    manifest_df = materialize(
        build_manifest(
            add_conflicting_columns(docs_df, "leaf", "row", "tree"), arity=arity
        )
    )
    assert_same_rows(manifest_df, manifest_of(collect_dicts(docs_df), arity))
    assert manifest_df.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    docs_df = add_conflicting_columns(
        make_dataframe(spark, [(-12, "é", None, 0, "")], DOCUMENT_SCHEMA), "root"
    )
    leaf_hash = sha256_hex("3:-12" "2:é" "-" "1:0" "0:")
    assert collect_sorted_tuples(build_manifest(docs_df, keep=["a.b", "root"])) == [
        (-12, "é", "mine", leaf_hash, leaf_hash, leaf_hash, [])
    ]
    assert build_manifest(docs_df.limit(0)).collect() == []


def test_verify_manifest_detects_tampering(spark):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 1, "text") for doc_id in range(7)]
    manifest_df = materialize(
        build_manifest(make_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    root = manifest_df.first().root
    # Intentionally tamper with the copied documents and one manifest entry.
    tampered_rows = [
        rows[0],
        (1, "s1", "en", 1, "test"),
        rows[3],
        rows[3],
        (*rows[4][:4], None),
        *rows[5:],
        (9, *rows[0][1:]),
    ]
    forged_manifest_df = manifest_df.withColumn(
        "leaf", F.expr("IF(doc_id = 4, sha2('1:42:s02:en1:1-', 256), leaf)")
    )
    assert dict(
        verify_manifest(
            make_dataframe(spark, tampered_rows, DOCUMENT_SCHEMA),
            forged_manifest_df,
            root,
        ).collect()
    ) == {
        **{0: "intact", 1: "changed", 2: "missing", 3: "changed"},
        **{4: "forged", 5: "intact", 6: "intact", 9: "unlisted"},
    }
