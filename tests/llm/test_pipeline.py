from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankloom.llm import plans
from bankloom.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows, collect_sorted_tuples

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "kept",
    "size",
    "copies",
    "target",
    "token_ids",
    "carried_2",
    "mix",
)


def test_each_stage_processes_previous_stage_output(spark, data_dirs):
    sf_dir = data_dirs["sf0.01"]
    texts = {row["doc_id"]: row["text"] for row in read_raw_rows(sf_dir, "documents")}
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(sf_dir, "labels")
    }
    high_quality_text = max(
        (texts[doc_id] for doc_id, label in quality_labels.items() if label), key=len
    )
    duplicate_rows = [
        (5001, high_quality_text.replace(" ", "  ")),
        (5002, replace_words(high_quality_text, {7}, "near")),
        *[(5003, high_quality_text * 2)] * 2,
    ]
    extra_df = make_dataframe(
        spark, [*duplicate_rows, *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    docs_df = plans.read_table(spark, sf_dir, "documents").unionByName(
        extra_df, allowMissingColumns=True
    )
    docs_df = add_conflicting_columns(docs_df, *CONFLICTING_COLUMNS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )

    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, sf_dir))
        assert result_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
            collect_dicts(result_df), *CONFLICTING_COLUMNS
        )
        id_counts_by_stage.append(
            Counter(row.doc_id for row in result_df.select("doc_id").collect())
        )
        docs_df = result_df
    filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert sum(
        (doc_id in filtered) == label for doc_id, label in quality_labels.items()
    ) >= 0.98 * len(quality_labels)
    assert (
        filtered[5001]
        and not exact_deduped[5001]
        and exact_deduped[5003] == 1
        and exact_deduped <= filtered
    )
    assert (
        exact_deduped[5002] and not near_deduped[5002] and near_deduped <= exact_deduped
    )
    assert set(mixed) <= set(near_deduped) and {
        n for doc_id, n in mixed.items() if doc_id is not None
    } == {1, 2}

    encoded = collect_dicts(corpus_pipeline.encode_documents(spark, docs_df, sf_dir))
    assert Counter(row["doc_id"] for row in encoded) == mixed
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in encoded
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, data_dirs, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 100_000)),
        *[(51, "said twice")] * 2,
        (None, "said twice"),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, rows).selectExpr(
            "*", "IF(doc_id % 2 = 0, 'even', NULL) AS source"
        ),
        *CONFLICTING_COLUMNS,
    )
    actual = collect_dicts(stage(spark, docs_df, data_dirs["sf0.001"]))
    id_counts = Counter(row["doc_id"] for row in actual)
    if name == "byte_pair_encoding":
        assert id_counts == Counter(doc_id for doc_id, _ in rows) and all(
            row["round_trips"] for row in actual
        )
        assert sorted(row["doc_id"] for row in actual if not row["token_ids"]) == [0, 1]
        return
    assert preserves_conflicting_columns(actual, *CONFLICTING_COLUMNS) and {
        (row["doc_id"], row["text"]) for row in actual
    } <= set(rows)
    n_null_text, n_empty, n_space, n_line_breaks, n_long, n_duplicate, n_null_id = (
        id_counts[doc_id] for doc_id in (0, 1, 2, 3, 50, 51, None)
    )
    match name:
        case "quality_filter":
            assert (
                n_null_text == n_empty == n_space == n_line_breaks
                and n_duplicate == 2 * n_null_id
            )
        case "source_mixing":
            assert (
                n_null_text == n_empty == n_space == n_line_breaks == 0
                and n_long in (1, 2)
                and n_duplicate in (2, 4)
            )
        case _:
            assert (
                n_null_text,
                n_empty,
                n_space,
                n_line_breaks,
                n_long,
                n_duplicate,
                n_null_id,
            ) == (1, 0, name == "exact_dedup", 0, 1, 1, 0)


def test_handles_empty_tables(spark, data_dirs, tmp_path):
    for table in ("documents", "labels"):
        plans.read_table(spark, data_dirs["sf0.001"], table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    make_dataframe(spark, enumerate("abcd")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    started_stages = []

    def run_with_filters(*conditions):
        def make_filter_stage(condition):
            def stage(spark, docs_df, sf_dir):
                started_stages.append(condition)
                return docs_df.filter(condition)

            return stage

        stages = [
            (f"stage_{i}", make_filter_stage(condition))
            for i, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        started_stages.clear()
        return collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/corpus"),
            "doc_id",
        )

    with pytest.raises(Exception, match="stopped midway"):
        run_with_filters(
            "doc_id > 0", "IF(doc_id = 3, raise_error('stopped midway'), true)"
        )
    assert run_with_filters("doc_id > 0", "doc_id < 3") == [
        (1,),
        (2,),
    ] and started_stages == ["doc_id < 3"]
    assert (
        run_with_filters("doc_id > 0", "doc_id < 3") == [(1,), (2,)]
        and started_stages == []
    )


def test_rejects_checkpoints_from_different_input(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs_df, sf_dir: docs_df)]
    )
    corpus_pipeline.run(spark, data_dirs["sf0.001"], output=str(tmp_path))
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, data_dirs["sf0.01"], output=str(tmp_path))
