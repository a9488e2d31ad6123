import re

from pyspark.sql import functions as F

from bankloom.llm import exact_duplicates, plans
from bankloom.llm.exact_duplicates import mark_exact_duplicates
from bankloom.llm.frames import digest
from tests.llm.corpora import (
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    random_texts,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, collect_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_normalization_only_collapses_ascii_whitespace(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\u00a0b",
        " a b",
        "A b",
        "a c",
        long_text + "x",
        long_text + "y",
        long_text + "x",
    ]
    marked_df = mark_exact_duplicates(make_dataframe(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in collect_sorted_tuples(marked_df, "doc_id", "keep_id")
    ] == [0, 0, 2, 3, 4, 5, 6, 7, 6]


def test_keeps_one_row_per_text_with_nulls_and_duplicate_rows(spark):
    rows = [
        (3, None),
        (2, ""),
        (None, "x"),
        (9, "x"),
        (None, "y"),
        (None, "y"),
        (5, "z"),
        (5, "z"),
        (5, "other"),
    ]
    marked_df = mark_exact_duplicates(
        add_conflicting_columns(
            make_dataframe(spark, rows), "kept", "length", "ticket", "_election"
        )
    )
    assert preserves_conflicting_columns(
        collect_dicts(marked_df), "length", "ticket", "_election"
    )
    assert collect_sorted_tuples(marked_df, *RESULT_COLUMNS) == [
        (2, 2, 2, True),
        (3, 2, 2, False),
        (5, 5, 1, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
        (9, 9, 2, True),
        (None, 9, 2, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]


def test_skips_full_hash_for_texts_with_unique_length_or_prefix(spark, monkeypatch):
    def guarded_digest(text):
        return F.when(
            text.startswith("lone"), F.raise_error("hashed in full")
        ).otherwise(digest(text))

    monkeypatch.setattr(exact_duplicates, "digest", guarded_digest)
    docs_df = make_dataframe(
        spark, enumerate(["lone by its length", "lone a", "lone b", "twin c", "twin c"])
    )
    assert collect_sorted_tuples(
        mark_exact_duplicates(docs_df).filter("NOT kept"), "doc_id"
    ) == [(4,)]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_dataframe(spark, [])).collect() == []


def test_duplicate_groups_match_brute_force(spark):
    texts = [
        prefix + text
        for prefix in ("", "same start " * 20)
        for text in random_texts("aé \n\u00a0", 400)
    ]
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text) for text in texts]
    expected = [
        (n, normalized.index(text), normalized.count(text), normalized.index(text) == n)
        for n, text in enumerate(normalized)
    ]
    assert (
        collect_sorted_tuples(
            mark_exact_duplicates(make_dataframe(spark, enumerate(texts))),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_plan_does_not_shuffle_text_column(spark, data_dirs, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans.exact_duplicates(session, data_dirs["sf0.001"]).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if "text#" in columns
    ]
