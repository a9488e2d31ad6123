import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankloom.llm.frames import attach, iter_slices
from bankloom.llm.words import (
    SPLIT_ON_WHITESPACE_AND_PUNCTUATION,
    HashedWords,
    count_words,
)
from bankloom.operators import key_filters
from bankloom.operators.key_filters import KeyFilter
from tests.support.frames import collect_sorted_tuples


@given(st.lists(st.text("aAbé.\x00 \n\t\u00a0", max_size=12), min_size=1, max_size=6))
def test_hashes_match_if_and_only_if_words_match(texts):
    expected = [re.findall(r"[^ \t-\r]+", text.lower()) for text in texts]
    batch = pa.array(["cut off", *texts])[1:]
    words = HashedWords.of(batch)
    assert (
        words.lengths.tolist()
        == count_words(batch).to_pylist()
        == list(map(len, expected))
    )
    flattened_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(flattened_words))
        == len(set(words.hashes))
        == len(set(zip(flattened_words, words.hashes)))
    )


def test_word_hash_is_independent_of_position_in_long_text():
    long_word = "g" * 200_000
    hashes = HashedWords.of(
        pa.array([f"{long_word} " + "one two " * 50_000 + long_word])
    ).hashes
    assert len(set(hashes)) == 3 and hashes[0] == hashes[-1]


def test_ngrams_respect_document_boundaries_and_word_order():
    words = HashedWords.of(
        pa.array(["a b, a", "", "b a"]), SPLIT_ON_WHITESPACE_AND_PUNCTUATION
    )
    doc_indices, bigrams = words.grams((0, 1))
    assert doc_indices.tolist() == [0, 0, 0, 2] and len(np.unique(bigrams)) == 4
    assert words.grams((0, 3))[0].tolist() == [0] and not len(words.grams((0, 9))[0])


def test_iter_slices_splits_batch_by_size_limit():
    slices = [
        batch_slice.to_pylist()
        for batch_slice in iter_slices(pa.array(["ab", "c", "toolong", "", "d"]), 3)
    ]
    assert slices == [["ab", "c"], ["toolong"], ["", "d"]]


def test_attach_result_is_independent_of_bloom_filter_size(spark, monkeypatch):
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "-id AS negated")
    for max_words in (1, 2, 100):
        monkeypatch.setattr(key_filters, "MAX_WORDS", max_words)
        may_match = KeyFilter.of(lookup_df, "key").passes(F.col("id"))
        joined_df = attach(spark.range(100), "found", lookup_df, F.col("id"), may_match)
        assert collect_sorted_tuples(joined_df, "id", "found.negated") == [
            (i, None if i % 2 else -i) for i in range(100)
        ]
