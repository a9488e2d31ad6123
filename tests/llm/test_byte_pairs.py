from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from bankloom.llm import plans
from bankloom.llm.byte_pairs import BytePairEncoder, decode
from bankloom.llm.merge_replay import MergeRanks
from bankloom.llm.pretokens import split_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    random_texts,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows, collect_sorted_tuples

# The pre-tokenization regex published for the BPE rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return MergeRanks.from_file(plans.get_tokenizer_path(plans.BYTE_RANKS_FILE))


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=20), max_size=8),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, words):
    vocabulary = MergeRanks(
        {
            token: rank
            for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
        }
    )
    token_ids = vocabulary.encode_words([word.encode() for word in words])
    assert token_ids.to_pylist() == list(
        map(make_tiktoken_encoding(vocabulary).encode_ordinary, words)
    )


def test_pretokenization_matches_published_regex():
    texts = [
        *random_texts("''strevmld ", 30_000),
        *random_texts("a's1.  \n\u00a0\u2003—é٣🙂𝒜", 30_000),
    ]
    words, word_indices = split_words(pa.array(texts))
    words = words.cast(pa.string()).to_pylist()
    assert [
        [words[index] for index in indices] for indices in word_indices.to_pylist()
    ] == [regex.findall(PRETOKENIZE_PATTERN, t) for t in texts]


@pytest.mark.parametrize("lexicon_bytes", [0, 2000, 10**6])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, lexicon_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *random_texts("ab's1. \n\t\u00a0\u2003—é", 3000),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, ((None, text) for text in texts)),
        "token_ids",
        "decoded",
        "word",
    )
    encoder = BytePairEncoder.for_corpus(
        docs_df, vocabulary, lexicon_bytes=lexicon_bytes
    )
    assert sum(map(len, encoder.lexicon["word"].to_pylist())) <= lexicon_bytes

    rows = collect_dicts(decode(encoder.encode(docs_df), vocabulary))
    assert [row["token_ids"] for row in rows] == make_tiktoken_encoding(
        vocabulary
    ).encode_ordinary_batch([t or "" for t in texts])
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert (
        preserves_conflicting_columns(rows, "word")
        and collect_dicts(encoder.round_trip(docs_df)) == rows
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_dataframe(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64],)],
        "token_ids array<int>",
    )
    assert [
        row["decoded"] for row in collect_dicts(decode(token_ids_df, vocabulary))
    ] == [None, b"", None, None, None, b"a"]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_token_ids(spark, vocabulary, rows):
    docs_df = make_dataframe(spark, rows)
    round_trip_df = BytePairEncoder.for_corpus(docs_df, vocabulary).round_trip(docs_df)
    assert collect_sorted_tuples(round_trip_df, "token_ids", "decoded") == [
        ([], b"")
    ] * len(rows)


def test_plan_hashes_token_ids_and_decoded_bytes(spark, data_dirs, vocabulary):
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for row in read_raw_rows(data_dirs["sf0.001"], "documents"):
        token_ids = encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert collect_sorted_tuples(
        plans.byte_pair_round_trip(spark, data_dirs["sf0.001"])
    ) == sorted(expected)
