import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from bankloom.llm import plans
from bankloom.llm.token_counts import (
    SPACE_MARKER,
    UnigramVocabulary,
    count_tokens,
    mark_spaces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, read_raw_rows

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
# Appending this protobuf field to a serialized SentencePiece model sets its model type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        plans.get_tokenizer_path(plans.PIECE_MODEL_FILE)
    )


def reference_token_counts(vocabulary, texts):
    pieces = [("<unk>", 0.0), *vocabulary.scores.items(), *BYTE_PIECES]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    return [len(tokenizer.encode(vocabulary.normalize(text or ""))) for text in texts]


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text(f"ab{SPACE_MARKER}", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("ab é", max_size=16),
)
def test_counts_match_reference_tokenizer_with_ties_and_unknown_tokens(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert [vocabulary.count(text)] == reference_token_counts(vocabulary, [text])


def test_tie_break_prefers_longest_final_piece_over_fewer_tokens():
    scores = {
        SPACE_MARKER: -1.0,
        "a": -1.0,
        "bc": -1.0,
        f"{SPACE_MARKER}ab": -2.0,
        "c": -1.0,
    }
    assert UnigramVocabulary(scores).count("abc") == 3 and mark_spaces("") == ""


def test_counts_match_sentencepiece_unigram_model(data_dirs, tmp_path):
    # Replace the placeholder score of whitespace pieces: in SentencePiece's float32 sums, scores added to it are lost.
    placeholder_score, min_score = (
        struct.pack("<f", score) for score in (-1e9, -32000)
    )
    model = (
        plans.get_tokenizer_path(plans.PIECE_MODEL_FILE)
        .read_bytes()
        .replace(placeholder_score, min_score)
        + UNIGRAM_MODEL_OVERRIDE
    )
    (tmp_path / "unigram.model").write_bytes(model)
    vocabulary = UnigramVocabulary.from_sentencepiece(tmp_path / "unigram.model")
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *(row["text"] for row in read_raw_rows(data_dirs["sf0.001"], "documents")),
    ]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert list(map(vocabulary.count, texts)) == list(map(len, expected))


def test_counts_tokens_per_row_for_edge_cases(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000), "again", "again"]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, ((None, text) for text in texts)), "n_tokens"
    )
    rows = collect_dicts(count_tokens(docs_df, vocabulary))
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        vocabulary, texts
    ) and preserves_conflicting_columns(rows)
    assert count_tokens(make_dataframe(spark, []), vocabulary).collect() == []


def test_plan_counts_tokens_for_every_document(spark, data_dirs, vocabulary):
    docs = read_raw_rows(data_dirs["sf0.001"], "documents")
    expected = dict(
        zip(
            (row["doc_id"] for row in docs),
            reference_token_counts(vocabulary, [row["text"] for row in docs]),
        )
    )
    assert dict(plans.token_counts(spark, data_dirs["sf0.001"]).collect()) == expected
