"""Count unigram tokenizer pieces without materializing them, using Aho-Corasick matching and a count-only Viterbi."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from bankloom.llm.frames import sliced_udf, as_utf8_text

# SentencePiece's space marker, and the penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

MAX_PIECES = 2_000_000
WORD_CACHE_SIZE = 400_000
MAX_CACHED_WORD_LENGTH = 48

_WORD_PATTERN = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")
_WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)

# (end index, (length, score, token count)). A count of 0 marks an unknown that merges with adjacent unknowns.
PieceMatch = tuple[int, tuple[int, float, int]]


def mark_spaces(text: str) -> str:
    """Prefix non-empty text with ``SPACE_MARKER`` and replace each space with it."""
    return SPACE_MARKER + text.replace(" ", SPACE_MARKER) if text else ""


@dataclass(frozen=True)
class UnigramVocabulary:
    """A vocabulary of pieces and their log probabilities. Text is segmented to maximize the total score.

    Follows standard unigram tokenizer rules, breaking ties by the longest final piece. A character that is
    not itself a piece may be emitted as an unknown. With ``byte_fallback`` it counts as one token per UTF-8
    byte; otherwise adjacent unknowns merge into one token. Scores are accumulated in double precision.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    def __post_init__(self) -> None:
        if not 0 < len(self.scores) <= MAX_PIECES:
            raise ValueError(
                f"A vocabulary is sent to every executor and must have 1 to {MAX_PIECES} pieces."
            )

    @classmethod
    def from_sentencepiece(cls, model_path: str | Path) -> UnigramVocabulary:
        """Load the pieces, scores and normalizer from a SentencePiece model file of any model type."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model.normalize)

    def count(self, text: str) -> int:
        words = map(
            re.Match.group, self._independent_parts.finditer(self.normalize(text))
        )
        count_cached = self._remembered
        count_uncached = self._best_count
        return sum(
            (
                count_cached(word)
                if len(word) <= MAX_CACHED_WORD_LENGTH
                else count_uncached(word)
            )
            for word in words
        )

    def _best_count(self, word: str) -> int:
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * len(best_scores)
        last_increment = [1] * len(best_scores)
        for end, (length, score, increment) in self._matches(word):
            prev_end = end - length
            total_score = best_scores[prev_end] + score
            if total_score > best_scores[end]:
                best_scores[end] = total_score
                counts[end] = counts[prev_end] + (increment or last_increment[prev_end])
                last_increment[end] = increment
        return counts[len(word) - 1]

    def _matches(self, word: str) -> Iterable[PieceMatch]:
        """Return all piece matches in ``word``, ordered by end index, then longest first, with any unknown last."""
        matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return matches
        unknowns = [
            (
                end,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self.byte_fallback else 0,
                ),
            )
            for end, char in enumerate(word)
            if char not in self._alphabet
        ]
        return sorted([*matches, *unknowns], key=itemgetter(0))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def _unknown_score(self) -> float:
        return min(self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _independent_parts(self) -> re.Pattern[str]:
        """The pre-tokenization pattern. Words can be segmented and cached independently unless a piece spans two."""
        return (
            _WORD_PATTERN
            if all(map(_WORD_PATTERN.fullmatch, self.scores))
            and SPACE_MARKER in self.scores
            else _WHOLE_TEXT_PATTERN
        )

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(WORD_CACHE_SIZE)(self._best_count)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, without a shuffle.

    Null and empty texts have zero tokens. Rows are counted independently, so ids and duplicates do not matter.
    """
    spark = docs.sparkSession
    uncached_vocabulary = UnigramVocabulary(
        vocabulary.scores, vocabulary.byte_fallback, vocabulary.normalize
    )
    broadcast_vocabulary = spark.sparkContext.broadcast(uncached_vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocabulary.value.count, texts.to_pylist()), pa.int64()
        )

    return docs.withColumn(
        "n_tokens", sliced_udf(spark, count_batch, "long")(as_utf8_text(text_col))
    )
