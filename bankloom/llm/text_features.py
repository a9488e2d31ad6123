"""Convert texts to sparse vectors of hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bankloom.llm.words import (
    SPLIT_ON_WHITESPACE_AND_PUNCTUATION,
    HashedWords,
    lengths_to_offsets,
)

# Two reserved coordinates precede the hashed features: the bias term, and one for all bigrams that repeat a word.
BIAS, STUTTER = 0, 1
BIAS_VALUE = 3.0
# Counts in longer texts are normalized to this many words, so that feature values reflect density.
TYPICAL_WORD_COUNT = 100


class NGramSpec(NamedTuple):
    """An n-gram feature type: its word positions, the size of its own hash space in bits, and its weight."""

    positions: tuple[int, ...]
    bits: int
    scale: float = 1.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    coordinate: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class NGramHasher:
    """A hashing vectorizer whose feature values are the square roots of n-gram counts.

    Words are lowercased, and a run of punctuation counts as one word.
    """

    grams: tuple[NGramSpec, ...]

    @property
    def n_coordinates(self) -> int:
        return int(self._first_coordinates[-1])

    @property
    def _first_coordinates(self) -> np.ndarray:
        return (
            STUTTER
            + 1
            + lengths_to_offsets(np.array([1 << spec.bits for spec in self.grams]))
        )

    def vectors(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> SparseRows:
        """Return each text's feature vector, restricted to the coordinates set in ``feature_mask`` if given."""
        words = HashedWords.of(texts, SPLIT_ON_WHITESPACE_AND_PUNCTUATION)
        entries = []
        for rows, coordinates in self._occurrences(words):
            selected = (
                slice(None) if feature_mask is None else feature_mask[coordinates]
            )
            entries.append(rows[selected] << 32 | coordinates[selected])
        unique_entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        row = unique_entries >> 32
        coordinate = unique_entries & 0xFFFFFFFF

        scales = np.array([1, *(spec.scale for spec in self.grams)], np.float32)
        length_norm = (
            TYPICAL_WORD_COUNT / np.maximum(words.lengths, TYPICAL_WORD_COUNT)
        ).astype(np.float32)
        value = np.sqrt(counts.astype(np.float32) * length_norm[row])
        value *= scales[np.searchsorted(self._first_coordinates, coordinate, "right")]
        value[coordinate == BIAS] = BIAS_VALUE
        return SparseRows(row, coordinate, value)

    def _occurrences(
        self, words: HashedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        all_rows = np.arange(len(words.lengths))
        yield all_rows, np.full(len(all_rows), BIAS)
        word_rows = np.repeat(all_rows, words.lengths)
        repeated_word_rows = word_rows[1:][
            (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
        ]
        yield repeated_word_rows, np.full(len(repeated_word_rows), STUTTER)
        for spec, offset in zip(self.grams, self._first_coordinates):
            rows, hashes = words.grams(spec.positions)
            yield rows, offset + (hashes >> np.uint64(64 - spec.bits)).view(np.int64)
