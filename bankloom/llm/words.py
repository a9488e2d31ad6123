"""Vectorized word hashing that operates directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit constants: the golden ratio and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_WINDOW_BYTES = 1 << 16
_POWERS = np.cumprod(np.full(_WINDOW_BYTES, _MIX_1))
_INVERSE_POWERS = np.cumprod(
    np.full(_WINDOW_BYTES, pow(int(_MIX_1), -1, 1 << 64), np.uint64)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with a strong avalanche effect."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows in sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts`` and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the zero-copy inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_byte_class_table(punctuation_class: int) -> bytes:
    classes = bytearray([1]) * 256
    for byte in range(128):
        if bytes([byte]).isspace():
            classes[byte] = 0
        elif not bytes([byte]).isalnum():
            classes[byte] = punctuation_class
    return bytes(classes)


# A word is a run of bytes of the same class. Class 0 (ASCII whitespace) is only a delimiter.
SPLIT_ON_WHITESPACE = _build_byte_class_table(1)
SPLIT_ON_WHITESPACE_AND_PUNCTUATION = _build_byte_class_table(2)


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    in_word = classes != 0
    return np.flatnonzero(is_boundary[:-1] & in_word), in_word


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    starts, _ = _find_word_starts(data, offsets, SPLIT_ON_WHITESPACE)
    return pa.array(np.diff(np.searchsorted(starts, offsets)), pa.int64())


@dataclass(frozen=True)
class HashedWords:
    """Lowercased word hashes for a batch of texts. ``hashes[offsets[i]:offsets[i + 1]]`` belong to text ``i``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        class_table: bytes = SPLIT_ON_WHITESPACE,
        lower: Callable[..., pa.Array] = pc.utf8_lower,
    ) -> HashedWords:
        data, offsets = to_byte_buffer(lower(texts))
        starts, in_word = _find_word_starts(data, offsets, class_table)
        return cls(
            _hash_segments((data + np.uint8(1)) * in_word, starts),
            np.searchsorted(starts, offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, positions: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram with the given ascending relative word ``positions``.

        ``(0, 1)`` gives bigrams and ``(0, 2)`` gives skip-grams. An n-gram never spans two texts.
        """
        n_windows = max(len(self.hashes) - positions[-1], 0)
        combined = np.zeros(n_windows, np.uint64)
        for position in positions:
            combined += self.hashes[position : position + n_windows]
            combined += np.uint64(position)
            combined *= GOLDEN_GAMMA
        text_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        in_same_text = text_indices[:n_windows] == text_indices[positions[-1] :]
        return text_indices[:n_windows][in_same_text], mix64(combined[in_same_text])

    def shingles(self, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each text's distinct shingles of ``n_words`` words.

        Shorter texts, including those with no words, are padded to a single shingle.
        """
        padded_offsets = lengths_to_offsets(np.maximum(self.lengths, n_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        shifts = np.repeat((padded_offsets - self.offsets)[:-1], self.lengths)
        padded[np.arange(len(self.hashes)) + shifts] = self.hashes
        text_indices, shingles = HashedWords(padded, padded_offsets).grams(
            tuple(range(n_words))
        )
        for text_shingles in np.split(shingles, find_run_starts(text_indices)[1:]):
            text_shingles.sort()
        starts = find_run_starts(text_indices, shingles)
        return (
            text_indices[starts],
            shingles[starts],
            np.diff(starts, append=len(shingles)),
        )


def compute_fingerprints(hash_sets: pa.Array) -> np.ndarray:
    """Compute an order-independent fingerprint (two 64-bit integers) for each list of distinct hashes."""
    elements = hash_sets.flatten().to_numpy().view(np.uint64)
    offsets = lengths_to_offsets(hash_sets.value_lengths().to_numpy())
    prefix_sums = np.zeros((2, len(elements) + 1), np.uint64)
    np.cumsum([elements, mix64(elements)], axis=1, out=prefix_sums[:, 1:])
    return np.ascontiguousarray(np.diff(prefix_sums[:, offsets]).T)


def to_binary_keys(fingerprints: np.ndarray) -> pa.Array:
    """Pack each row returned by ``compute_fingerprints`` into a 16-byte binary key."""
    return from_byte_buffer(
        fingerprints.ravel().view(np.uint8), np.arange(len(fingerprints) + 1) * 16
    ).cast(pa.binary())


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value. Values must be non-empty."""
    data, offsets = to_byte_buffer(values)
    return _hash_segments(data + np.uint8(1), offsets[:-1])


def _hash_segments(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mix64(
        np.concatenate([np.empty(0, np.uint64), *_polynomial_hashes(data, starts)])
    )


def _polynomial_hashes(data: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the polynomial hash of each word, one window at a time. Separators are zero and do not affect the hash."""
    bounds = np.append(starts, len(data))
    first = 0
    while first < len(starts):
        last = max(
            np.searchsorted(bounds, bounds[first] + _WINDOW_BYTES, "right") - 1,
            first + 1,
        )
        window = data[bounds[first] : bounds[last]]
        relative_starts = starts[first:last] - starts[first]
        powers = (
            _POWERS[: len(window)]
            if len(window) <= _WINDOW_BYTES
            else np.cumprod(np.full(len(window), _MIX_1))
        )
        yield np.add.reduceat(window * powers, relative_starts) * _INVERSE_POWERS[
            relative_starts
        ]
        first = last
