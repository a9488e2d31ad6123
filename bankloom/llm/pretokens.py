r"""Pre-tokenize texts into the words within which byte-pair merges are applied.

Word boundaries match the regex published with the rank files::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on nearby characters, so splitting is vectorized over the bytes of a whole batch.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from bankloom.llm.frames import as_lists
from bankloom.llm.words import from_byte_buffer, to_byte_buffer

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return a dictionary of the distinct words in ``texts``, and each text as a list of indices into it."""
    data, offsets = to_byte_buffer(texts)
    word_offsets = np.flatnonzero(_word_start_mask(data, offsets))
    words = from_byte_buffer(data, word_offsets).dictionary_encode()
    return words.dictionary.cast(pa.binary()), as_lists(
        words.indices, np.searchsorted(word_offsets, offsets)
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = _classify_bytes(data)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is an ASCII space, it prefixes the next word.
    is_space = classes == _SPACE
    space_ends = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_ascii_space = data[space_ends] == ord(" ")
    is_word_start[space_ends[is_ascii_space] + 1] = False
    is_word_start[space_ends[is_ascii_space]] = True
    is_word_start[_find_character_starts(data, space_ends[~is_ascii_space])] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return is_word_start


def _find_character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    while (is_continuation := data[positions] >> 6 == 0b10).any():
        positions = positions - is_continuation
    return positions


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    class_table = _build_character_class_table()
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _to_code_points(data[non_ascii].tobytes().decode())
    classes[non_ascii] = np.repeat(
        class_table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class using tiktoken's own regex engine.

    Regex libraries follow different Unicode versions, so they disagree on thousands of letters.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    all_characters = (
        np.arange(len(classes), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[
            _to_code_points(matcher.decode(matcher.encode_ordinary(all_characters)))
        ] = class_id
    return classes


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
