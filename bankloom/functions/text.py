"""Text normalization for matching user-entered and bank-generated strings."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_SEPARATOR = ", "


def lower_trim(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def _strip_combining_marks(character: str) -> str:
    decomposed = unicodedata.normalize("NFD", character)
    return "".join(part for part in decomposed if unicodedata.category(part)[0] != "M")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map precomposed Unicode characters to their single base character."""
    composed = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    bases = {character: _strip_combining_marks(character) for character in composed}
    table = {key: base for key, base in bases.items() if len(base) == 1 and base != key}
    return "".join(table), "".join(table.values())


def strip_accents(text: Column | str) -> Column:
    """Lowercase text and remove accents, handling both precomposed characters and combining marks."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{M}", ""
    )


def keep_letters(text: Column | str) -> Column:
    """Lowercase text and remove all characters except a-z."""
    return F.regexp_replace(F.lower(text), "[^a-z]+", "")


def strip_digits(text: Column | str) -> Column:
    """Lowercase text, remove digits such as store and reference numbers, then collapse and trim spaces."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", ""), " +", " ")
    )


def char_ngrams(text: Column | str, length: int) -> Column:
    """Extract the distinct character n-grams of the given length in a single pass."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def format_category_path(levels: Column | str) -> Column:
    """Join category levels into a single string. An empty array yields an empty string."""
    return F.array_join(levels, CATEGORY_SEPARATOR)
