"""Filter out wide rows before a shuffle when they cannot match the other side of a join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.scratch import materialize

# The filter is one array of 64-bit words, 8 MB at most.
MAX_WORDS = 1 << 20
KEYS_PER_WORD = 4
USELESS_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of bounded size, with no false negatives and few false positives.

    If there are too many keys for its size, it accepts every key. It is only an optimization and never affects results.
    """

    words: DataFrame | None
    n_words: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyFilter:
        """Build a filter on column ``key``. ``rows`` is scanned twice, so it should be cheap to read."""
        n_keys = rows.count()
        if n_keys > MAX_WORDS * USELESS_KEYS_PER_WORD:
            return cls(None, 0)
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = _word_index_and_mask(F.col(key), n_words)
        key_masks = rows.select(word_index.alias("word"), mask.alias("bits"))
        zero_words = rows.sparkSession.range(n_words, numPartitions=1).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        return cls(
            materialize(
                words.agg(
                    F.expr("sort_array(collect_list((word, bits))).bits AS words")
                )
            ),
            n_words,
        )

    def passes(self, key: Column) -> Column:
        """Return whether the filter might contain ``key``, which must have the type the filter was built on."""
        if self.words is None:
            return F.lit(True)
        word_index, mask = _word_index_and_mask(key, self.n_words)
        return F.get(self.words.scalar(), word_index).bitwiseAND(mask) == mask


def _word_index_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Hash a key to a word index and a mask of three bits in that word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return F.pmod(key_hash, n_words).cast("int"), first_bit.bitwiseOR(
        second_bit
    ).bitwiseOR(third_bit)
