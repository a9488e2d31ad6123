"""Substring and similarity joins, implemented as equi-joins on character n-grams or their hashes."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import char_ngrams
from bankloom.scratch import materialize

_ANCHOR_LENGTHS = (32, 16, 8, 4, 3, 2, 1)

# Use the largest MinHash band size that requires at most this many bands.
MAX_BANDS = 100
MAX_BAND_SIZE = 12


def containment_join(
    texts_df: DataFrame, text_col: str, patterns_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each row of ``texts_df`` to every pattern that its text contains as a literal substring.

    The join key is the pattern's prefix, truncated to the longest of a few fixed lengths that fits.
    Each text is exploded into n-grams of the lengths in use, so it is only compared with patterns
    whose prefix it contains. Empty and null patterns never match.
    """
    prefix_cases = " ".join(
        f"WHEN length({pattern_col}) >= {n} THEN left({pattern_col}, {n})"
        for n in _ANCHOR_LENGTHS
    )
    prefixed_df = patterns_df.selectExpr(
        "*", f"CASE {prefix_cases} END AS _anchor"
    ).filter("_anchor IS NOT NULL")
    prefix_lengths = (
        prefixed_df.agg(F.expr("collect_set(length(_anchor))")).first()[0]
        or _ANCHOR_LENGTHS[:1]
    )
    ngrams = F.concat(
        *(char_ngrams(text_col, length) for length in sorted(prefix_lengths))
    )
    return (
        texts_df.withColumn("_anchor", F.explode(ngrams))
        .join(prefixed_df, "_anchor")
        .filter(f"contains({text_col}, {pattern_col})")
        .drop("_anchor")
    )


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    ngram_size: int = 3,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return text pairs whose n-gram sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``left`` and ``right`` must each have a single text column, with different names. Every candidate pair
    is verified exactly, and identical texts always match. The false negative rate is about ``miss_rate``
    at the threshold and lower for more similar pairs.
    """
    ratio = Fraction(str(threshold))
    cols = (*left.columns, *right.columns)
    ngrams = [char_ngrams(text_col, ngram_size) for text_col in cols]
    return (
        find_similarity_candidates(left, right, threshold, ngram_size, miss_rate)
        .select(
            *cols,
            F.size(F.array_intersect(*ngrams)).alias("_shared"),
            F.size(F.array_union(*ngrams)).alias("_all"),
        )
        .filter(f"_shared * {ratio.denominator}L >= _all * {ratio.numerator}L")
        .selectExpr(*cols, "_shared / _all AS similarity")
    )


def find_similarity_candidates(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    ngram_size: int = 3,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return distinct pairs that share a MinHash LSH bucket. Unrelated texts almost never collide."""
    n_bands = {
        band_size: math.ceil(
            math.log(miss_rate) / math.log1p(-min(threshold**band_size, 1 - miss_rate))
        )
        for band_size in range(1, MAX_BAND_SIZE + 1)
    }
    band_size = max(
        (band_size for band_size in n_bands if n_bands[band_size] <= MAX_BANDS),
        default=1,
    )
    multipliers = (
        np.random.default_rng(0).integers(
            -(2**63), 2**63, (n_bands[band_size], band_size)
        )
        | 1
    )

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_bands(hash_sets: pa.Array) -> pa.Array:
        hashes = hash_sets.flatten().to_numpy()
        starts = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        bands = [
            sum(np.minimum.reduceat(hashes * factor, starts) for factor in band)
            for band in multipliers
        ]
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(bands).ravel(), len(bands)
        ).cast(pa.list_(pa.int64()))

    def assign_buckets(df: DataFrame) -> DataFrame:
        (column,) = df.columns
        hashes = F.transform(
            char_ngrams(column, ngram_size), lambda ngram: F.xxhash64(ngram)
        )
        lsh_df = materialize(
            df.filter(F.length(column) >= ngram_size)
            .distinct()
            .withColumn("_all", hash_bands(hashes))
        )
        # Force a sort-merge join: exploding multiplies the row count by the number of bands,
        # so Spark must not choose a broadcast join based on the materialized size.
        return lsh_df.selectExpr(column, "explode(_all) AS _bucket").hint("merge")

    return (
        assign_buckets(left)
        .join(assign_buckets(right), "_bucket")
        .drop("_bucket")
        .distinct()
    )
