"""Near-duplicate detection: find candidates with banded DartMinHash signatures, then verify by exact similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.darts import WeightedSets, signatures
from bankloom.llm.frames import as_lists, column, digest, sliced_udf, as_utf8_text
from bankloom.llm.keepers import select_canonical_across_keys, mark_canonical
from bankloom.llm.linking import Number, linked_groups, compute_text_fingerprints
from bankloom.llm.words import to_binary_keys, compute_fingerprints, lengths_to_offsets
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the Jaccard index of lowercased word shingles, each weighted by its count. With the
    default bands, a pair with a similarity of exactly 0.8 shares no bucket with probability 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's key (a fingerprint of its shingles), total weight and LSH bucket in every band."""
        sets = WeightedSets.of_shingles(texts, self.shingle_words)
        band_hashes = (
            signatures(sets, self.n_bands * self.band_size)
            .reshape(-1, self.band_size)
            .sum(axis=1)
        )
        buckets = as_lists(
            band_hashes.view(np.int64), np.arange(len(texts) + 1) * self.n_bands
        )
        weighted_shingles = as_lists(
            sets.element + sets.weight.astype(np.uint64),
            lengths_to_offsets(np.bincount(sets.owner)),
        )
        fields = [
            to_binary_keys(compute_fingerprints(weighted_shingles)),
            sets.totals.astype(np.int64),
            buckets,
        ]
        return pa.StructArray.from_arrays(fields, ["key", "weight", "buckets"])

    def units(self, texts: pa.Array) -> pa.Array:
        """Return a distinct hash per shingle occurrence in each text, reducing weighted overlap to set intersection."""
        regions = WeightedSets.of_shingles(texts, self.shingle_words).regions()
        return as_lists(
            regions.element.view(np.int64), lengths_to_offsets(regions.totals)
        )

    def reached(self, overlap: Number, union: Number) -> Number:
        return overlap / union >= self.threshold


def mark_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    config: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the smallest id per connected component of near-duplicates.

    Texts with identical shingles, ignoring case and whitespace, are deduplicated before banding.
    Any two texts that share a bucket and meet the threshold are grouped; bucket sizes are not capped.
    Pairs are never materialized as rows: each block is compared as a matrix and emits at most one edge per text.

    A text shorter than one shingle matches only texts with the same words; null and blank texts form
    one group. Null ids sort last. Duplicate rows all count toward the group size, and only one is kept.
    """
    text = as_utf8_text(text_col)
    rows = docs.select(column(id_col).alias("id"), text.alias("text"))
    sketch_udf = sliced_udf(
        docs.sparkSession, config.sketch, "key binary, weight long, buckets array<long>"
    )
    sketched = repartition_if_needed(rows).select(
        "id",
        *compute_text_fingerprints(F.col("text")),
        sketch_udf("text").alias("sketch"),
    )
    sketches = materialize(sketched.select("id", "digest", "mark", "sketch.*"))

    distinct_sketches = materialize(
        sketches.select("key", "weight", "buckets").dropDuplicates(["key"])
    )
    groups = linked_groups(
        _filter_candidate_buckets(distinct_sketches), sketches, rows, config
    )

    canonical_by_key = materialize(select_canonical_across_keys(sketches, groups))
    digest_keys = sketches.select("digest", "mark", "key").distinct()
    canonical_by_digest = materialize(
        lookup(digest_keys, canonical_by_key, ["key"])
        .drop("key")
        .withColumnRenamed("digest", "key")
    )
    may_have_group = KeyFilter.of(canonical_by_digest, "mark").passes(F.xxhash64(text))
    return mark_canonical(
        docs, id_col, canonical_by_digest.drop("mark"), digest(text), may_have_group
    )


def _filter_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one text, plus a few Bloom filter false positives."""
    members = sketches.selectExpr("key", "weight", "explode(buckets) AS bucket")
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return members.filter(
        KeyFilter.of(shared_buckets, "bucket").passes(F.col("bucket"))
    )
