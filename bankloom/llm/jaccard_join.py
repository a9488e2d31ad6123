"""Exact Jaccard similarity self-join on documents' word shingles, using PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import as_lists, column, sliced_udf, iter_slices, as_utf8_text
from bankloom.llm.linking import Number, linked_groups, compute_text_fingerprints
from bankloom.llm.part_enum import BandAssignments, PartEnum
from bankloom.llm.words import (
    HashedWords,
    to_binary_keys,
    from_byte_buffer,
    compute_fingerprints,
    lengths_to_offsets,
    to_byte_buffer,
    find_run_starts,
    mix64,
)
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

# Signatures are shuffled as packed arrays, and a task sorts about this many of them at a time.
RANGE_SIGNATURES = 1 << 20
# Five bytes are enough to distinguish signatures in a range this small. Hash collisions only add candidates.
SIGNATURE_BYTES = 5
ENTRY_BYTES = 6
# A signature is hot if it occurs in at least this many sampled sets. The most frequent (up to 8 MB) are broadcast.
HOT_SAMPLE_THRESHOLD = 8
MAX_HOT_SIGNATURES = 1 << 20

_HOT_BUCKET_SENTINEL = np.iinfo(np.int32).max
_SHARED_SIGNATURE_SCHEMA = "entry long, bucket long, crowd int"
_SUMMARY_SCHEMA = """key binary, weight long, entries array<struct<entry: long, guaranteed: long>>,
              n_signatures long, sample array<long>"""


@dataclass(frozen=True)
class Shingling:
    """Converts texts to sets of ASCII-lowercased ``n_words``-word shingles and generates their signatures.

    One in ``sample_one_in`` sets is sampled to detect hot signatures. This reduces skew without affecting results.
    """

    n_words: int = 4
    scheme: PartEnum = PartEnum(Fraction(85, 100))
    sample_one_in: int = 256

    def units(self, texts: pa.Array) -> pa.Array:
        words = HashedWords.of(texts, lower=pc.ascii_lower)
        text_indices, shingles, _ = words.shingles(self.n_words)
        has_words = words.lengths[text_indices] > 0
        sizes = np.bincount(text_indices[has_words], minlength=len(texts))
        return as_lists(shingles[has_words].view(np.int64), lengths_to_offsets(sizes))

    def reached(self, overlap: Number, union: Number) -> Number:
        return (
            overlap * self.scheme.threshold.denominator
            >= union * self.scheme.threshold.numerator
        )

    def outline(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's key, size and band entries, plus the signatures of sampled sets."""
        sets = self.units(texts)
        keys = compute_fingerprints(sets)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        entries = self.scheme.entries(sizes)
        entry_structs = pa.StructArray.from_arrays(
            [_names(keys, entries), entries.guaranteed], ["entry", "guaranteed"]
        )
        n_signatures = np.bincount(
            entries.owner, entries.n_signatures, len(sets)
        ).astype(np.int64)
        is_sampled = keys[:, 1] % np.uint64(self.sample_one_in) == 0
        sample = self.scheme.signatures(
            sets,
            BandAssignments(*(values[is_sampled[entries.owner]] for values in entries)),
        )
        fields = {
            "key": to_binary_keys(keys),
            "weight": sizes,
            "entries": as_lists(
                entry_structs,
                lengths_to_offsets(np.bincount(entries.owner, minlength=len(sets))),
            ),
            "n_signatures": n_signatures,
            "sample": as_lists(
                sample.view(np.int64), lengths_to_offsets(n_signatures * is_sampled)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def signed(self, texts: pa.Array) -> np.ndarray:
        """Return a two-row array of all signatures for ``texts`` and their corresponding entry ids."""
        sets = self.units(texts)
        entries = self.scheme.entries(sets.value_lengths().to_numpy())
        entry_ids = np.repeat(
            _names(compute_fingerprints(sets), entries), entries.n_signatures
        )
        return np.stack(
            [self.scheme.signatures(sets, entries).view(np.int64), entry_ids]
        )


def find_jaccard_components(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingling: Shingling = Shingling(),
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``component_size``. Other columns are ignored.

    Two documents are linked if their Jaccard similarity meets the threshold, and each connected component is
    identified by its smallest id. There are no false negatives: similar sets always share a signature, and
    candidates are compared in full using 64-bit shingle hashes. Identical sets are deduplicated throughout, and
    candidates are never capped.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have no shingles and are
    never linked, even to each other. Null ids sort last, and duplicate rows all count towards ``component_size``.
    """
    corpus = docs.select(
        column(id_col).alias("id"), as_utf8_text(text_col).alias("text")
    )
    summary_udf = sliced_udf(docs.sparkSession, shingling.outline, _SUMMARY_SCHEMA)
    with_summary = repartition_if_needed(corpus).select(
        "id",
        *compute_text_fingerprints(F.col("text")),
        summary_udf("text").alias("outline"),
    )
    summaries = materialize(with_summary.select("id", "digest", "mark", "outline.*"))

    members = _select_rarest_signatures(
        _find_shared_signatures(
            repartition_if_needed(corpus.select("text")), summaries, shingling
        ),
        summaries,
    )
    groups = linked_groups(members, summaries, corpus, shingling)

    sets = (
        summaries.filter("weight > 0")
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    linked = materialize(
        sets.join(groups, "key", "left").filter("n > 1 OR group IS NOT NULL")
    )
    linked = linked.withColumn("group", F.coalesce("group", "key"))
    components = linked.groupBy("group").agg(
        F.min("id").alias("first_id"), F.sum("n").alias("size")
    )
    components_by_key = materialize(
        lookup(linked, components, ["group"]).select("key", "first_id", "size")
    )
    with_components = summaries.join(components_by_key, "key", "left")
    results = with_components.selectExpr(
        "id", "weight", "coalesce(first_id, id)", "coalesce(size, 1)"
    )
    return results.toDF(id_col, "n_shingles", "component_id", "component_size")


def _names(keys: np.ndarray, entries: BandAssignments) -> np.ndarray:
    """Hash each entry to a short id. A collision only makes unrelated sets share candidates."""
    return _truncate_hashes(
        mix64(keys[entries.owner, 0] + entries.band.astype(np.uint64)), ENTRY_BYTES
    )


def _truncate_hashes(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - 8 * n_bytes)).view(np.int64)


def _find_shared_signatures(
    corpus: DataFrame, summaries: DataFrame, shingling: Shingling
) -> DataFrame:
    """Return one row per ``entry`` and shared signature (``bucket``), with the bucket size as ``crowd``.

    Nearly all signatures are unique, so they stay packed and only those that a sort shows to be shared become rows.
    Hot signatures are already known to be shared, so they are salted by entry and their bucket size is not counted.
    """
    n_ranges = (
        summaries.agg(F.sum("n_signatures")).first()[0] or 0
    ) // RANGE_SIGNATURES
    n_ranges += corpus.sparkSession.sparkContext.defaultParallelism
    sampled = (
        summaries.filter("size(sample) > 0")
        .dropDuplicates(["key"])
        .select(F.explode("sample").alias("signature"))
    )
    hot_counts = (
        sampled.groupBy("signature")
        .count()
        .filter(f"count >= {HOT_SAMPLE_THRESHOLD}")
        .orderBy(F.desc("count"))
    )
    hot_signatures = _truncate_hashes(
        hot_counts.limit(MAX_HOT_SIGNATURES).toArrow()["signature"].to_numpy(),
        SIGNATURE_BYTES,
    )
    broadcast_hot = corpus.sparkSession.sparkContext.broadcast(np.sort(hot_signatures))
    batch_size = RANGE_SIGNATURES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in (
            texts
            for batch in batches
            for texts in iter_slices(pc.unique(batch["text"]))
        ):
            pending.append(shingling.signed(texts))
            if sum(chunk.shape[1] for chunk in pending) >= batch_size:
                yield _pack_signatures(
                    *np.concatenate(pending, axis=1), broadcast_hot.value, n_ranges
                )
                pending.clear()
        if pending:
            yield _pack_signatures(
                *np.concatenate(pending, axis=1), broadcast_hot.value, n_ranges
            )

    packed = corpus.mapInArrow(
        pack_partition, "range int, signatures binary, entries binary"
    ).repartitionById(n_ranges, "range")
    return packed.groupBy("range").applyInArrow(
        lambda table: _shared(table, broadcast_hot.value), _SHARED_SIGNATURE_SCHEMA
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _pack_signatures(
    signatures: np.ndarray, entries: np.ndarray, hot: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    truncated = _truncate_hashes(signatures, SIGNATURE_BYTES)
    ranges = (signatures + entries * _isin_sorted(truncated, hot)) % n_ranges
    order = np.argsort(ranges.astype(np.min_scalar_type(n_ranges)), kind="stable")
    starts = find_run_starts(ranges[order])

    def pack_integers(values: np.ndarray, n_bytes: int) -> pa.Array:
        low_bytes = (
            values[order]
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :n_bytes]
            .ravel()
        )
        return from_byte_buffer(
            low_bytes, np.append(starts, len(order)) * n_bytes
        ).cast(pa.binary())

    columns = [
        pa.array(ranges[order[starts]], pa.int32()),
        pack_integers(truncated, SIGNATURE_BYTES),
        pack_integers(entries, ENTRY_BYTES),
    ]
    return pa.record_batch(columns, ["range", "signatures", "entries"])


def _unpack_integers(packed: pa.ChunkedArray, n_bytes: int) -> np.ndarray:
    low_bytes = to_byte_buffer(packed.combine_chunks())[0].reshape(-1, n_bytes)
    return np.pad(low_bytes, ((0, 0), (0, 8 - n_bytes))).view("<i8").ravel()


def _shared(packed: pa.Table, hot: np.ndarray) -> pa.Table:
    signatures = _unpack_integers(packed["signatures"], SIGNATURE_BYTES)
    entries = _unpack_integers(packed["entries"], ENTRY_BYTES)
    order = np.argsort(signatures)
    repeated = order[_compute_bucket_sizes(signatures[order], hot) > 1]
    # Deduplicate (signature, entry) pairs, since duplicate texts emit the same entry multiple times.
    repeated = repeated[np.lexsort((entries[repeated], signatures[repeated]))]
    distinct = repeated[find_run_starts(signatures[repeated], entries[repeated])]
    bucket_sizes = _compute_bucket_sizes(signatures[distinct], hot)
    buckets = signatures[distinct] + (
        (bucket_sizes < _HOT_BUCKET_SENTINEL) * packed["range"][0].as_py()
        << 8 * SIGNATURE_BYTES
    )
    return pa.table(
        {"entry": entries[distinct], "bucket": buckets, "crowd": bucket_sizes}
    ).filter(bucket_sizes > 1)


def _compute_bucket_sizes(sorted_signatures: np.ndarray, hot: np.ndarray) -> np.ndarray:
    lengths = np.diff(find_run_starts(sorted_signatures), append=len(sorted_signatures))
    return np.where(
        _isin_sorted(sorted_signatures, hot),
        _HOT_BUCKET_SENTINEL,
        np.repeat(lengths, lengths),
    ).astype(np.int32)


def _select_rarest_signatures(
    shared_signatures: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Assign each set to buckets by prefix filtering its shared signatures, dropping the most frequent ones.

    If two entries share at least n signatures, the rarest of those is not among the n - 1 most frequent of either.
    A set that shares only a few signatures, by chance or through a common passage, is not assigned to any bucket.
    """
    entries = summaries.selectExpr("key", "weight", "inline(entries)").distinct()
    ranked = shared_signatures.groupBy("entry").agg(
        F.expr("sort_array(collect_list((crowd, bucket))).bucket AS buckets")
    )
    prefix_expr = "slice(buckets, 1, greatest(size(buckets) - int(guaranteed) + 1, 0))"
    return ranked.join(entries, "entry").selectExpr(
        "key", "weight", f"explode({prefix_expr}) AS bucket"
    )
