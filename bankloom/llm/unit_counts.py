"""Find units with a low document frequency without exploding every unit into its own row.

Among near-duplicates, almost every unit occurs either in one text or in most of them, and those units only
need to be counted. Counts are therefore pre-aggregated map-side and shuffled as packed arrays, one per hash
partition (``range``) of the units. Only the rare units between these extremes become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import as_lists, iter_slices
from bankloom.llm.words import find_run_starts
from bankloom.scratch import materialize
from bankloom.session import distribute_package

# Approximate number of units a task aggregates at a time.
RANGE_UNITS = 1 << 19
# Caps the rare-unit bitmap filter at 8 MB of 64-bit words. A saturated filter only lets more rows into the join.
MAX_SIEVE_WORDS = 1 << 20

_AGGREGATIONS = {"n": "sum", "crowd": "max", "holder": "max"}
_PACKED_COUNTS_SCHEMA = (
    "range int, unit array<long>, n array<long>, crowd array<long>, holder array<long>"
)


def find_uncommon_units(docs: DataFrame) -> DataFrame:
    """Replace the ``units`` column with ``n_private`` and ``rare``.

    ``docs`` is materialized, with each text's id in ``holder`` and its number of units in ``weight``.
    ``n_private`` counts the units unique to a text. ``rare`` lists, rarest first, its units whose document
    frequency is above one but below a quarter of the largest ``crowd`` among the texts that contain them.
    """
    distribute_package(docs.sparkSession)
    n_ranges = (docs.agg(F.sum("weight")).first()[0] or 0) // RANGE_UNITS + 1
    doc_units = docs.select("holder", "crowd", "units")
    packs = doc_units.mapInArrow(
        partial(_pre_aggregate_counts, n_ranges, RANGE_UNITS), _PACKED_COUNTS_SCHEMA
    ).repartitionById(n_ranges, "range")
    counts = materialize(
        packs.groupBy("range").applyInArrow(
            _count_uncommon_units, "holder long, n long, unit long"
        )
    )

    singleton_counts = (
        counts.filter("unit IS NULL")
        .groupBy("holder")
        .agg(F.sum("n").alias("n_private"))
    )
    rare_units = counts.filter("unit IS NOT NULL").select("unit", "n")
    candidates = doc_units.mapInArrow(
        partial(_prefilter_units, _broadcast_bitmap_filter(rare_units), RANGE_UNITS),
        "unit long, holder_list array<long>",
    )
    rare_postings = candidates.join(rare_units, "unit").selectExpr(
        "unit", "n", "explode(holder_list) AS holder"
    )
    rare_by_doc = rare_postings.groupBy("holder").agg(
        F.expr("sort_array(collect_list((n, unit))).unit AS rare")
    )
    joined = (
        docs.drop("units")
        .join(rare_by_doc, "holder", "left")
        .join(singleton_counts, "holder", "left")
    )
    return joined.fillna(0, "n_private").withColumn(
        "rare", F.expr("coalesce(rare, array())")
    )


def _explode_units(
    batches: Iterator[pa.RecordBatch], max_size: int
) -> Iterator[pa.Table]:
    """Explode ``units`` into one row per text and unit, yielding one table per slice of texts."""
    for batch in batches:
        for units in iter_slices(batch["units"], max_size):
            parent_rows = batch[: len(units)].drop_columns("units")
            batch = batch[len(units) :]
            yield pa.table(
                parent_rows.take(units.value_parent_indices())
            ).append_column("unit", units.flatten())


def _merge_counts(counts: pa.Table) -> pa.Table:
    merged = counts.group_by("unit", use_threads=False).aggregate(
        list(_AGGREGATIONS.items())
    )
    return merged.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in _AGGREGATIONS.items()}
    )


def _pre_aggregate_counts(
    n_ranges: int, max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate unit counts map-side.

    The buffer is flushed only when full or at the end, so a unit shared by all of a task's texts is shuffled about once.
    """
    buffer = []
    for exploded in filter(len, _explode_units(batches, max_size)):
        occurrences = exploded.append_column("n", pa.repeat(1, len(exploded))).select(
            ["unit", *_AGGREGATIONS]
        )
        buffer = [
            _merge_counts(
                pa.concat_tables([*buffer, occurrences], promote_options="default")
            )
        ]
        if len(buffer[0]) >= max_size:
            yield _pack_by_range(buffer.pop(), n_ranges)
    if buffer:
        yield _pack_by_range(buffer.pop(), n_ranges)


def _pack_by_range(counts: pa.Table, n_ranges: int) -> pa.RecordBatch:
    range_ids = counts["unit"].to_numpy() % n_ranges
    order = np.argsort(range_ids, kind="stable")
    starts = find_run_starts(range_ids[order])
    offsets = np.append(starts, len(order))
    packs = {
        name: as_lists(counts[name].to_numpy()[order], offsets)
        for name in ("unit", *_AGGREGATIONS)
    }
    return pa.record_batch(
        {"range": pa.array(range_ids[order[starts]], pa.int32()), **packs}
    )


def _count_uncommon_units(packs: pa.Table) -> pa.Table:
    """For one range, count the units unique to each ``holder`` and the texts that contain each rare ``unit``."""
    counts = _merge_counts(
        pa.table(
            {name: pc.list_flatten(packs[name]) for name in ("unit", *_AGGREGATIONS)}
        )
    )
    doc_freq = pc.field("n")
    singleton_counts = (
        counts.filter(doc_freq == 1)
        .group_by("holder", use_threads=False)
        .aggregate([("n", "sum")])
    )
    rare_units = counts.filter(
        (doc_freq > 1) & (doc_freq * 4 < pc.field("crowd"))
    ).select(["n", "unit"])
    return pa.concat_tables(
        [singleton_counts.rename_columns({"n_sum": "n"}), rare_units],
        promote_options="default",
    )


def _broadcast_bitmap_filter(units: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a bitmap with one bit set per unit. Units are already hashes, so they index the bitmap directly."""
    n_words = min(units.count() + 1, MAX_SIEVE_WORDS)
    by_word = units.groupBy(
        F.expr(f"int(pmod(shiftright(unit, 6), {n_words})) AS word")
    )
    bitmasks = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(unit & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_words, np.int64)
    bitmap[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return units.sparkSession.sparkContext.broadcast(bitmap)


def _prefilter_units(
    sieve: Broadcast[np.ndarray], max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per slice, the ``holder`` ids of each unit that passes the bitmap filter.

    A false positive on a common unit costs only one row per slice.
    """
    for exploded in _explode_units(batches, max_size):
        units = exploded["unit"].to_numpy()
        mask = (sieve.value[(units >> 6) % len(sieve.value)] >> (units & 63)) & 1 == 1
        yield from exploded.filter(mask).group_by("unit", use_threads=False).aggregate(
            [("holder", "list")]
        ).to_batches()
