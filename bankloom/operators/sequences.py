"""Skew-aware window functions and row numbering that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bankloom.operators.input_size import is_small_input
from bankloom.scratch import materialize

# Keys with roughly this many rows or more are range-partitioned into slices.
HOT_KEY_ROWS = 250_000
# Only the largest keys are split. Any remaining key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLE_HITS = 50

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ordered window per key that supports ``lead``, ``lag`` and running counts on skewed data.

    Non-skewed keys use a standard window, with one shuffle shared by all chained operations. Hot keys
    are range-partitioned into slices that are processed in parallel; one summary row per slice
    propagates values across slice boundaries. Both paths produce the same exact result.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
    ) -> SkewAwareWindow:
        """Create a window partitioned by ``key`` and sorted by ``order``.

        ``order`` must be unique within a key, except for duplicates removed by ``drop_copies``.
        The key columns are sampled eagerly, so ``rows`` should be cheap to recompute.
        """
        hot_hashes = _sample_hot_key_hashes(rows, key)
        sliced = None
        if hot_hashes:
            is_hot = F.xxhash64(*key).isin(hot_hashes)
            hot_df = rows.filter(is_hot)
            rows = rows.filter(~is_hot)
            sliced = _range_partition(
                hot_df.dropDuplicates([*key, *order]) if drop_copies else hot_df,
                key,
                order,
            )
        if drop_copies:
            sort_key = F.struct(*order)
            is_duplicate = sort_key.eqNullSafe(
                F.lag(sort_key).over(Window.partitionBy(*key).orderBy(*order))
            )
            rows = (
                rows.withColumn("_is_copy", is_duplicate)
                .filter("NOT _is_copy")
                .drop("_is_copy")
            )
        return cls(tuple(key), tuple(order), rows, sliced)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop("_key", "_slice"))

    def with_next(self, name: str, value: Column) -> SkewAwareWindow:
        """Add ``value`` from the next row (``lead``), or null for the last row of a key."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add ``value`` from the previous row (``lag``), or null for the first row of a key."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_running_count(self, name: str, condition: Column) -> SkewAwareWindow:
        """Add a running count per key of rows matching ``condition``, including the current row."""
        start = Window.unboundedPreceding
        return self._with_column(
            name,
            within=lambda rows: F.count_if(condition).over(rows.rowsBetween(start, 0)),
            summary=F.count_if(condition),
            carried=lambda window: F.sum("_summary").over(
                window.rowsBetween(start, -1)
            ),
            combine=lambda local_count, carried: local_count
            + F.coalesce(carried, F.lit(0)),
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> SkewAwareWindow:
        # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
        wrapped = F.struct(value.alias("value"))
        return self._with_column(
            name,
            within=lambda rows: offset_fn(wrapped).over(rows),
            summary=boundary_agg(wrapped, F.struct(*self.order)),
            carried=lambda window: offset_fn("_summary").over(window),
            combine=lambda local_value, carried: F.coalesce(local_value, carried)[
                "value"
            ],
        )

    def _with_column(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        carried: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        key_window = Window.partitionBy(*self.key).orderBy(*self.order)
        ordinary = self.ordinary.withColumn(
            name, combine(within(key_window), F.lit(None))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_window = Window.partitionBy("_key", "_slice").orderBy(*self.order)
        carryover_df = (
            self.sliced.groupBy("_key", "_slice")
            .agg(summary.alias("_summary"))
            .withColumn(
                "_carried", carried(Window.partitionBy("_key").orderBy("_slice"))
            )
        )
        sliced = (
            self.sliced.join(carryover_df, ["_key", "_slice"])
            .withColumn(name, combine(within(slice_window), F.col("_carried")))
            .drop("_summary", "_carried")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def _sample_hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return hashes of the hot keys in a sample. Sampling only affects the execution path, not the result."""
    if is_small_input(rows):
        return []
    fraction = min(1.0, _SAMPLE_HITS / HOT_KEY_ROWS)
    key_counts = (
        rows.select(F.xxhash64(*key).alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = key_counts.filter(f"count >= {HOT_KEY_ROWS * fraction}").orderBy(
        F.desc("count")
    )
    return [row.hash for row in hot_keys.take(MAX_HOT_KEYS)]


def _range_partition(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = rows.repartitionByRange(n_partitions, *key, *order)
    return materialize(
        partitioned_df.withColumns(
            {"_key": F.struct(*key), "_slice": F.spark_partition_id()}
        )
    )


def with_increasing_ids(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 0
) -> DataFrame:
    """Add IDs that increase monotonically from ``first`` in ``order``, with gaps at partition boundaries.

    The boundaries are determined by sampling, so materialize the result before reusing it.
    """
    return rows.orderBy(*order).withColumn(
        name, F.expr(f"monotonically_increasing_id() + {first}")
    )


def with_positions(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row index sorted by ``order``. Ties are broken arbitrarily.

    Only the row count of each sorted partition is collected to the driver.
    """
    # The tiebreaker column lets a large group of equal rows span multiple partitions.
    tiebreak_df = rows.withColumn("_tie", F.monotonically_increasing_id())
    indexed_df = materialize(with_increasing_ids(tiebreak_df, [*order, "_tie"], "_id"))
    partition_id = f"CAST(shiftright(_id, {ROW_INDEX_BITS}) AS INT)"
    sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    position = F.expr(f"{offset} + (_id & {2**ROW_INDEX_BITS - 1})")
    return indexed_df.withColumn(name, position).drop("_tie", "_id")


def with_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index within each group of duplicate rows.

    Duplicates are counted map-side before the shuffle, and large groups are expanded across multiple tasks.
    """
    counts_df = rows.groupBy(*rows.columns).agg(F.expr("count(*) AS _n"))
    chunks_df = counts_df.withColumn(
        "_first", F.expr(f"explode(sequence(0L, _n - 1, {HOT_KEY_ROWS}L))")
    )
    duplicate_index = F.expr(
        f"explode(sequence(_first, least(_first + {HOT_KEY_ROWS}, _n) - 1))"
    )
    n_tasks = rows.sparkSession.sparkContext.defaultParallelism
    balanced_df = chunks_df.filter("_first = 0").union(
        chunks_df.filter("_first > 0").repartition(n_tasks, "_n", "_first")
    )
    return balanced_df.select(*rows.columns, duplicate_index.alias(name))
