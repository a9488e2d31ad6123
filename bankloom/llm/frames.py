"""Helpers for reading and adding columns on DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm.words import lengths_to_offsets
from bankloom.session import distribute_package

SLICE_BYTES = 1 << 20


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_utf8_text(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of ``text``. The probability of a collision among a trillion texts is about 10^-15."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def make_unique_column_name(rows: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(
    rows: DataFrame, name: str, details: DataFrame, key: Column, may_match: Column
) -> DataFrame:
    """Left join ``details`` onto ``rows`` as the struct column ``name``, which is null for unmatched rows.

    The ``key`` expression is matched against the ``key`` column of ``details``. Only rows that satisfy
    ``may_match`` have their join key computed and are shuffled.
    """
    key_col = make_unique_column_name(rows, f"{name}_key")
    lookup_df = details.select(
        F.col("key").alias(key_col), F.struct(*details.drop("key").columns).alias(name)
    )
    joined_df = (
        rows.filter(may_match)
        .withColumn(key_col, key)
        .join(lookup_df, key_col, "left")
        .drop(key_col)
    )
    return joined_df.union(rows.filter(~may_match).withColumn(name, F.lit(None)))


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text or list array, each with at most ``max_size`` bytes or elements.

    A row that exceeds the limit gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield values[start:end]
        start = end


def as_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliced_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``function`` one slice at a time, so its memory use is independent of batch size.

    The UDF is marked non-deterministic only to prevent Spark from re-evaluating it when filtering on its result.
    """

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, max_size))

    distribute_package(spark)
    return F.arrow_udf(process_slices, return_type).asNondeterministic()
