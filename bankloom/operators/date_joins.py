"""As-of and date range joins, implemented as equi-joins on coarse date buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators.lookup import lookup

_BUCKET_DAYS = 32


def _bucket(date_expr: str) -> str:
    return f"CAST(floor(unix_date({date_expr}) / {_BUCKET_DAYS}) AS INT)"


def as_of_join(
    events: DataFrame,
    date_col: str,
    states: DataFrame,
    valid_from_col: str,
    join_keys: Sequence[str],
) -> DataFrame:
    """Left-join each event to the latest state for its key with ``valid_from_col`` on or before ``date_col``.

    ``states`` must have at most one row per key and date, so the date range bounds each window partition.
    Events are never sorted by key, and each is compared with the states in a single bucket.
    """
    last_bucket = states.agg(F.expr(f"max({_bucket(valid_from_col)})")).first()[0] or 0
    intervals = states.withColumn(
        "_until",
        F.lead(valid_from_col).over(
            Window.partitionBy(*join_keys).orderBy(valid_from_col)
        ),
    )
    bucket_range = f"sequence({_bucket(valid_from_col)}, coalesce({_bucket('_until')}, {last_bucket}))"
    intervals = intervals.selectExpr(
        "*", f"explode({bucket_range}) AS _bucket"
    ).withColumnsRenamed({column: f"_{column}" for column in join_keys})
    conditions = [
        *(f"{column} = _{column}" for column in join_keys),
        f"least({_bucket(date_col)}, {last_bucket}) = _bucket",
        f"{valid_from_col} <= {date_col} AND (_until IS NULL OR {date_col} < _until)",
    ]
    joined = events.join(intervals, F.expr(" AND ".join(conditions)), "left")
    return joined.drop("_until", "_bucket", *(f"_{column}" for column in join_keys))


def join_within_days(
    left: DataFrame,
    left_date_col: str,
    right: DataFrame,
    right_date_col: str,
    join_keys: Sequence[str],
    max_days: int,
) -> DataFrame:
    """Add ``nearby``, a struct array of the ``right`` rows with the same key up to ``max_days`` before or after.

    Pre-aggregate ``right`` to a small, fixed number of rows per key and date to keep the arrays bounded.
    Every ``left`` row is returned exactly once. Null keys or dates never match.
    """
    bucket_range = f"sequence({_bucket(f'{right_date_col} - {max_days}')}, {_bucket(f'{right_date_col} + {max_days}')})"
    buckets = (
        right.selectExpr("*", f"explode({bucket_range}) AS _bucket")
        .groupBy(*join_keys, "_bucket")
        .agg(F.collect_list(F.struct(*right.drop(*join_keys).columns)).alias("nearby"))
    )
    matches_in_range = f"filter(nearby, other -> abs(datediff(other.{right_date_col}, {left_date_col})) <= {max_days})"
    joined = lookup(
        left.withColumn("_bucket", F.expr(_bucket(left_date_col))),
        buckets,
        [*join_keys, "_bucket"],
        "left",
    )
    return joined.withColumn(
        "nearby", F.expr(f"coalesce({matches_in_range}, array())")
    ).drop("_bucket")
