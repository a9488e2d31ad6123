"""Select record versions per key: first, latest, as of a date, or changes only."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.operators.sequences import SkewAwareWindow
from bankloom.schema.raw import FETCH_ORDER


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a one-based row number in ``rank_col``.

    Spark applies this limit to each input partition before the shuffle, so a hot key contributes at
    most ``n`` rows per partition. Unlike ``max_by`` over a struct, this allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str] = FETCH_ORDER
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, key, order, 1, "_rank").drop("_rank")


def latest(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Return the latest row for each key. Nulls are not filled from earlier versions."""
    return first_per_key(df, key, [F.desc(column) for column in order])


def latest_as_of(
    df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    known_at_col: str,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return each key's latest known values as of each date in ``as_of_dates`` (column ``as_of``).

    A single aggregation covers all dates, which avoids duplicating or shuffling the versions per date.
    """
    version_struct = f"struct({', '.join([*FETCH_ORDER, *value_cols])})"
    snapshots_sql = ", ".join(
        f"named_struct('as_of', DATE '{as_of}', 'version', "
        f"max({version_struct}) FILTER (WHERE to_date({known_at_col}) <= DATE '{as_of}'))"
        for as_of in as_of_dates
    )
    return (
        df.groupBy(*key)
        .agg(F.expr(f"array({snapshots_sql}) AS per_day"))
        .selectExpr(*key, "inline(filter(per_day, day -> day.version IS NOT NULL))")
        .select("as_of", *key, *(f"version.{column}" for column in value_cols))
    )


def collapse_unchanged_versions(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Collapse consecutive versions with identical ``value_cols`` into one row per validity period (SCD Type 2).

    Returns the key, a one-based ``period_no``, the value columns, ``valid_from``, ``last_seen_at``,
    ``valid_to`` (the start of the next period), ``n_rows`` and any additional aggregate ``measures``.
    """
    state = F.struct(*value_cols)
    windowed = (
        SkewAwareWindow.of(df, key, FETCH_ORDER, drop_copies=True)
        .with_previous("_before", state)
        .with_next("_next_at", F.col("fetched_at"))
        .with_running_count("period_no", ~state.eqNullSafe(F.col("_before")))
    )
    return windowed.rows.groupBy(*key, "period_no", *value_cols).agg(
        F.expr("min(fetched_at) AS valid_from"),
        F.expr("max(fetched_at) AS last_seen_at"),
        F.expr("IF(every(_next_at IS NOT NULL), max(_next_at), NULL) AS valid_to"),
        F.expr("count(*) AS n_rows"),
        *measures,
    )
