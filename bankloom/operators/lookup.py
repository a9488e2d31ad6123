"""Join rows to a per-key summary without concentrating a skewed key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that was just aggregated or ranked by the join key.

    Adaptive query execution splits a skewed partition only when both sides of the join read directly from
    a shuffle. The summary would otherwise reuse its existing partitioning, so a rebalance hint forces a
    new shuffle. Spark still broadcasts the summary if its runtime size is small enough.
    """
    return rows.join(summary.hint("rebalance"), list(key), how)
