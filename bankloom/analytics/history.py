"""Track changes to transactions across fetches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.money import total
from bankloom.operators.sequences import SkewAwareWindow
from bankloom.operators.versions import latest_as_of, collapse_unchanged_versions
from bankloom.schema.raw import FETCH_ORDER
from bankloom.scratch import materialize

# Change detection compares only these fields; differences in the others are cosmetic.
TRACKED_FIELDS = ("account_id", "amount", "date", "name", "pending", "category_id")


def build_change_history(fetched_transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a transaction, with its validity period."""
    versions = fetched_transactions.select(
        "transaction_id", *FETCH_ORDER, *TRACKED_FIELDS
    )
    return collapse_unchanged_versions(
        versions, ["transaction_id"], TRACKED_FIELDS
    ).selectExpr(
        "transaction_id",
        "period_no AS version_no",
        *TRACKED_FIELDS,
        "valid_from",
        "valid_to",
        "n_rows",
    )


def count_changes_between_fetches(fetched_transactions: DataFrame) -> DataFrame:
    """Count added, dropped, changed and unchanged transactions per fetch, relative to the login's previous fetch.

    Each record is emitted for both its own fetch and the next, so one aggregation can compare old and new.
    """
    snapshot_keys = ["token_id", "fetch_id", "fetched_at"]
    adjacent_fetches = materialize(
        SkewAwareWindow.of(
            fetched_transactions.select(*snapshot_keys).distinct(),
            ["token_id"],
            ["fetched_at", "fetch_id"],
        )
        .with_previous("previous_fetch_id", F.col("fetch_id"))
        .with_next("next", F.struct("fetch_id", "fetched_at"))
        .rows
    )
    fan_out_sql = """inline(array(
        struct(fetch_id, fetched_at, previous_fetch_id, true AS is_new),
        struct(next.fetch_id, next.fetched_at, fetch_id AS previous_fetch_id, false AS is_new)
    ))"""
    state_pairs = (
        fetched_transactions.join(adjacent_fetches, snapshot_keys)
        .selectExpr(
            "token_id",
            "transaction_id",
            "row_pos",
            f"struct({', '.join(TRACKED_FIELDS)}) AS state",
            fan_out_sql,
        )
        .filter("fetch_id IS NOT NULL")
        .groupBy(*snapshot_keys, "previous_fetch_id", "transaction_id")
        .agg(
            F.expr("max_by(state, row_pos) FILTER (WHERE is_new) AS new"),
            F.expr("max_by(state, row_pos) FILTER (WHERE NOT is_new) AS old"),
        )
    )
    return state_pairs.groupBy(*snapshot_keys, "previous_fetch_id").agg(
        F.expr("count_if(old IS NULL) AS n_added"),
        F.expr("count_if(new IS NULL) AS n_dropped"),
        F.expr("count_if(old != new) AS n_changed"),
        F.expr("count_if(old = new) AS n_unchanged"),
    )


def compute_point_in_time_totals(
    fetched_transactions: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute account totals for each ``as_of`` date, using only the rows received by that date."""
    value_cols = ["account_id", "amount", "date", "pending"]
    return (
        latest_as_of(
            fetched_transactions,
            ["transaction_id"],
            value_cols,
            "received_at",
            as_of_dates,
        )
        .groupBy("as_of", "account_id")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("count_if(pending) AS n_pending"),
            total("amount").alias("total_amount"),
            F.expr("max(date) AS latest_date"),
        )
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the ``transactions`` table before and after a merge.

    Returns ``after`` with ``action`` (kept, inserted or replaced) and ``is_stale``, which is true
    when the new version was fetched earlier than the one it replaced.
    """
    previous = before.selectExpr(
        "transaction_id", "struct(source_fetch_id, row_pos, fetched_at) AS previous"
    )
    return after.join(previous, "transaction_id", "left").selectExpr(
        "* EXCEPT (previous)",
        """CASE WHEN previous IS NULL THEN 'inserted'
                WHEN previous = struct(source_fetch_id, row_pos, fetched_at) THEN 'kept'
                ELSE 'replaced' END AS action""",
        "coalesce(fetched_at < previous.fetched_at, false) AS is_stale",
    )
