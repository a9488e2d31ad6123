"""Monitor the provider's replies for rate limiting and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.schema.tables import TIMESTAMP_TYPE, Table
from bankloom.sources.provider import FETCH_KEY, NOT_READY, RATE_LIMITED
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse
from bankloom.streaming.runner import deduplicate_stream, start_stream

_COUNT_CONDITIONS = {
    "n_replies": "true",
    "n_rate_limited": f"error_code = '{RATE_LIMITED}'",
    "n_not_ready": f"error_code = '{NOT_READY}'",
    "n_failed": f"error_code NOT IN ('{RATE_LIMITED}', '{NOT_READY}')",
}

HOURLY_REPLIES = Table(
    "hourly_replies",
    {
        "window_start": TIMESTAMP_TYPE,
        "kind": "STRING",
        **dict.fromkeys(_COUNT_CONDITIONS, "BIGINT"),
        "max_attempt": "INT",
    },
    key=("window_start", "kind"),
)


def start_reply_monitor(
    replies: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_replies``. Duplicates count once, and late replies count toward their event-time window."""
    deduplicated_df = deduplicate_stream(
        replies.select(*FETCH_KEY, "page_offset", "attempt", "replied_at", "error_code")
    )
    return start_stream(
        deduplicated_df,
        warehouse,
        HOURLY_REPLIES.name,
        _update_hourly_replies,
        interval,
    )


def _update_hourly_replies(run: WarehouseTransaction, batch: DataFrame) -> None:
    hour_expr = "timestampadd(HOUR, hour(replied_at), CAST(to_date(replied_at) AS TIMESTAMP_NTZ))"
    increments_df = batch.selectExpr(
        f"{hour_expr} AS window_start",
        "kind",
        *(
            f"IF({condition}, 1, 0) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        ),
        "attempt AS max_attempt",
    )
    hourly_df = (
        run.read(HOURLY_REPLIES)
        .unionByName(increments_df)
        .groupBy(*HOURLY_REPLIES.key)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS),
            F.expr("max(max_attempt) AS max_attempt"),
        )
    )
    run.overwrite(HOURLY_REPLIES, hourly_df)
