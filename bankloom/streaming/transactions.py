"""Streaming jobs over fetched transactions: daily spend totals and settlements of pending transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.functions.money import TOTAL_TYPE
from bankloom.operators.merge import filter_new_keys
from bankloom.operators.versions import latest
from bankloom.schema.raw import FETCH_ORDER
from bankloom.schema.shapes import to_struct_type
from bankloom.schema.tables import BY_ACCOUNT, MONEY, TIMESTAMP_TYPE, Table
from bankloom.scratch import materialize
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse
from bankloom.streaming.runner import start_stream

_SPEND_GROUP_COLUMNS = {
    "date": "DATE",
    "iso_currency_code": "STRING",
    "primary_category": "STRING",
}

DAILY_SPEND = Table(
    "daily_spend",
    {**_SPEND_GROUP_COLUMNS, "n_transactions": "BIGINT", "spend": TOTAL_TYPE},
    key=tuple(_SPEND_GROUP_COLUMNS),
)
# The latest version of each transaction and its contribution to the totals (null if none).
SPEND_CONTRIBUTIONS = Table(
    "spend_contributions",
    {
        "transaction_id": "STRING",
        "account_id": "STRING",
        "version": to_struct_type(
            {"fetched_at": TIMESTAMP_TYPE, "fetch_id": "BIGINT", "row_pos": "INT"}
        ),
        "contribution": to_struct_type({**_SPEND_GROUP_COLUMNS, "amount": MONEY}),
    },
    key=("transaction_id",),
    clustering=BY_ACCOUNT,
)

_PENDING_KEY_COLUMNS = {"account_id": "STRING", "pending_id": "STRING"}
_SETTLEMENT_COLUMNS = {**_PENDING_KEY_COLUMNS, "posted_id": "STRING"}
SETTLEMENTS = Table("settlements", _SETTLEMENT_COLUMNS, key=tuple(_SETTLEMENT_COLUMNS))


def start_daily_spend(
    fetched: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_spend``. A newer version of a transaction retracts the previous version's contribution."""
    contribution_struct = "struct(date, iso_currency_code, personal_finance_category.primary AS primary_category, amount)"
    versions_df = fetched.selectExpr(
        "transaction_id",
        "account_id",
        f"struct({', '.join(FETCH_ORDER)}) AS version",
        f"IF(NOT pending AND date IS NOT NULL AND amount > 0, {contribution_struct}, NULL) AS contribution",
    )
    return start_stream(
        versions_df, warehouse, DAILY_SPEND.name, _update_spend, interval
    )


def _update_spend(run: WarehouseTransaction, batch: DataFrame) -> None:
    """Upsert the batch's contributions and apply the deltas to the daily totals.

    Only contribution files containing a transaction from the batch are fully read and rewritten.
    """
    key_cols = ["transaction_id"]
    changes_df = materialize(latest(batch, key_cols, ["version"]))
    existing_df = run.take(SPEND_CONTRIBUTIONS, changes_df.select(*key_cols))
    if existing_df is None:
        changes_df = changes_df.selectExpr(
            "*", "IF(false, contribution, NULL) AS withdrawn"
        )
    else:
        previous_df = existing_df.selectExpr(
            *key_cols, "version AS old_version", "contribution AS withdrawn"
        )
        changes_df = changes_df.join(previous_df, key_cols, "left").filter(
            "old_version IS NULL OR version > old_version"
        )
        run.append(
            SPEND_CONTRIBUTIONS,
            existing_df.join(changes_df, key_cols, "left_anti"),
            are_clustered=True,
        )

    def build_deltas(column: str, sign: int) -> DataFrame:
        contributions_df = changes_df.filter(f"{column} IS NOT NULL").select(
            f"{column}.*"
        )
        return contributions_df.selectExpr(
            *_SPEND_GROUP_COLUMNS,
            f"{sign} AS n_transactions",
            f"{sign} * amount AS spend",
        )

    totals_df = (
        run.read(DAILY_SPEND)
        .unionByName(build_deltas("contribution", 1))
        .unionByName(build_deltas("withdrawn", -1))
        .groupBy(*_SPEND_GROUP_COLUMNS)
        .agg(
            F.expr("sum(n_transactions) AS n_transactions"),
            F.expr("sum(spend) AS spend"),
        )
    )
    run.append(SPEND_CONTRIBUTIONS, changes_df)
    run.overwrite(DAILY_SPEND, totals_df.filter("n_transactions > 0"))


def start_settlements(
    fetched: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each pending/posted transaction pair to ``settlements`` once, however far apart they arrive.

    Spark's state store keeps each pending transaction with the ids of its posted transactions. Using an
    aggregation means that duplicates from re-fetching are combined before the shuffle.
    """
    candidates_df = fetched.filter(
        "pending OR NOT pending AND pending_transaction_id IS NOT NULL"
    ).selectExpr(
        "account_id",
        "IF(pending, transaction_id, pending_transaction_id) AS pending_id",
        "IF(pending, NULL, transaction_id) AS posted_id",
        "pending",
    )
    pending_df = candidates_df.groupBy(*_PENDING_KEY_COLUMNS).agg(
        F.expr("any(pending) AS has_arrived"),
        F.collect_set("posted_id").alias("posted"),
    )
    settlements_df = pending_df.filter("has_arrived").selectExpr(
        *_PENDING_KEY_COLUMNS, "explode(posted) AS posted_id"
    )
    return start_stream(
        settlements_df, warehouse, SETTLEMENTS.name, _append_new_settlements, interval
    )


def _append_new_settlements(run: WarehouseTransaction, batch: DataFrame) -> None:
    """Append only new pairs, since a batch re-emits all pairs for each pending transaction it updates."""
    if run.has_data(SETTLEMENTS):
        batch = filter_new_keys(
            materialize(batch), run.read(SETTLEMENTS), SETTLEMENTS.key
        )
    run.append(SETTLEMENTS, batch)
