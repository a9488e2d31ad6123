"""Keep each account's latest balance up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.schema.raw import FETCH_ORDER
from bankloom.schema.tables import BALANCE, BY_ACCOUNT, TIMESTAMP_TYPE, Table
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming.runner import start_stream

ACCOUNT_BALANCES = Table(
    "account_balances",
    {
        "account_id": "STRING",
        "token_id": "BIGINT",
        "current_balance": BALANCE,
        "available_balance": BALANCE,
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
        "lowest_balance": BALANCE,
        "highest_balance": BALANCE,
    },
    key=("account_id",),
    clustering=BY_ACCOUNT,
)


def start_account_balances(
    accounts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate balances with one state row per account, and upsert only the accounts in each micro-batch.

    Every aggregate is a min or a max, so duplicate and late-arriving fetches are safe.
    """
    balance_struct = "struct(token_id, balances.current AS current_balance, balances.available AS available_balance)"
    balances_df = (
        accounts.groupBy("account_id")
        .agg(
            F.expr(
                f"max_by({balance_struct}, struct({', '.join(FETCH_ORDER)})) AS latest"
            ),
            F.expr("min(fetched_at) AS created_at"),
            F.expr("max(fetched_at) AS updated_at"),
            F.expr("min(balances.current) AS lowest_balance"),
            F.expr("max(balances.current) AS highest_balance"),
        )
        .selectExpr("* EXCEPT (latest)", "latest.*")
    )
    return start_stream(
        balances_df,
        warehouse,
        ACCOUNT_BALANCES.name,
        lambda run, batch: run.upsert(ACCOUNT_BALANCES, batch),
        interval,
    )
