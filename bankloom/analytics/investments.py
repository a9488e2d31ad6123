"""Query investment documents. They have no fixed schema, so values of the wrong type are read as null."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.json_values import json_number, json_text
from bankloom.functions.money import total
from bankloom.operators.documents import explode_json_arrays, parse_documents_or_fail
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.lookup import lookup
from bankloom.operators.versions import first_per_key, latest
from bankloom.schema.documents import MONEY_TYPE
from bankloom.scratch import materialize
from bankloom.sources.landing import FILE_ORDER, filter_files_by_kind

HOLDINGS = "investments_holdings"
TRADES = "investments_transactions"


class Documents(NamedTuple):
    """Landed or fetched documents of one ``kind``, with their sort columns in ``order``.

    A document consists of all ``pages`` with the same ``file_path``. Each page has a ``body`` and
    ``first_pos``, the offset of its first record.
    """

    pages: DataFrame
    order: tuple[str, ...]

    @classmethod
    def of_files(cls, files: DataFrame, kind: str) -> Documents:
        return cls(
            repartition_if_needed(filter_files_by_kind(files, kind)).withColumn(
                "first_pos", F.lit(0)
            ),
            FILE_ORDER,
        )

    def elements(self, kind: str, *paths: str) -> DataFrame:
        """Explode the arrays at ``paths`` into one row per ``element``, with its ``pos`` in the whole document."""
        exploded = explode_json_arrays(
            parse_documents_or_fail(self.pages, kind), *paths
        )
        return exploded.withColumn("pos", F.expr("bigint(first_pos) + pos"))


def _extract_text_fields(*keys: str) -> list[Column]:
    return [json_text("element", f"$.{key}").alias(key) for key in keys]


def _extract_numeric_fields(sql_type: str, *keys: str) -> list[Column]:
    return [json_number("element", f"$.{key}", sql_type).alias(key) for key in keys]


def get_latest_positions(documents: Documents) -> DataFrame:
    """Return each account's positions from the latest document that lists any, so sold positions are excluded."""
    entries = materialize(
        documents.elements(HOLDINGS, "$.holdings", "$.securities").select(
            *documents.order,
            "path",
            "pos",
            *_extract_text_fields(
                "account_id", "security_id", "name", "ticker_symbol", "type"
            ),
            *_extract_numeric_fields(
                "DOUBLE", "quantity", "institution_value", "cost_basis"
            ),
        )
    )
    holdings = entries.filter("path = '$.holdings'").dropna(
        subset=["account_id", "security_id"]
    )
    latest_files = latest(holdings, ["account_id"], documents.order).select(
        "account_id", "file_path"
    )
    positions = (
        lookup(holdings, latest_files, ["account_id", "file_path"])
        .groupBy("account_id", "security_id", "file_path")
        .agg(
            F.expr("sum(quantity) AS quantity"),
            F.expr("sum(institution_value) AS market_value"),
            F.expr("sum(cost_basis) AS cost_basis"),
        )
    )
    join_keys = ["file_path", "security_id"]
    securities = entries.filter("path = '$.securities'").select(
        *join_keys, "pos", "name", "ticker_symbol", "type"
    )
    return positions.join(
        first_per_key(securities, join_keys, ["pos"]), join_keys, "left"
    ).selectExpr(
        "account_id",
        "security_id",
        "quantity",
        "market_value",
        "cost_basis",
        "name AS security_name",
        "ticker_symbol",
        "type AS security_type",
        "file_path",
    )


def aggregate_trades(documents: Documents, *group_cols: str) -> DataFrame:
    """Deduplicate trades to their latest version, then sum amounts and fees by the text fields in ``group_cols``."""
    trades = documents.elements(TRADES, "$.investment_transactions").select(
        *documents.order,
        "pos",
        *_extract_text_fields("investment_transaction_id", *group_cols),
        *_extract_numeric_fields(MONEY_TYPE.sql, "amount", "fees"),
    )
    trades_with_id = trades.filter("investment_transaction_id IS NOT NULL")
    return (
        latest(trades_with_id, ["investment_transaction_id"], [*documents.order, "pos"])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_transactions"),
            total("amount").alias("total_amount"),
            total("fees").alias("total_fees"),
        )
    )


def join_positions_and_trades(holdings: Documents, trades: Documents) -> DataFrame:
    """Full outer join positions and trade totals on account and security. Null ids form their own groups."""
    join_keys = ("account_id", "security_id")
    positions = get_latest_positions(holdings).withColumn("key", F.struct(*join_keys))
    trade_totals = aggregate_trades(trades, *join_keys).withColumn(
        "key", F.struct(*join_keys)
    )
    return positions.join(trade_totals, "key", "full").selectExpr(
        *("key.*", "security_name", "quantity", "market_value"),
        "coalesce(n_transactions, 0) AS n_trades",
        *("total_amount", "total_fees"),
    )
