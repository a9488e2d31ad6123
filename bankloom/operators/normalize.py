"""Flatten the provider's nested records into table rows.

Every function passes through extra columns, such as lineage and ordering columns, and none
of them triggers a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.text import format_category_path
from bankloom.operators.nested_documents import ROOT, NestedDocuments
from bankloom.schema.documents import TRANSACTION
from bankloom.schema.shapes import Record

CATEGORY_LEVELS = 3

_REPORT_COLUMNS = ("fetch_id", "fetched_at", "asset_report_id")
ITEM_POSITION = ("item_pos",)
ACCOUNT_POSITION = (*ITEM_POSITION, "account_pos")
ENTRY_POSITION = (*ACCOUNT_POSITION, "entry_pos")
# The id that each level propagates to its descendants when a report is read element by element.
REPORT_IDS = {
    ROOT: "report.asset_report_id",
    "items": "item_id",
    "accounts": "account_id",
}

_BALANCE_EXPRS = (
    "balances.available AS available_balance",
    "balances.current AS current_balance",
    "balances.`limit` AS balance_limit",
    "balances.iso_currency_code",
    "balances.unofficial_currency_code",
)


def unnest(
    df: DataFrame, array_col: str, position_col: str, *keep_cols: str
) -> DataFrame:
    """Explode an array of structs into one row per non-null element, with ``keep_cols``, its position and its fields."""
    return (
        df.selectExpr(
            *keep_cols, f"posexplode({array_col}) AS ({position_col}, _element)"
        )
        .filter("_element IS NOT NULL")
        .selectExpr(*keep_cols, position_col, "_element.*")
    )


def flatten_transactions(records: DataFrame) -> DataFrame:
    """Flatten struct fields into columns prefixed with the parent's name, and format the category path as a string."""
    nested = {
        name: field.shape
        for name, field in TRANSACTION.fields.items()
        if isinstance(field.shape, Record)
    }
    flat_exprs = [
        f"{parent}.`{name}` AS {parent}_{name}"
        for parent, schema in nested.items()
        for name in schema.fields
    ]
    return (
        records.selectExpr("*", *flat_exprs)
        .drop(*nested)
        .withColumn("category", format_category_path("category"))
    )


def flatten_accounts(records: DataFrame) -> DataFrame:
    """Flatten the balances struct. Null names and types become empty strings; a null mask stays null."""
    defaults = {
        name: F.expr(f"coalesce({name}, '')")
        for name in ("name", "official_name", "type", "subtype")
    }
    return (
        records.selectExpr("*", *_BALANCE_EXPRS).drop("balances").withColumns(defaults)
    )


def flatten_categories(records: DataFrame) -> DataFrame:
    """Split the hierarchy into three level columns, padding with nulls and dropping deeper levels."""
    levels = [
        f"get(hierarchy, {level}) AS hierarchy_level{level + 1}"
        for level in range(CATEGORY_LEVELS)
    ]
    return records.selectExpr("*", *levels).drop("hierarchy")


def flatten_series(records: DataFrame) -> DataFrame:
    """Flatten the amount and category structs of recurring series."""
    field_paths = {
        "average_amount": "average_amount.amount",
        "last_amount": "last_amount.amount",
        "pers_fin_primary_category": "personal_finance_category.primary",
        "pers_fin_detailed_category": "personal_finance_category.detailed",
        "pers_fin_confidence_level": "personal_finance_category.confidence_level",
    }
    columns = {name: F.expr(path) for name, path in field_paths.items()}
    return records.withColumns(columns).drop("personal_finance_category")


def explode_series_members(series: DataFrame) -> DataFrame:
    """Return one row per non-null transaction id in each series, keeping the series columns."""
    members = series.selectExpr(
        "*", "explode(array_compact(transaction_ids)) AS transaction_id"
    )
    return members.drop("transaction_ids")


def explode_asset_items(reports: DataFrame) -> DataFrame:
    """Return one row per item (bank login) in each asset report."""
    return unnest(reports, "report_items", "item_pos", *_REPORT_COLUMNS)


def _explode_asset_accounts(reports: DataFrame) -> DataFrame:
    return unnest(
        explode_asset_items(reports),
        "accounts",
        "account_pos",
        *_REPORT_COLUMNS,
        *ITEM_POSITION,
        "item_id",
    )


def asset_accounts(reports: DataFrame) -> DataFrame:
    """Return one row per account in each asset report, with its balances flattened."""
    return _flatten_balances(_explode_asset_accounts(reports))


def _flatten_balances(accounts: DataFrame) -> DataFrame:
    flattened = accounts.selectExpr("*", *_BALANCE_EXPRS, "balances.margin_loan_amount")
    return flattened.drop("balances", "transactions", "historical_balances")


def asset_transactions(reports: DataFrame) -> DataFrame:
    """Return one row per nested transaction. ``account_id`` comes from the transaction, not the parent account."""
    return unnest(
        _explode_asset_accounts(reports),
        "transactions",
        "entry_pos",
        *_REPORT_COLUMNS,
        *ACCOUNT_POSITION,
    )


def explode_asset_balances(reports: DataFrame) -> DataFrame:
    """Return one row per nested daily balance. ``account_id`` comes from the parent account."""
    keep_cols = (*_REPORT_COLUMNS, *ACCOUNT_POSITION, "account_id")
    balances = unnest(
        _explode_asset_accounts(reports), "historical_balances", "entry_pos", *keep_cols
    )
    return balances.withColumnRenamed("current", "balance")


class ReportParts(NamedTuple):
    """Flattened asset report tables. Within a report, ``position`` increases in document order."""

    reports: DataFrame
    items: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    balances: DataFrame

    @classmethod
    def of_rows(cls, reports: DataFrame) -> ReportParts:
        """Build from a DataFrame with one typed, nested row per report."""
        return cls(
            reports.withColumn("position", F.col("fetch_id")),
            explode_asset_items(reports).withColumn(
                "position", F.struct(*ITEM_POSITION)
            ),
            asset_accounts(reports).withColumn("position", F.struct(*ACCOUNT_POSITION)),
            asset_transactions(reports).withColumn(
                "position", F.struct(*ENTRY_POSITION)
            ),
            explode_asset_balances(reports),
        )

    @classmethod
    def of_documents(cls, documents: NestedDocuments) -> ReportParts:
        """Build from reports that were read element by element with ``REPORT_IDS``."""

        def select_fields(name: str, *inherited_cols: str) -> DataFrame:
            return documents.records(name).select(
                "file_path", "position", "asset_report_id", *inherited_cols, f"{name}.*"
            )

        return cls(
            documents.records(ROOT).select("file_path", "position", f"{ROOT}.report.*"),
            select_fields("items"),
            _flatten_balances(select_fields("accounts", "item_id")),
            select_fields("transactions"),
            select_fields("historical_balances", "account_id").withColumnRenamed(
                "current", "balance"
            ),
        )
