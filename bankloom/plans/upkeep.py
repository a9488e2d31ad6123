"""Maintenance plans that delete stored data and check key uniqueness and referential integrity."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.analytics import quality
from bankloom.analytics.quality import KeyUsage
from bankloom.jobs.fetched import load_fetched
from bankloom.jobs.retention import delete_imports, delete_reports, purge_unlinked
from bankloom.operators import normalize
from bankloom.plans.support import PlanOutput
from bankloom.schema import tables
from bankloom.schema.raw import RAW_TABLES
from bankloom.sources.raw_tables import read_raw


def cascade_delete_imports(
    spark: SparkSession,
    data_dir: str,
    *,
    month: date = date(2025, 5, 1),
    output: str | None = None,
) -> DataFrame:
    """Load all transaction fetches, delete one month's imports, and summarize the remaining rows per transaction."""
    warehouse = PlanOutput(spark, output).warehouse
    records = read_raw(spark, data_dir, "fetched_transactions")
    load_fetched(warehouse, "transactions", records)
    month_records = records.filter(
        f"trunc(to_date(fetched_at), 'month') = DATE '{month:%Y-%m}-01'"
    )
    delete_imports(warehouse, month_records.selectExpr("fetch_id AS import_id"))

    related_tables = (
        tables.TRANSACTIONS,
        tables.TRANSACTIONS_HISTORY,
        tables.COUNTERPARTIES,
        tables.COUNTERPARTIES_HISTORY,
    )
    remaining_dfs = (
        warehouse.read(table).selectExpr(
            "transaction_id", "file_import_id", f"'{table.name}' AS source"
        )
        for table in related_tables
    )
    return (
        reduce(DataFrame.unionByName, remaining_dfs)
        .groupBy("transaction_id")
        .agg(
            F.expr(
                "max(file_import_id) FILTER (WHERE source = 'transactions') AS current_import_id"
            ),
            F.expr("count_if(source = 'transactions_history') AS n_history"),
            F.expr("count_if(source = 'counterparties') AS n_counterparties"),
            F.expr(
                "count_if(source = 'counterparties_history') AS n_counterparty_history"
            ),
        )
    )


def cascade_delete_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    generated_before: date = date(2025, 3, 1),
    output: str | None = None,
) -> DataFrame:
    """Load all asset reports, delete those generated before a date, and count each remaining report's child rows."""
    warehouse = PlanOutput(spark, output).warehouse
    load_fetched(warehouse, "asset_report", read_raw(spark, data_dir, "asset_reports"))
    delete_reports(
        warehouse,
        warehouse.read(tables.ASSET_REPORT).filter(
            f"date_generated < DATE '{generated_before}'"
        ),
    )

    accounts = warehouse.read(tables.ASSET_ACCOUNT)
    balances = warehouse.read(tables.ASSET_HISTORICAL_BALANCE)
    return quality.with_row_counts(
        warehouse.read(tables.ASSET_REPORT).select("asset_report_id"),
        ["asset_report_id"],
        n_items=warehouse.read(tables.ASSET_ITEM),
        n_accounts=accounts,
        n_transactions=warehouse.read(tables.ASSET_TRANSACTION),
        n_balances=balances,
        n_orphan_balances=balances.join(accounts, "account_id", "left_anti"),
    )


def purge_unlinked_logins(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store the fetched tables, excluding rows from unlinked logins, and report what was removed."""
    table_names = (
        "fetched_transactions",
        "fetched_accounts",
        "fetched_credit",
        "fetched_series",
    )
    dfs_by_table = {
        tables.Table(name, RAW_TABLES[name]): read_raw(spark, data_dir, name)
        for name in table_names
    }
    return purge_unlinked(
        PlanOutput(spark, output).warehouse,
        dfs_by_table,
        read_raw(spark, data_dir, "bank_logins"),
    )


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling foreign key references in the raw tables."""
    key_usages_by_table = {
        "fetched_transactions": [
            KeyUsage("transaction", "transaction_id"),
            KeyUsage("account", "account_id", "transaction_account"),
            KeyUsage("category", "category_id", "transaction_category"),
            KeyUsage("login", "token_id", "transaction_login"),
        ],
        "fetched_accounts": [KeyUsage("account", "account_id")],
        "fetched_credit": [KeyUsage("account", "account_id", "credit_account")],
        "fetched_categories": [KeyUsage("category", "category_id")],
        "bank_logins": [
            KeyUsage("login", "token_id"),
            KeyUsage("institution", "bank_id", "login_institution"),
        ],
        "institutions": [KeyUsage("institution", "institution_id")],
    }
    members = normalize.explode_series_members(
        read_raw(spark, data_dir, "fetched_series")
    )
    return quality.find_dangling_references(
        [
            *(
                (read_raw(spark, data_dir, name), key_usages)
                for name, key_usages in key_usages_by_table.items()
            ),
            (members, [KeyUsage("transaction", "transaction_id", "series_member")]),
        ]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys within a single fetch or anywhere in the statement table."""
    key_exprs = {
        "fetched_transactions": "transaction_id",
        "fetched_accounts": "account_id",
        "fetched_credit": "account_id",
        "fetched_categories": "category_id",
        "fetched_series": "direction || ':' || stream_id",
    }
    # row_pos uniquely identifies a row within a fetch.
    keyed_dfs = {
        name: read_raw(spark, data_dir, name).selectExpr("fetch_id", key, "row_pos")
        for name, key in key_exprs.items()
    }
    statements = read_raw(spark, data_dir, "card_statements")
    keyed_dfs["card_statements"] = statements.selectExpr(
        "NULL", "transaction_id", "to_json(struct(*))"
    )
    return quality.find_duplicate_keys(keyed_dfs)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first few keys and the row count of each main table that the raw data would populate."""
    reports = read_raw(spark, data_dir, "asset_reports")
    series = read_raw(spark, data_dir, "fetched_series")
    return quality.preview_keys(
        {
            "transactions": (
                read_raw(spark, data_dir, "fetched_transactions").select(
                    "transaction_id"
                ),
                5,
            ),
            "asset_report": (reports.select("asset_report_id"), 1),
            "asset_account": (
                normalize.asset_accounts(reports).select("account_id"),
                2,
            ),
            "asset_transaction": (
                normalize.asset_transactions(reports).select("transaction_id"),
                3,
            ),
            "inflow_streams": (
                series.filter("direction = 'INFLOW'").select("stream_id"),
                3,
            ),
            "outflow_streams": (
                series.filter("direction = 'OUTFLOW'").select("stream_id"),
                3,
            ),
        }
    )
