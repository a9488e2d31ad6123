"""Plans that apply merge strategies to typed fetch data: upsert, upsert with history, and insert-only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.analytics.history import TRACKED_FIELDS, classify_merge_outcomes
from bankloom.jobs import fetched
from bankloom.operators import normalize
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.lookup import lookup
from bankloom.operators.merge import explode_children, tag_versions
from bankloom.operators.versions import first_per_key, latest
from bankloom.plans.support import PlanOutput, read_current_transactions
from bankloom.schema import documents, tables
from bankloom.sources.raw_tables import read_raw

_REPORT_ORDER = ("fetched_at", "fetch_id")
_SOURCE_COLUMNS = ("source_fetch_id", "row_pos")


def _read_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "fetched_credit").filter("account_id IS NOT NULL")


def sync_accounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the fetched accounts of linked logins and return the stored accounts."""
    target = PlanOutput(spark, output)
    accounts = read_raw(spark, data_dir, "fetched_accounts")
    logins = read_raw(spark, data_dir, "bank_logins")
    fetched.sync_accounts(target.warehouse, accounts, logins, target.landing)
    return target.warehouse.read(tables.ACCOUNTS).drop("fetch_id", "row_pos")


def sync_categories(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the provider's category lists and return the stored categories with their three hierarchy levels."""
    target = PlanOutput(spark, output)
    fetched.sync_categories(
        target.warehouse,
        read_raw(spark, data_dir, "fetched_categories"),
        target.landing,
    )
    return target.warehouse.read(tables.CATEGORIES).drop(
        "created_at", "updated_at", "fetch_id", "row_pos"
    )


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_from: date = date(2025, 5, 1),
    output: str | None = None,
) -> DataFrame:
    """Load transactions received before ``batch_from``, merge in the rest, and return the merge outcome per ID."""
    warehouse = PlanOutput(spark, output).warehouse
    records = read_raw(spark, data_dir, "fetched_transactions")
    fetched.load_fetched(
        warehouse, "transactions", records.filter(f"received_at < DATE '{batch_from}'")
    )
    before_merge = warehouse.read(tables.TRANSACTIONS)
    fetched.load_fetched(
        warehouse, "transactions", records.filter(f"received_at >= DATE '{batch_from}'")
    )
    return classify_merge_outcomes(
        before_merge, warehouse.read(tables.TRANSACTIONS)
    ).selectExpr(
        "transaction_id",
        "source_fetch_id AS fetch_id",
        "account_id",
        "amount",
        "date",
        "name",
        "pending",
        "category",
        "action",
        "is_stale",
    )


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each fetched transaction, flattened to all 43 fields."""
    return read_current_transactions(spark, data_dir).selectExpr(
        *tables.TRANSACTION_FIELDS, "fetch_id AS file_import_id"
    )


def transaction_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten and archive each historical transaction version, tagged with the fetch that superseded it."""
    versions = normalize.flatten_transactions(
        read_raw(spark, data_dir, "fetched_transactions")
    )
    history = tag_versions(versions.drop("counterparties"), ["transaction_id"]).filter(
        "NOT is_current"
    )
    stored_history = PlanOutput(spark, output).publish(
        "transaction_history",
        history.selectExpr(
            *_SOURCE_COLUMNS, *tables.TRANSACTION_FIELDS, "file_import_id"
        ),
    )
    return stored_history.select(
        *_SOURCE_COLUMNS,
        "transaction_id",
        *TRACKED_FIELDS,
        "location_city",
        "file_import_id",
    )


def current_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparties of each transaction's latest version."""
    latest_versions = latest(
        read_raw(spark, data_dir, "fetched_transactions"), ["transaction_id"]
    )
    return normalize.unnest(
        latest_versions, "counterparties", "child_pos", "transaction_id", "fetch_id"
    ).selectExpr("* EXCEPT (fetch_id)", "fetch_id AS file_import_id")


def counterparty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counterparties of each historical transaction version, tagged with the fetch that superseded it."""
    versions = tag_versions(
        read_raw(spark, data_dir, "fetched_transactions"), ["transaction_id"]
    )
    return explode_children(
        versions.filter("NOT is_current"), ["transaction_id"], "counterparties"
    ).select(
        *_SOURCE_COLUMNS,
        "child_pos",
        "transaction_id",
        *documents.COUNTERPARTY.fields,
        "file_import_id",
    )


def merge_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched record for each credit card."""
    cards = latest(_read_credit(spark, data_dir), ["account_id"])
    return cards.selectExpr(*tables.CREDIT_FIELDS, "fetch_id AS file_import_id")


def credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each historical credit card record, tagged with the fetch that superseded it."""
    history = tag_versions(_read_credit(spark, data_dir), ["account_id"]).filter(
        "NOT is_current"
    )
    return history.selectExpr(*_SOURCE_COLUMNS, *tables.CREDIT_FIELDS, "file_import_id")


def apr_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched APR, flagged as current or superseded by a later fetch."""
    versions = tag_versions(_read_credit(spark, data_dir), ["account_id"])
    return explode_children(versions, ["account_id"], "aprs", "is_current").select(
        *_SOURCE_COLUMNS,
        "child_pos",
        "account_id",
        *documents.APR.fields,
        "is_current",
        "file_import_id",
    )


def insert_new_streams(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Insert the first version of each new recurring series and return all stored series."""
    warehouse = PlanOutput(spark, output).warehouse
    fetched.load_fetched(
        warehouse, "recurring_transactions", read_raw(spark, data_dir, "fetched_series")
    )
    return warehouse.read(tables.RECURRING_STREAMS)


def series_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link transactions to series as the loader does: use each series' first version, keep the first link per key."""
    first_versions = first_per_key(
        read_raw(spark, data_dir, "fetched_series"), tables.RECURRING_STREAMS.key
    )
    links = first_per_key(
        normalize.explode_series_members(first_versions), tables.STREAM_MEMBERS.key
    )
    return links.selectExpr(
        "direction", "transaction_id", "stream_id", "fetch_id AS file_import_id"
    )


def asset_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset report item (login) with the header of the first report that contains it."""
    reports = read_raw(spark, data_dir, "asset_reports")
    headers = first_per_key(reports, ["asset_report_id"], _REPORT_ORDER)
    items = normalize.explode_asset_items(reports).filter("item_id IS NOT NULL")
    report_counts = items.groupBy("item_id").agg(
        F.expr("count(DISTINCT asset_report_id) AS n_reports")
    )
    return (
        first_per_key(items, ["item_id"], [*_REPORT_ORDER, *normalize.ITEM_POSITION])
        .join(report_counts, "item_id")
        .join(headers, "asset_report_id")
        .select(
            *documents.ASSET_ITEM.scalar_types(),
            *documents.ASSET_REPORT.scalar_types(),
            "n_reports",
        )
    )


def asset_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset report account with the balances from the first report that contains it."""
    accounts = normalize.asset_accounts(read_raw(spark, data_dir, "asset_reports"))
    order_cols = [*_REPORT_ORDER, *normalize.ACCOUNT_POSITION]
    first_versions = first_per_key(
        accounts.filter("account_id IS NOT NULL"), ["account_id"], order_cols
    )
    return first_versions.withColumnRenamed("fetch_id", "file_import_id").select(
        *tables.ASSET_ACCOUNT.columns
    )


def asset_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions across overlapping asset reports, keeping the first version of each."""
    transactions = normalize.asset_transactions(
        read_raw(spark, data_dir, "asset_reports")
    )
    order_cols = [*_REPORT_ORDER, *normalize.ENTRY_POSITION]
    first_versions = first_per_key(
        transactions.filter("transaction_id IS NOT NULL"),
        ["transaction_id"],
        order_cols,
    )
    return first_versions.select(*documents.ASSET_TRANSACTION.fields, "asset_report_id")


def asset_balances(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append daily balances from asset reports not yet loaded, including overlaps, and return the full table."""
    warehouse = PlanOutput(spark, output).warehouse
    reports = repartition_if_needed(read_raw(spark, data_dir, "asset_reports"))
    balances = normalize.explode_asset_balances(reports).drop(
        "fetched_at", *normalize.ENTRY_POSITION
    )
    table = tables.Table("reported_balances", dict(balances.dtypes))
    with warehouse.run() as run:
        run.append(
            table,
            lookup(
                balances,
                run.read(table).select("fetch_id").distinct(),
                ["fetch_id"],
                "left_anti",
            ),
        )
    return warehouse.read(table)
