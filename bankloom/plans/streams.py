"""Plans that backfill a streaming job from a raw table, restarting it between input batches (``deliveries``)."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bankloom.analytics.quality import with_row_counts
from bankloom.functions.file_names import is_of_kind
from bankloom.jobs.ledger import read_ledger
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.labelling import BatchLabeller, build_rule_enricher
from bankloom.plans.importing import stored_transactions
from bankloom.plans.support import PlanOutput
from bankloom.schema import tables
from bankloom.schema.raw import FETCH_ORDER
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.warehouse import Warehouse
from bankloom.streaming import balances, replies, statements, transactions
from bankloom.streaming.backfill import backfill
from bankloom.streaming.files import start_file_import


def _backfill(
    target: PlanOutput,
    name: str,
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[..., StreamingQuery],
    deliveries: int,
) -> None:
    backfill(
        df,
        arrival_col,
        partial(start_query, warehouse=target.warehouse),
        deliveries,
        f"{target.inbox}/{name}",
    )


def _stream_files(
    spark: SparkSession,
    data_dir: str,
    kinds: list[str],
    deliveries: int,
    target: PlanOutput,
) -> Warehouse:
    files = read_raw(spark, data_dir, "landed_files").filter(
        is_of_kind("file_name", kinds)
    )
    _backfill(
        target,
        "-".join(kinds),
        repartition_if_needed(files),
        "landed_at",
        partial(start_file_import, kinds=kinds),
        deliveries,
    )
    return target.warehouse


def stream_import_files(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Load transaction files in arrival order and return each current transaction with its source file."""
    warehouse = _stream_files(
        spark, data_dir, ["transactions"], deliveries, PlanOutput(spark, output)
    )
    return stored_transactions(warehouse).select(
        "transaction_id",
        "account_id",
        "amount",
        "date",
        "pending",
        "file_path",
        "n_counterparties",
        "n_history",
    )


def stream_import_other_kinds(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Load liability, recurring and asset files in arrival order and return the retained row counts per file."""
    kinds = ["liabilities", "recurring_transactions", "asset_report"]
    warehouse = _stream_files(
        spark, data_dir, kinds, deliveries, PlanOutput(spark, output)
    )

    def read_import_ids(table: tables.Table) -> DataFrame:
        return warehouse.read(table).selectExpr("file_import_id AS import_id")

    return with_row_counts(
        read_ledger(warehouse).select("import_id", "file_path", "kind", "n_records"),
        ["import_id"],
        n_kept=read_import_ids(tables.CREDIT)
        .union(read_import_ids(tables.RECURRING_STREAMS))
        .union(read_import_ids(tables.ASSET_TRANSACTION)),
        n_balances=read_import_ids(tables.ASSET_HISTORICAL_BALANCE),
    ).drop("import_id")


def stream_account_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Track each account's latest, minimum and maximum balance over a stream with late-arriving fetches."""
    target = PlanOutput(spark, output)
    fetched_accounts = read_raw(spark, data_dir, "fetched_accounts")
    _backfill(
        target,
        "balances",
        fetched_accounts,
        "received_at",
        balances.start_account_balances,
        deliveries,
    )
    return target.warehouse.read(balances.ACCOUNT_BALANCES)


def stream_daily_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Aggregate daily spending by category, updating totals as corrections supersede earlier versions."""
    target = PlanOutput(spark, output)
    fetched_transactions = read_raw(spark, data_dir, "fetched_transactions").select(
        *FETCH_ORDER,
        "received_at",
        "transaction_id",
        "account_id",
        "pending",
        "date",
        "amount",
        "iso_currency_code",
        "personal_finance_category",
    )
    _backfill(
        target,
        "spend",
        fetched_transactions,
        "received_at",
        transactions.start_daily_spend,
        deliveries,
    )
    return target.warehouse.read(transactions.DAILY_SPEND)


def stream_settlements(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Match pending holds to posted transactions, emitting each pair once regardless of arrival order."""
    target = PlanOutput(spark, output)
    fetched_transactions = read_raw(spark, data_dir, "fetched_transactions").select(
        "received_at",
        "account_id",
        "transaction_id",
        "pending",
        "pending_transaction_id",
    )
    _backfill(
        target,
        "settlements",
        fetched_transactions,
        "received_at",
        transactions.start_settlements,
        deliveries,
    )
    return target.warehouse.read(transactions.SETTLEMENTS)


def stream_provider_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Count provider responses, rate limit errors and failures by hour and kind."""
    target = PlanOutput(spark, output)
    responses = read_raw(spark, data_dir, "provider_replies").drop("body")
    _backfill(
        target,
        "replies",
        responses,
        "replied_at",
        replies.start_reply_monitor,
        deliveries,
    )
    return target.warehouse.read(replies.HOURLY_REPLIES)


def stream_enrich_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate and label statement lines as they arrive."""
    target = PlanOutput(spark, output)
    labeller = BatchLabeller(
        build_rule_enricher(read_raw(spark, data_dir, "merchant_rules"))
    )
    start_query = partial(statements.start_enrichment, labeller=labeller)
    _backfill(
        target,
        "statements",
        read_raw(spark, data_dir, "card_statements"),
        "posted_date",
        start_query,
        deliveries,
    )
    return target.warehouse.read(statements.ENRICHED_STATEMENTS)
