"""Plans that fetch data from the provider, replaying its recorded responses."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.analytics.fetches import (
    check_fetch_completeness,
    summarize_load_outcomes,
    extract_page_records,
)
from bankloom.analytics.investments import HOLDINGS, TRADES, join_positions_and_trades
from bankloom.analytics.quality import count_table_rows, with_row_counts
from bankloom.functions.money import total
from bankloom.jobs import investments, undo
from bankloom.jobs.categories import CATEGORY_RUNS, fetch_categories
from bankloom.jobs.ledger import read_ledger
from bankloom.jobs.loaders import VERSIONED_KINDS
from bankloom.jobs.refresh import (
    TOKEN_ID_FROM_IMPORT_KEY,
    IMPORT_KEY,
    LOGIN_KINDS,
    REPLIES,
    fetch_and_land,
    import_landed,
    refresh_banks,
    report_failures,
)
from bankloom.plans.support import PlanOutput
from bankloom.schema import tables
from bankloom.scratch import materialize
from bankloom.session import ALLOW_DUPLICATE_KEYS_CONF
from bankloom.sources.provider import (
    PAGED_KIND,
    Provider,
    RecordedCategories,
    RecordedProvider,
)
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.warehouse import Warehouse


def _load_recorded_provider(spark: SparkSession, data_dir: str) -> RecordedProvider:
    return RecordedProvider(read_raw(spark, data_dir, "provider_replies"))


def _fetch(
    spark: SparkSession, data_dir: str, condition: str, output: str | None
) -> DataFrame:
    """Replay the recorded fetches matching ``condition`` and return the responses in the landing area."""
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    logins = read_raw(spark, data_dir, "bank_logins")
    with target.warehouse.run() as run:
        fetch_and_land(
            provider, logins, provider.schedule().filter(condition), target.landing
        )
        report_failures(run, target.landing, logins)
    return target.landing.read(REPLIES).withColumnRenamed("fetched_at", "run_at")


def refresh_all_banks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch, land and load accounts, transactions and credit data, and return a summary per account."""
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    warehouse = target.warehouse
    refresh_banks(
        warehouse,
        provider,
        read_raw(spark, data_dir, "bank_logins"),
        provider.schedule(),
        target.landing,
    )

    transaction_totals = (
        warehouse.read(tables.TRANSACTIONS)
        .groupBy("account_id")
        .agg(
            F.expr("count(*) AS n_transactions"), total("amount").alias("total_amount")
        )
    )
    accounts = (
        warehouse.read(tables.ACCOUNTS)
        .select("account_id", "bank_name", "current_balance")
        .join(
            warehouse.read(tables.CREDIT).select("account_id", "is_overdue"),
            "account_id",
            "full",
        )
        .join(transaction_totals, "account_id", "full")
        .fillna(0, "n_transactions")
    )
    return with_row_counts(
        accounts, ["account_id"], n_history=warehouse.read(tables.TRANSACTIONS_HISTORY)
    )


def refresh_series_and_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch, land and load recurring series and asset reports, and return each target table's row count."""
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    logins = read_raw(spark, data_dir, "bank_logins")
    kinds = ["recurring_transactions", "asset_report"]
    refresh_banks(
        target.warehouse, provider, logins, provider.schedule(), target.landing, kinds
    )
    loaded_tables = (
        tables.RECURRING_STREAMS,
        tables.STREAM_MEMBERS,
        *tables.ASSET_TABLES,
    )
    return count_table_rows(
        {table: target.warehouse.read(table) for table in loaded_tables}
    )


def refresh_investments(
    spark: SparkSession,
    data_dir: str,
    *,
    provider: Provider | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fetch and land holdings and paginated trades, and return each account's positions and trading activity."""
    recorded = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    logins = read_raw(spark, data_dir, "bank_logins")
    investments.refresh_investments(
        target.warehouse,
        provider or recorded,
        logins,
        recorded.schedule(),
        target.landing,
    )
    return join_positions_and_trades(
        *(
            investments.read_landed_documents(target.landing, kind)
            for kind in (HOLDINGS, TRADES)
        )
    )


def undo_imports(
    spark: SparkSession,
    data_dir: str,
    *,
    first_bad_day: date = date(2025, 6, 19),
    last_bad_day: date = date(2025, 6, 23),
    noticed_on: date = date(2025, 6, 27),
    provider: Provider | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh, roll back the imports in a date range, refresh again, and return records with a ``restored`` flag."""
    recorded = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    warehouse = target.warehouse
    logins = read_raw(spark, data_dir, "bank_logins")

    def refresh(schedule: DataFrame) -> None:
        refresh_banks(
            warehouse,
            provider or recorded,
            logins,
            schedule,
            target.landing,
            list(VERSIONED_KINDS),
        )

    refresh(recorded.schedule().filter(f"run_at < DATE '{noticed_on}'"))
    undo.undo_imports(
        warehouse,
        _read_fetched_imports(warehouse).filter(
            _fetched_between(first_bad_day, last_bad_day)
        ),
    )
    refresh(recorded.schedule())
    return _read_versioned_records(warehouse)


def reload_undone_imports(
    spark: SparkSession,
    data_dir: str,
    *,
    first_bad_day: date = date(2025, 6, 19),
    last_bad_day: date = date(2025, 6, 23),
    output: str | None = None,
) -> DataFrame:
    """Reload mistakenly rolled-back imports from the landing area, preserving their original version order.

    If the warehouse has never withdrawn an import, the date range is rolled back first. Returns the current records.
    """
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    warehouse = target.warehouse
    logins = read_raw(spark, data_dir, "bank_logins")
    refresh_banks(
        warehouse,
        provider,
        logins,
        provider.schedule(),
        target.landing,
        list(VERSIONED_KINDS),
    )
    in_rollback_scope = _fetched_between(first_bad_day, last_bad_day) & F.col(
        "kind"
    ).isin(*VERSIONED_KINDS)
    if tables.WITHDRAWN_IMPORTS.name not in warehouse.tables():
        undo.undo_imports(
            warehouse, _read_fetched_imports(warehouse).filter(in_rollback_scope)
        )
    undone_imports = warehouse.read(tables.WITHDRAWN_IMPORTS).filter(
        "withdrawal = 'undone'"
    )
    undo.reload_landed(
        warehouse, undone_imports.filter(in_rollback_scope), target.landing
    )
    return _read_versioned_records(warehouse).drop("restored")


def undo_account_imports(
    spark: SparkSession,
    data_dir: str,
    *,
    first_bad_day: date = date(2025, 6, 19),
    last_bad_day: date = date(2025, 6, 30),
    output: str | None = None,
) -> DataFrame:
    """Refresh accounts, then roll back the imports in a date range and restore the balances they overwrote."""
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    warehouse = target.warehouse
    logins = read_raw(spark, data_dir, "bank_logins")
    refresh_banks(
        warehouse, provider, logins, provider.schedule(), target.landing, ["accounts"]
    )
    bad_imports = (
        warehouse.read(tables.IMPORTS)
        .filter("kind = 'accounts'")
        .filter(_fetched_between(first_bad_day, last_bad_day))
    )
    undo.undo_imports(warehouse, bad_imports, landing=target.landing)
    accounts = warehouse.read(tables.ACCOUNTS)
    return accounts.select(
        "account_id", "bank_name", "current_balance", "created_at", "updated_at"
    )


def _fetched_between(start_date: date, end_date: date) -> Column:
    return F.to_date("fetched_at").between(start_date, end_date)


def _read_versioned_records(warehouse: Warehouse) -> DataFrame:
    transactions = _read_stored_records(warehouse, "transactions", "amount")
    return transactions.union(
        _read_stored_records(warehouse, "liabilities", "last_statement_balance")
    )


def _read_fetched_imports(warehouse: Warehouse) -> DataFrame:
    imports = warehouse.read(tables.IMPORTS).filter(
        F.col("kind").isin(*VERSIONED_KINDS)
    )
    return imports.selectExpr(
        "import_id", "kind", f"{TOKEN_ID_FROM_IMPORT_KEY} AS token_id", "fetched_at"
    ).dropna()


def _read_stored_records(warehouse: Warehouse, kind: str, amount_col: str) -> DataFrame:
    table_group = VERSIONED_KINDS[kind]
    version_cols = ["source_fetch_id", "row_pos"]
    (key_col,) = table_group.current.key
    records = with_row_counts(
        warehouse.read(table_group.current).select(key_col, amount_col, *version_cols),
        [key_col],
        n_children=warehouse.read(table_group.children),
        n_history=warehouse.read(table_group.history),
    )
    restored = (
        warehouse.read(tables.RESTORED_VERSIONS)
        .selectExpr(*version_cols, "true AS restored")
        .distinct()
    )
    return (
        records.join(restored, version_cols, "left")
        .join(_read_fetched_imports(warehouse), F.expr("import_id = source_fetch_id"))
        .selectExpr(
            *(
                "kind",
                f"{key_col} AS record_id",
                "token_id",
                "fetched_at AS run_at",
                f"{amount_col} AS amount",
            ),
            *("n_children", "restored IS NOT NULL AS restored", "n_history"),
        )
    )


def fetch_transaction_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and land every login's paginated transactions, and return the landed records in order."""
    responses = _fetch(spark, data_dir, f"kind = '{PAGED_KIND}'", output)
    return extract_page_records(responses.filter(f"kind = '{PAGED_KIND}'"))


def fetch_snapshots(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and land every non-paginated kind, and return each fetch's wait count and outcome."""
    responses = _fetch(spark, data_dir, f"kind != '{PAGED_KIND}'", output).filter(
        f"kind != '{PAGED_KIND}'"
    )
    return responses.selectExpr(
        "token_id",
        "asked_kind AS kind",
        "run_at",
        "n_waits",
        "error_code",
        "error_code IS NULL AS landed",
        "bigint(length(body)) AS n_chars",
    )


def import_fetched_snapshots(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and land snapshots, load them from the landing area in a separate run, and return each load outcome."""
    provider = _load_recorded_provider(spark, data_dir)
    target = PlanOutput(spark, output)
    is_loadable = F.col("kind").isin(*LOGIN_KINDS)
    logins = read_raw(spark, data_dir, "bank_logins")
    fetch_and_land(
        provider, logins, provider.schedule().filter(is_loadable), target.landing
    )
    import_landed(target.warehouse, target.landing)

    def read_rows(
        table: tables.Table,
        import_id_col: str = "file_import_id",
        amount_expr: str = "NULL",
    ) -> DataFrame:
        return target.warehouse.read(table).selectExpr(
            f"{import_id_col} AS import_id", f"{amount_expr} AS amount"
        )

    other_dfs = map(
        read_rows, (tables.CREDIT, tables.RECURRING_STREAMS, tables.ASSET_ACCOUNT)
    )
    transactions = read_rows(tables.TRANSACTIONS, amount_expr="amount")
    accounts = read_rows(tables.ACCOUNTS, import_id_col="fetch_id")
    stored_rows = reduce(DataFrame.union, [transactions, accounts, *other_dfs])
    responses = (
        target.landing.read(REPLIES)
        .filter(is_loadable)
        .withColumn("import_key", F.expr(IMPORT_KEY))
    )
    return summarize_load_outcomes(
        responses, read_ledger(target.warehouse), stored_rows
    )


def fetch_category_list(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch, land and load the category list once per run (no login required), and return each run's changes."""
    provider = RecordedCategories(read_raw(spark, data_dir, "fetched_categories"))
    target = PlanOutput(spark, output)
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    fetch_categories(target.warehouse, provider, provider.schedule(), target.landing)
    return target.warehouse.read(CATEGORY_RUNS)


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every recorded transaction fetch against the total reported by the provider."""
    provider = _load_recorded_provider(spark, data_dir)
    return check_fetch_completeness(
        materialize(
            provider.answer(provider.schedule().filter(f"kind = '{PAGED_KIND}'"))
        )
    )
