"""Fetch audits: page records, completeness checks and control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.file_names import snapshot_name
from bankloom.functions.json_values import json_text
from bankloom.functions.money import total
from bankloom.operators.documents import explode_json_arrays, parse_documents

_FETCH_KEY = ["token_id", "run_at"]


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract each record's ids from transaction pages, with its ``row_pos`` across all pages of the fetch."""
    return explode_json_arrays(parse_documents(pages), "$.transactions").select(
        *_FETCH_KEY,
        F.expr("bigint(page_offset) + pos AS row_pos"),
        "page_offset",
        json_text("element", "$.transaction_id").alias("transaction_id"),
        json_text("element", "$.account_id").alias("account_id"),
    )


def check_fetch_completeness(api_calls: DataFrame) -> DataFrame:
    """Check that each paginated fetch had no errors and returned at least the declared number of distinct ids."""
    page_stats = api_calls.groupBy(*_FETCH_KEY).agg(
        F.expr("count_if(error_code IS NULL) AS n_pages"),
        F.expr("coalesce(sum(n_records), 0) AS n_received"),
        F.expr(
            "max_by(declared_total, page_offset) FILTER (WHERE error_code IS NULL) AS declared_total"
        ),
        F.expr("max(error_code) AS error_code"),
    )
    id_counts = (
        extract_page_records(api_calls)
        .groupBy(*_FETCH_KEY)
        .agg(F.expr("count(DISTINCT transaction_id) AS n_distinct"))
    )
    return (
        page_stats.join(id_counts, _FETCH_KEY, "left")
        .fillna(0, "n_distinct")
        .selectExpr(
            *_FETCH_KEY,
            "n_pages",
            "n_received",
            "n_distinct",
            "declared_total",
            "error_code",
            "error_code IS NULL AND n_distinct >= declared_total AS is_complete",
        )
    )


def compute_snapshot_totals(landed_records: DataFrame) -> DataFrame:
    """Compute control totals per snapshot of landed transaction records, for detecting data loss."""
    snapshot_keys = ("token_id", "fetch_id", "fetched_at")
    totals = landed_records.groupBy("kind", "bank", *snapshot_keys).agg(
        F.expr("count(*) AS n_records"),
        F.expr("min_by(record.transaction_id, row_pos) AS first_transaction_id"),
        F.expr("max_by(record.transaction_id, row_pos) AS last_transaction_id"),
        total("record.amount").alias("total_amount"),
        F.expr("count_if(record.amount IS NULL) AS n_null_amounts"),
        F.expr("max(record.datetime) AS latest_datetime"),
        F.expr(
            "sum(coalesce(array_size(record.counterparties), 0)) AS n_counterparties"
        ),
    )
    name_col = snapshot_name(F.col("kind"), F.col("bank"), F.col("fetched_at")).alias(
        "snapshot_name"
    )
    return totals.select(
        *snapshot_keys, name_col, *totals.drop("kind", "bank", *snapshot_keys).columns
    )


def summarize_load_outcomes(
    lines: DataFrame, ledger: DataFrame, retained_records: DataFrame
) -> DataFrame:
    """Report each landed snapshot's load status, record count, and the count and amount of ``retained_records``.

    For asset reports, each account entry counts as one record.
    """
    partial_schema = "report STRUCT<items: ARRAY<STRUCT<accounts: ARRAY<STRUCT<account_id: STRING>>>>>"
    items_sql = f"from_json(IF(kind = 'asset_report', body, NULL), '{partial_schema}').report.items"
    snapshots = lines.groupBy(
        "import_key",
        "token_id",
        "kind",
        F.expr("fetched_at AS run_at"),
        F.expr("bank AS bank_name"),
    ).agg(F.expr(f"sum(array_size(flatten({items_sql}.accounts))) AS n_accounts"))
    totals = retained_records.groupBy("import_id").agg(
        F.expr("count(*) AS n_kept"), total("amount").alias("kept_amount")
    )
    loaded = ledger.select("import_key", "import_id", "n_records").join(
        totals, "import_id", "left"
    )
    return snapshots.join(loaded, "import_key", "left").selectExpr(
        "token_id",
        "kind",
        "run_at",
        "bank_name",
        "IF(import_id IS NULL, 'rejected', 'loaded') AS status",
        "IF(import_id IS NULL, 0, coalesce(n_accounts, n_records)) AS n_records",
        "coalesce(n_kept, 0) AS n_kept",
        "kept_amount",
    )
