"""Profile landed files without loading them: inventory, validation errors and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.file_names import (
    FILE_EXTENSIONS,
    parse_file_bank,
    parse_file_kind,
    parse_file_timestamp,
)
from bankloom.operators.documents import (
    TOO_LARGE,
    corruption_reason,
    document_validation_error,
    parse_documents_or_fail,
    parse_documents,
)
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.sequences import SkewAwareWindow
from bankloom.operators.validation import record_validation_errors
from bankloom.schema.documents import DOCUMENT_SCHEMAS, TRANSACTION
from bankloom.scratch import materialize
from bankloom.sources.landing import ARRIVAL_ORDER, filter_files_by_kind

# Metric labels used in the count report.
TRANSACTIONS_METRIC = "Number of Transactions"
ACCOUNTS_METRIC = "Number of Accounts"


def parse_files_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Parse the files of the given kinds and return them with their metadata."""
    return parse_documents(repartition_if_needed(filter_files_by_kind(files, *kinds)))


def prepare_report_input(files: DataFrame, kind: str) -> DataFrame:
    return parse_documents_or_fail(
        repartition_if_needed(filter_files_by_kind(files, kind)), kind
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each file with the metadata parsed from its name, its size, and its delivery number for that name."""
    sizes = files.selectExpr("* EXCEPT (body)", "bigint(octet_length(body)) AS n_bytes")
    deliveries = SkewAwareWindow.of(
        sizes, ["file_name"], ARRIVAL_ORDER
    ).with_running_count("delivery_no", F.lit(True))
    return deliveries.rows.withColumn("kind", parse_file_kind("file_name")).select(
        "file_path",
        "kind",
        parse_file_bank("file_name").alias("bank"),
        F.when(F.isnotnull("kind"), parse_file_timestamp("file_name")).alias(
            "fetched_at"
        ),
        "n_bytes",
        "delivery_no",
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return JSON snapshots that are empty, malformed or have the wrong root type, with the reason in ``problem``."""
    json_kinds = [
        kind for kind, extension in FILE_EXTENSIONS.items() if extension == "json"
    ]
    corrupt_files = _filter_with_finding(
        parse_files_by_kind(files, *json_kinds), "problem", corruption_reason()
    )
    return corrupt_files.filter(F.col("problem") != TOO_LARGE).drop(
        "document", "records"
    )


def find_invalid_documents(files: DataFrame) -> DataFrame:
    """Return readable documents of loadable kinds that an import would reject, with the first error in ``fault``."""
    error = F.when(
        F.isnull(corruption_reason()), document_validation_error(DOCUMENT_SCHEMAS)
    ).when(corruption_reason() == TOO_LARGE, "$ is too large")
    return _filter_with_finding(
        parse_files_by_kind(files, *DOCUMENT_SCHEMAS), "fault", error
    ).select("file_path", "kind", "fault")


def _filter_with_finding(df: DataFrame, output_col: str, error: Column) -> DataFrame:
    """Add ``error`` as ``output_col`` and keep the rows where it is not null.

    Uses explode because a filter would be pushed down below the parsing step and repeat it several times.
    """
    return df.withColumn(output_col, F.explode(F.array_compact(F.array(error))))


def find_transaction_errors(files: DataFrame) -> DataFrame:
    """Return all field-level validation errors in the transaction files that contain a JSON array."""
    errors = F.inline(record_validation_errors("records", TRANSACTION))
    return (
        prepare_report_input(files, "transactions")
        .select("file_path", errors)
        .withColumn("row_pos", F.expr("bigint(row_pos)"))
    )


def profile_keys_by_week(files: DataFrame) -> DataFrame:
    """Count how often each transaction JSON key is present, null or missing, per week of arrival."""
    records = prepare_report_input(files, "transactions").selectExpr(
        "trunc(to_date(landed_at), 'week') AS week_start",
        "explode(try_cast(records AS ARRAY<MAP<STRING, VARIANT>>)) AS record",
    )
    # n_first counts each record once: under its first key, or under the null key if it is empty.
    key_counts = materialize(
        records.filter("record IS NOT NULL")
        .selectExpr("week_start", "posexplode_outer(record) AS (pos, field, value)")
        .groupBy("week_start", "field")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr("count_if(is_variant_null(value)) AS n_null"),
            F.expr("count_if(coalesce(pos, 0) = 0) AS n_first"),
        )
    )
    weekly_totals = key_counts.groupBy("week_start").agg(
        F.expr("sum(n_first) AS n_records")
    )
    return (
        key_counts.filter("field IS NOT NULL")
        .join(weekly_totals, "week_start")
        .selectExpr(
            "week_start",
            "field",
            "n_present",
            "n_null",
            "n_records - n_present AS n_missing",
        )
        .withColumn("known", F.col("field").isin(*TRANSACTION.fields))
    )


def count_records_per_file(files: DataFrame) -> DataFrame:
    """Count transactions and distinct accounts per transaction file, without a shuffle.

    Both counts are null unless the file is an array of objects whose ``account_id`` is a string or null.
    """
    account_ids_sql = (
        "try_cast(records AS ARRAY<STRUCT<account_id: VARIANT>>).account_id"
    )
    has_valid_ids_sql = "forall(ids, id -> schema_of_variant(id) IN ('STRING', 'VOID'))"
    return (
        prepare_report_input(files, "transactions")
        .selectExpr("file_path", f"{account_ids_sql} AS ids")
        .selectExpr(
            "file_path",
            f"IF({has_valid_ids_sql}, CAST(ids AS ARRAY<STRING>), NULL) AS ids",
        )
        .selectExpr(
            "file_path",
            "bigint(array_size(ids)) AS n_transactions",
            "bigint(array_size(array_distinct(ids))) AS n_accounts",
        )
    )


def unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot ``n_transactions`` and ``n_accounts`` into labelled rows of ``metric`` and ``count``."""
    labelled = counts.withColumnsRenamed(
        {"n_transactions": TRANSACTIONS_METRIC, "n_accounts": ACCOUNTS_METRIC}
    )
    metrics = [TRANSACTIONS_METRIC, ACCOUNTS_METRIC]
    return labelled.unpivot(labelled.drop(*metrics).columns, metrics, "metric", "count")
