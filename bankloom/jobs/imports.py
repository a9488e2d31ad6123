"""Import JSON snapshots into the warehouse exactly once, in order, and atomically.

Snapshots already in the ledger are filtered out before parsing. The rest are parsed and validated
in a single pass and materialized as typed Parquet with one row per record. Selecting snapshots to
load then needs only one narrow row per snapshot, and each table reads only the columns it stores.

An asset report is a single object that grows with the number of logins. Regardless of size, it is
first split into its array elements, which are parsed and validated individually. Large files of
other kinds are split into pages of records and processed like a paginated fetch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.jobs.ledger import (
    append_snapshots,
    filter_not_imported,
    read_ledger,
    reset_import_ids,
    prefilter_new_snapshots,
)
from bankloom.jobs.loaders import LOADERS, load_report_parts
from bankloom.operators.documents import (
    ARRAY_ROOTED_KINDS,
    PROBLEM_RANK,
    TOO_LARGE,
    corruption_reason,
    document_validation_error,
    get_parsed_column_name,
    parse_documents,
)
from bankloom.operators.input_size import repartition_if_needed
from bankloom.operators.json_chunks import read_file_chunks
from bankloom.operators.json_pages import parse_pages
from bankloom.operators.merge import filter_new_keys
from bankloom.operators.nested_documents import read_nested
from bankloom.operators.normalize import REPORT_IDS, ReportParts
from bankloom.operators.validation import cast_document
from bankloom.operators.versions import first_per_key
from bankloom.schema import tables
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.scratch import materialize
from bankloom.session import run_concurrently
from bankloom.sources.landing import FILE_ORDER, filter_files_by_kind
from bankloom.sources.stored_files import with_content
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

REPORT_KIND = "asset_report"
FILE_KINDS = ("transactions", "liabilities", "recurring_transactions", REPORT_KIND)
# Listed files above this size are never read whole by a single task.
WHOLE_FILE_BYTES = 16 * 1024 * 1024

_SNAPSHOT_COLUMNS = (
    "import_key",
    "kind",
    "token_id",
    "bank",
    "file_name",
    "file_path",
    "fetched_at",
    "landed_at",
)
_VALIDATION_COLUMNS = {
    "first_pos": "INT",
    "problem": "STRING",
    "detail": "STRING",
    "body": "STRING",
    "n_records": "BIGINT",
    "asset_report_id": "STRING",
}
_RECORDS_PER_SLICE = 256


@dataclass(frozen=True)
class ValidationResult:
    """Validated snapshots. ``verdicts`` has one row per file or page, with its ``n_records`` or its ``problem``."""

    verdicts: DataFrame
    records: DataFrame | None
    reports: ReportParts | None

    def valid(self) -> DataFrame:
        """Return one row per snapshot whose pages all passed validation."""
        grouped = self.verdicts.groupBy(*_SNAPSHOT_COLUMNS, "asset_report_id")
        summary = grouped.agg(
            F.expr("every(problem IS NULL) AS is_valid"),
            F.expr("sum(n_records) AS n_records"),
        )
        return summary.filter("is_valid")


@dataclass(frozen=True)
class RegisteredImports:
    """The snapshots a run registered in the ledger, their counts by kind, and the snapshots it rejected."""

    checked: ValidationResult
    admitted: DataFrame
    counts: dict[str, int]
    rejected: DataFrame | None = None

    def records(self, kind: str) -> DataFrame:
        """Return the registered records of one kind, with their import id as ``fetch_id``.

        The join key is salted with a slice index so that a very large snapshot does not skew into one task.
        """
        salt_expr = (
            f"explode(sequence(0, n_records DIV {_RECORDS_PER_SLICE})) AS stretch"
        )
        import_ids = self.admitted.filter(f"kind = '{kind}'").selectExpr(
            "file_path", "import_id AS fetch_id", salt_expr
        )
        return (
            self.checked.records.filter(f"kind = '{kind}' AND row_pos IS NOT NULL")
            .withColumn("stretch", F.expr(f"row_pos DIV {_RECORDS_PER_SLICE}"))
            .join(import_ids, ["file_path", "stretch"])
            .selectExpr(
                "fetch_id",
                "row_pos",
                "fetched_at",
                "token_id",
                "bank",
                "file_path",
                f"{kind}.*",
            )
        )

    def load(self, run: WarehouseTransaction) -> None:
        """Merge the records into their tables. Kinds share no tables, so they are loaded concurrently."""
        run_concurrently(
            run.warehouse.spark,
            [partial(self._load, run, kind) for kind in self.counts],
        )

    def _load(self, run: WarehouseTransaction, kind: str) -> None:
        if kind != REPORT_KIND:
            return LOADERS[kind].load(run, self.records(kind), ["fetch_id"])
        import_ids = self.admitted.selectExpr("file_path", "import_id AS fetch_id")
        parts = ReportParts(
            *(df.join(import_ids, "file_path") for df in self.checked.reports)
        )
        return load_report_parts(run, parts, ["fetch_id"])


def import_files(
    warehouse: Warehouse,
    files: DataFrame,
    kinds: Sequence[str] = FILE_KINDS,
    clock: datetime | None = None,
) -> dict[str, int]:
    """Load the new, valid files of the given kinds in one commit, and return the loaded file counts by kind."""
    with warehouse.run(clock) as run:
        registered = register_files(run, files, kinds)
        registered.load(run)
    return registered.counts


def rebuild_tables(
    warehouse: Warehouse, files: DataFrame, clock: datetime | None = None
) -> None:
    """Drop and recreate the file tables and reload all files except withdrawn ones. Readers see an atomic swap."""
    with warehouse.run(clock) as run:
        for table in (*tables.FILE_TABLES, tables.ASSET_IMPORTS, tables.REJECTED_FILES):
            run.drop(table)
            run.create(table)
        reset_import_ids(run)
        register_files(run, files, FILE_KINDS).load(run)


def register_files(
    run: WarehouseTransaction,
    files: DataFrame,
    kinds: Sequence[str],
    order: Sequence[str] = FILE_ORDER,
) -> RegisteredImports:
    """Validate new landed files, whether already read or only listed, and pass them to ``register_snapshots``.

    Asset reports are keyed by file path, all other kinds by file name.
    """
    snapshots = _as_snapshots(files, kinds)
    new_snapshots = (
        prefilter_new_snapshots(run, repartition_if_needed(snapshots))
        if "body" in files.columns
        else filter_not_imported(run, snapshots)
    )
    return register_snapshots(run, _validate_snapshots(new_snapshots, kinds), order)


def validate_files(files: DataFrame, kinds: Sequence[str]) -> ValidationResult:
    """Validate landed files with ``check``, including files that were already imported."""
    return _validate_snapshots(_as_snapshots(files, kinds), kinds)


def _as_snapshots(files: DataFrame, kinds: Sequence[str]) -> DataFrame:
    import_key = f"IF(kind = '{REPORT_KIND}', file_path, file_name) AS import_key"
    return filter_files_by_kind(files, *kinds).selectExpr(
        "*", import_key, "bigint(NULL) AS token_id", "0 AS first_pos"
    )


def _validate_snapshots(snapshots: DataFrame, kinds: Sequence[str]) -> ValidationResult:
    non_reports = (
        snapshots.filter(f"kind != '{REPORT_KIND}'")
        if REPORT_KIND in kinds
        else snapshots
    )
    documents = (
        _parsed(non_reports)
        if "body" in non_reports.columns
        else _read_and_parse(non_reports, kinds)
    )
    return check(documents, snapshots.filter(f"kind = '{REPORT_KIND}'"), kinds)


def _parsed(files: DataFrame) -> DataFrame:
    return parse_documents(files).withColumn("problem", corruption_reason())


def _read_and_parse(listing: DataFrame, kinds: Sequence[str]) -> DataFrame:
    is_large = F.col("n_bytes") > WHOLE_FILE_BYTES
    small_documents = _parsed(
        with_content(listing.filter(~is_large)).withColumn(
            "body", F.col("content").cast("STRING")
        )
    )
    if (large_files := listing.filter(is_large)).isEmpty():
        return small_documents
    pages = parse_pages(large_files, [kind for kind in kinds if kind != REPORT_KIND])
    return small_documents.select(pages.columns).union(pages)


def check(
    documents: DataFrame, reports: DataFrame, kinds: Sequence[str]
) -> ValidationResult:
    """Parse and validate snapshots, which must include the ledger's metadata columns.

    A snapshot consists of all rows with the same ``file_path``: a whole file, or the pages of a fetch. ``reports``
    holds the unparsed asset reports. Each row of ``documents`` has its ``body`` as parsed by ``parse_documents``,
    the offset of its first record (``first_pos``), and its parse error (``problem``), if any.
    """
    non_report_kinds = [kind for kind in kinds if kind != REPORT_KIND]
    summaries = [
        reports.selectExpr(
            *_SNAPSHOT_COLUMNS,
            *(
                f"CAST(NULL AS {sql_type}) {name}"
                for name, sql_type in _VALIDATION_COLUMNS.items()
            ),
        ).limit(0)
    ]

    def validate_non_reports() -> DataFrame | None:
        if not non_report_kinds:
            return None
        records = _validate_documents(documents, non_report_kinds)
        summaries.append(records.filter("n_records IS NOT NULL OR problem IS NOT NULL"))
        return records

    def validate_reports() -> ReportParts | None:
        if (
            REPORT_KIND not in kinds
            or (chunks := materialize(read_file_chunks(reports))).isEmpty()
        ):
            return None
        nested = read_nested(chunks, DOCUMENT_SCHEMAS[REPORT_KIND], REPORT_IDS)
        parts = ReportParts.of_documents(nested)
        summaries.append(
            materialize(_summarize_report_validation(chunks, nested.problems(), parts))
        )
        return parts

    records, parts = run_concurrently(
        documents.sparkSession, [validate_non_reports, validate_reports]
    )
    return ValidationResult(
        reduce(
            DataFrame.union,
            (df.select(*_SNAPSHOT_COLUMNS, *_VALIDATION_COLUMNS) for df in summaries),
        ),
        records,
        parts,
    )


def register_snapshots(
    run: WarehouseTransaction, validation: ValidationResult, order: Sequence[str]
) -> RegisteredImports:
    """Register the first valid snapshot per new ``import_key`` in the ledger, and quarantine invalid snapshots."""
    registered, counts = append_snapshots(
        run,
        first_per_key(
            filter_not_imported(run, validation.valid()), ["import_key"], order
        ),
        order,
    )
    rejected = _find_rejected_snapshots(run, validation.verdicts, registered, order)
    run.append(
        tables.REJECTED_FILES,
        filter_new_keys(
            rejected, run.read(tables.REJECTED_FILES), tables.REJECTED_FILES.key
        ),
    )
    return RegisteredImports(validation, registered, counts, rejected)


def _summarize_report_validation(
    chunks: DataFrame, errors: DataFrame, parts: ReportParts
) -> DataFrame:
    """Return one validation row per report, using its transaction count as the ledger's ``n_records``.

    An invalid report's body is kept for quarantine only if it fits in a single chunk.
    """
    return (
        chunks.filter("start = 0")
        .join(errors, "file_path", "left")
        .withColumn(
            "body", F.expr("IF(is_last AND problem IS NOT NULL, string(content), NULL)")
        )
        .join(parts.reports.select("file_path", "asset_report_id"), "file_path", "left")
        .join(parts.transactions.groupBy("file_path").count(), "file_path", "left")
        .withColumns({"first_pos": F.lit(0), "n_records": F.expr("coalesce(count, 0)")})
        .select(*_SNAPSHOT_COLUMNS, *_VALIDATION_COLUMNS)
    )


def _validate_documents(documents: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Materialize the records and validation results of ``documents``. Oversized objects are reparsed in pages."""

    def materialize_records(parsed: DataFrame) -> DataFrame:
        return materialize(_explode_records(_validate_rows(parsed, kinds), kinds))

    records = materialize_records(documents)
    object_kinds = [kind for kind in kinds if kind not in ARRAY_ROOTED_KINDS]
    is_oversized = F.col("kind").isin(object_kinds) & F.col("problem").eqNullSafe(
        TOO_LARGE
    )
    if not object_kinds or (oversized := records.filter(is_oversized)).isEmpty():
        return records
    return records.filter(~is_oversized).union(
        materialize_records(
            parse_pages(oversized.select(*_SNAPSHOT_COLUMNS, "body"), object_kinds)
        )
    )


def _validate_rows(snapshots: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Set ``problem`` and ``detail`` on invalid rows. Valid rows get typed records in a column named after the kind."""
    typed = {
        kind: cast_document(get_parsed_column_name(kind), DOCUMENT_SCHEMAS[kind])
        for kind in kinds
    }
    documents = {
        kind: F.when(F.expr(f"kind = '{kind}' AND problem IS NULL"), typed[kind])
        for kind in kinds
    }
    return (
        snapshots.withColumn(
            "detail", F.when(F.isnull("problem"), document_validation_error(kinds))
        )
        .withColumn("problem", F.expr("IF(detail IS NULL, problem, 'invalid')"))
        .withColumns(documents)
        .withColumns(
            {
                kind: F.when(F.isnotnull(kind), LOADERS[kind].records(F.col(kind)))
                for kind in kinds
            }
        )
    )


def _explode_records(validated: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Explode each file or page into one row per record, keeping a single row if it has none.

    ``n_records`` is set only on the first row of each file or page.
    """
    df = validated.selectExpr(
        *_SNAPSHOT_COLUMNS,
        *kinds,
        "first_pos",
        "problem",
        "detail",
        "IF(problem IS NULL, NULL, body) AS body",
        f"coalesce({', '.join(f'array_size({kind})' for kind in kinds)}) AS n_records",
        "CAST(NULL AS INT) AS row_pos",
    )
    for kind in kinds:
        df = df.selectExpr(
            f"* EXCEPT ({kind})", f"posexplode_outer({kind}) AS (pos, {kind})"
        )
        df = df.selectExpr(
            "* EXCEPT (pos, row_pos)", "coalesce(first_pos + pos, row_pos) AS row_pos"
        )
    return df.selectExpr(
        "* EXCEPT (n_records)",
        "IF(row_pos > first_pos, NULL, n_records) AS n_records",
        "CAST(NULL AS STRING) AS asset_report_id",
    )


def _find_rejected_snapshots(
    run: WarehouseTransaction,
    summaries: DataFrame,
    registered: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Return invalid snapshots, excluding those whose ``import_key`` was already imported by an earlier snapshot."""
    sort_key = f"struct({', '.join(order)})"
    invalid = filter_not_imported(
        run, summaries.filter("problem IS NOT NULL")
    ).withColumn("problem_rank", F.expr(PROBLEM_RANK))
    return (
        first_per_key(invalid, ["file_path"], ["problem_rank", "first_pos"])
        .drop("problem_rank")
        .join(
            registered.selectExpr("import_key", f"{sort_key} AS loaded_at"),
            "import_key",
            "left",
        )
        .filter(f"loaded_at IS NULL OR {sort_key} < loaded_at")
    )


def get_file_statuses(
    warehouse: Warehouse, files: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the status of each file submitted for import: imported, rejected or skipped."""
    rejected = warehouse.read(tables.REJECTED_FILES).select(
        "file_path", "landed_at", "problem"
    )
    return (
        filter_files_by_kind(files, *kinds)
        .join(
            read_ledger(warehouse).select("file_path", "import_id", "description"),
            "file_path",
            "left",
        )
        .join(rejected, ["file_path", "landed_at"], "left")
        .selectExpr(
            "file_path",
            "kind",
            """CASE WHEN import_id IS NOT NULL THEN 'imported'
                    WHEN problem IS NOT NULL THEN 'rejected'
                    ELSE 'skipped' END AS status""",
            "import_id",
            "description",
        )
    )
