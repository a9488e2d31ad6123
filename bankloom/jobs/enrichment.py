"""Build enrichment requests from statement lines, label them, and land the results.

Responses and failures are keyed by ``request_id`` and enricher (the labeller's name), so any number of
enrichers and rule sets can share one output.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.money import parse_money, statement_direction
from bankloom.functions.times import to_iso_json, time_literal
from bankloom.operators.enrichers import Response, Enricher, Label, Request
from bankloom.operators.labelling import (
    LABEL_COLUMNS,
    REQUEST_FIELDS,
    BatchLabeller,
    Labeller,
    ContextLabeller,
    with_labels,
)
from bankloom.operators.merge import prune_stored, filter_new_keys
from bankloom.operators.sequences import with_duplicate_index
from bankloom.operators.versions import latest
from bankloom.schema import tables
from bankloom.schema.tables import (
    FAILED_REQUESTS,
    REQUEST_COLUMNS,
    SENT_REQUEST_COLUMNS,
)
from bankloom.scratch import materialize
from bankloom.session import run_concurrently
from bankloom.sources.snapshots import Feed, LandingArea
from bankloom.sources.statement_files import StatementRows, read_statement_files
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

STATEMENT_CURRENCY = "CAD"
STATEMENT_ORDER = ("transaction_id", "description", "signed_amount", "request_id")
MAX_DESCRIPTION_LENGTH = 255
RETRY_BATCH_SIZE = 25

# Each row holds a request, its label and the enricher's full response.
ENRICHED = Feed(
    "answers",
    {
        **SENT_REQUEST_COLUMNS,
        "was_retried": "BOOLEAN",
        **LABEL_COLUMNS,
        "answer": "VARIANT",
    },
    order=("id",),
    indexed=FAILED_REQUESTS.key,
)
_OUTCOME_COLUMNS = FAILED_REQUESTS.columns | ENRICHED.fields

# The fields of a fetched transaction that the provider derives from its description.
ENRICHED_FIELDS = (
    "merchant_name",
    "merchant_entity_id",
    "website",
    "logo_url",
    "payment_channel",
    "category",
    "category_id",
    "personal_finance_category",
    "location",
    "counterparties",
)


class PreparedRequests(NamedTuple):
    """Valid requests ready to send, and rejected input with a ``reason``."""

    requests: DataFrame
    rejects: DataFrame


def build_requests_from_table(
    statements: DataFrame, currency: str = STATEMENT_CURRENCY
) -> PreparedRequests:
    """Build requests from statement rows, splitting each signed amount into an absolute amount and a direction."""
    validated = statements.withColumn(
        "reason",
        F.expr("""CASE WHEN transaction_id IS NULL THEN 'id is missing'
                    WHEN payeee IS NULL THEN 'description is missing'
                    WHEN amount IS NULL THEN 'amount is missing' END"""),
    )
    requests = (
        validated.filter("reason IS NULL")
        .withColumns(
            {
                "iso_currency_code": F.lit(currency),
                "direction": statement_direction(F.col("amount")),
            }
        )
        .selectExpr(
            "transaction_id",
            "amount AS signed_amount",
            "CAST(transaction_id AS STRING) AS id",
            "payeee AS description",
            "abs(amount) AS amount",
            "iso_currency_code",
            "direction",
            "CAST(NULL AS STRING) AS city",
            "CAST(NULL AS STRING) AS region",
        )
    )
    rejects = validated.filter("reason IS NOT NULL").select(
        F.expr("CAST(NULL AS STRING) AS file_path"),
        "reason",
        to_iso_json(F.struct(*statements.columns)).alias("record"),
    )
    return PreparedRequests(requests, rejects)


def build_requests_from_files(files: DataFrame) -> PreparedRequests:
    """Read the landed statement files and pass their rows to ``build_requests_from_rows``."""
    return build_requests_from_rows(read_statement_files(files))


def build_requests_from_rows(statements: StatementRows) -> PreparedRequests:
    """Build requests from statement CSV rows. The location is kept only if both city and region are present."""
    rows, rejected_files = statements
    validated = materialize(
        rows.withColumn("amount", F.abs(parse_money(F.col("amount")))).selectExpr(
            "*",
            """CASE WHEN id IS NULL THEN 'id is missing'
                    WHEN description IS NULL THEN 'description is missing'
                    WHEN amount IS NULL THEN 'amount is missing or invalid'
                    WHEN iso_currency_code IS NULL THEN 'currency is missing'
                    WHEN direction IN ('INFLOW', 'OUTFLOW') THEN NULL
                    ELSE 'direction is missing or invalid' END AS reason""",
        )
    )
    location = {
        "city": F.expr("IF(region IS NULL, NULL, city)"),
        "region": F.expr("IF(city IS NULL, NULL, region)"),
    }
    requests = (
        validated.filter("reason IS NULL")
        .withColumns(location)
        .select("file_path", *REQUEST_FIELDS)
    )
    rejected_rows = validated.filter("reason IS NOT NULL").select(
        *rejected_files.columns
    )
    return PreparedRequests(requests, rejected_rows.unionByName(rejected_files))


def batch_in_statement_order(labeller: BatchLabeller) -> BatchLabeller:
    """Return a labeller that groups table requests into consecutive, deterministic batches (``batch_no``)."""
    return replace(labeller, order=STATEMENT_ORDER)


def check_descriptions(
    requests: list[Request], account_type: str, then: Enricher | None = None
) -> Sequence[Response]:
    """Fail the batch on an empty or overlong description; otherwise delegate to ``then`` or return empty labels."""
    for request in requests:
        if not 0 < len(request["description"]) <= MAX_DESCRIPTION_LENGTH:
            raise ValueError(f"the description of {request['id']} is empty or too long")
    return then(requests, account_type) if then else [Label()] * len(requests)


def with_known_answers(transactions: DataFrame, enricher: Enricher) -> ContextLabeller:
    """Build a labeller that adds ``known_answer``: the provider's latest enrichment for the description, as JSON."""
    lookup = latest(transactions.filter("name IS NOT NULL"), ["name"]).select(
        F.col("name").alias("description"),
        to_iso_json(F.struct(*ENRICHED_FIELDS)).alias("known_answer"),
    )
    return ContextLabeller(
        materialize(lookup),
        BatchLabeller(enricher, sent_fields=(*REQUEST_FIELDS, "known_answer")),
    )


def repeat_known_answers(requests: list[Request], account_type: str) -> list[Response]:
    """Enrich each request from its ``known_answer`` without external calls. If it has none, all fields are null."""
    known_answers = (request["known_answer"] for request in requests)
    decoder = json.JSONDecoder(parse_float=Decimal)
    return [
        decoder.decode(answer) if answer else dict.fromkeys(ENRICHED_FIELDS)
        for answer in known_answers
    ]


def with_request_ids(requests: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Add a ``request_id`` built from each request's content hash and duplicate index."""
    content = _add_missing_columns(requests, REQUEST_COLUMNS).select(*REQUEST_COLUMNS)
    numbered = (
        content.withColumn("_copy", F.lit(0))
        if are_distinct
        else with_duplicate_index(content, "_copy")
    )
    digest = F.substring(F.sha2(to_iso_json(F.struct(*REQUEST_COLUMNS)), 256), 1, 32)
    return numbered.select(
        *REQUEST_COLUMNS, F.concat_ws("-", digest, "_copy").alias("request_id")
    )


def enrich(
    warehouse: Warehouse,
    prepared: PreparedRequests,
    labeller: Labeller,
    landing: LandingArea,
) -> DataFrame:
    """Send the requests this labeller has not yet enriched or rejected, and return ``outcomes`` for all requests.

    Responses, if any, are landed as JSON. Invalid input and requests from failed batches are written to their
    own tables. A rerun retries transient failures, while requests the enricher rejected are only resent by
    ``retry_failed``. Duplicate lines are each enriched once, regardless of how many times the job runs.
    """
    with warehouse.run() as run:
        pending = labeller.arranged(with_request_ids(prepared.requests))
        if has_history := landing.deliveries(ENRICHED) or run.has_data(FAILED_REQUESTS):
            non_transient = run.read(FAILED_REQUESTS).filter("NOT is_passing")
            processed = _align_and_union(
                dict.fromkeys(ENRICHED.indexed, "STRING"),
                landing.index(ENRICHED),
                non_transient,
            )
            pending = filter_new_keys(
                materialize(pending),
                processed.filter(F.col("enricher") == labeller.name),
                ["request_id"],
            )
        rejects = prepared.rejects
        if run.has_data(tables.REJECTED_STATEMENTS):
            rejects = rejects.exceptAll(run.read(tables.REJECTED_STATEMENTS))
        run.append(tables.REJECTED_STATEMENTS, rejects)
        _store_results(
            run,
            labeller.answered(pending).withColumn("enricher", F.lit(labeller.name)),
            landing,
            was_retried=False,
        )
    return outcomes(
        warehouse, labeller, landing, prepared.requests if has_history else None
    )


def retry_failed(
    warehouse: Warehouse,
    labeller: BatchLabeller | ContextLabeller,
    landing: LandingArea,
    batch_size: int = RETRY_BATCH_SIZE,
) -> None:
    """Retry this enricher's failed requests, leaving those of other enrichers unchanged.

    Transient failures are resent in full-size batches. Rejected requests are resent in batches of
    ``batch_size`` that are bisected on failure, so only requests that fail individually remain stored.
    A request whose response already landed during an interrupted run is not resent.
    """
    batch_labeller = (
        labeller.batches if isinstance(labeller, ContextLabeller) else labeller
    )

    def build_labeller(**overrides: object) -> Labeller:
        configured = replace(
            batch_labeller, **{"order": (), "halve_failures": True, **overrides}
        )
        return (
            replace(labeller, batches=configured)
            if isinstance(labeller, ContextLabeller)
            else configured
        )

    with warehouse.run() as run:
        if run.has_data(FAILED_REQUESTS):
            matches_enricher = F.col("enricher").isin(
                build_labeller().name, build_labeller(order=STATEMENT_ORDER).name
            )
            failed = run.read(FAILED_REQUESTS).filter(matches_enricher)
            pending = materialize(
                filter_new_keys(failed, landing.index(ENRICHED), ENRICHED.indexed)
            ).drop("error")
            transient, non_transient = (
                pending.filter(condition).drop("is_passing")
                for condition in ("is_passing", "NOT is_passing")
            )
            answered = (
                build_labeller()
                .answered(transient)
                .unionByName(
                    build_labeller(batch_size=batch_size).answered(non_transient)
                )
            )
            _store_results(run, answered, landing, was_retried=True)


def outcomes(
    warehouse: Warehouse,
    labeller: Labeller,
    landing: LandingArea,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return one result row per request sent to the labeller, optionally filtered to ``requests``.

    Successful requests have a label, the full ``answer`` and ``was_retried``; failed requests have an ``error``.
    """
    matches_enricher = F.col("enricher") == labeller.name
    landed = landing.read(
        ENRICHED, deliveries=landing.deliveries_with(ENRICHED, matches_enricher)
    )
    results = _align_and_union(
        _OUTCOME_COLUMNS, landed, warehouse.read(FAILED_REQUESTS)
    ).filter(matches_enricher)
    return (
        results
        if requests is None
        else results.join(with_request_ids(requests), "request_id", "left_semi")
    )


def store_failures(run: WarehouseTransaction, answered: DataFrame) -> None:
    """Upsert the full requests from failed batches, along with their errors."""
    run.upsert(
        FAILED_REQUESTS,
        _add_missing_columns(
            answered.filter("error IS NOT NULL"), FAILED_REQUESTS.columns
        ),
    )


def _store_results(
    run: WarehouseTransaction,
    answered: DataFrame,
    landing: LandingArea,
    was_retried: bool,
) -> None:
    """Land the responses and store the failures. A stored failure is deleted only after its response has landed."""
    answered = materialize(answered)
    landing_columns = {
        "kind": F.lit("enriched"),
        "fetched_at": time_literal(run.clock),
        "was_retried": F.lit(was_retried),
        "answer": F.parse_json("answer"),
    }
    enriched = _add_missing_columns(
        with_labels(answered.filter("error IS NULL")).withColumns(landing_columns),
        ENRICHED.columns,
    )

    def land_responses() -> None:
        if not enriched.isEmpty():
            landing.land(ENRICHED, enriched, are_stored=True)

    run_concurrently(
        landing.spark, [land_responses, partial(store_failures, run, answered)]
    )
    if run.has_data(FAILED_REQUESTS):
        landed_keys = landing.index(ENRICHED).select(*ENRICHED.indexed)
        run.remove(
            FAILED_REQUESTS,
            prune_stored(landed_keys, run.read(FAILED_REQUESTS), ENRICHED.indexed),
        )


def _add_missing_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add any of ``columns`` missing from ``df`` as typed nulls."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in columns.items()
        if name not in df.columns
    )
    return df.selectExpr("*", *null_exprs)


def _align_and_union(columns: dict[str, str], *dfs: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_add_missing_columns(df, columns).select(*columns) for df in dfs),
    )
