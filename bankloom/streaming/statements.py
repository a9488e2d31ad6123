"""Label statement lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bankloom.jobs.enrichment import (
    build_requests_from_table,
    store_failures,
    with_request_ids,
)
from bankloom.operators.labelling import Labeller
from bankloom.schema.tables import MONEY, REJECTED_STATEMENTS, Table
from bankloom.scratch import materialize
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse
from bankloom.streaming.runner import deduplicate_stream, start_stream

ENRICHED_STATEMENTS = Table(
    "enriched_statements",
    {
        "transaction_id": "BIGINT",
        "description": "STRING",
        "amount": MONEY,
        "direction": "STRING",
        "rule_id": "BIGINT",
        "merchant_name": "STRING",
        "category_id": "STRING",
    },
    key=("transaction_id", "description", "amount", "direction"),
)

_STATEMENT_LINE_COLUMNS = ("transaction_id", "payeee", "amount")


def start_enrichment(
    statements: DataFrame,
    warehouse: Warehouse,
    labeller: Labeller,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct line to ``enriched_statements`` once, and quarantine incomplete ones."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in _STATEMENT_LINE_COLUMNS
    )
    # Null out non-key columns on complete lines so deduplication ignores them. Quarantined lines still need them.
    masked_cols = {
        name: F.expr(f"IF({is_complete}, NULL, {name})")
        for name in statements.columns
        if name not in _STATEMENT_LINE_COLUMNS
    }

    def apply_batch(run: WarehouseTransaction, batch: DataFrame) -> None:
        prepared = build_requests_from_table(materialize(batch))
        requests_df = with_request_ids(prepared.requests, are_distinct=True)
        labelled_df = materialize(labeller(requests_df)).withColumn(
            "enricher", F.lit(labeller.name)
        )
        run.append(ENRICHED_STATEMENTS, labelled_df.filter("error IS NULL"))
        store_failures(run, labelled_df)
        run.append(REJECTED_STATEMENTS, prepared.rejects)

    deduplicated_df = deduplicate_stream(statements.withColumns(masked_cols))
    return start_stream(
        deduplicated_df, warehouse, ENRICHED_STATEMENTS.name, apply_batch, interval
    )
