"""Plans for labelling statement lines and analysing merchants and labelling rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.analytics import merchants
from bankloom.functions.money import total
from bankloom.jobs import enrichment
from bankloom.operators.enrichers import Enricher, Label
from bankloom.operators.labelling import (
    REQUEST_FIELDS,
    ByJoin,
    BatchLabeller,
    Labeller,
    build_rule_enricher,
)
from bankloom.plans.support import PlanOutput, read_current_transactions
from bankloom.scratch import materialize, new_scratch_path
from bankloom.sources.inbox import Inbox
from bankloom.sources.landing import filter_files_by_kind
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.statement_files import scan_statement_files


def _enrich(
    prepared: enrichment.PreparedRequests, labeller: Labeller, target: PlanOutput
) -> DataFrame:
    return enrichment.enrich(target.warehouse, prepared, labeller, target.landing)


def _build_labeller(
    enricher: Enricher | None, rules: DataFrame, join_rules: bool
) -> Labeller:
    """Build a labeller from ``enricher``, falling back to ``rules``.

    Set ``join_rules`` to apply the rules with a join when there may be too many for an in-memory enricher.
    """
    return (
        ByJoin(rules)
        if join_rules and not enricher
        else BatchLabeller(enricher or build_rule_enricher(rules))
    )


def enrich_statement_table(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher | None = None,
    join_rules: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Label complete statement table rows using an enricher or the merchant rules, and write to the landing zone."""
    prepared = enrichment.build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    )
    labeller = _build_labeller(
        enricher, read_raw(spark, data_dir, "merchant_rules"), join_rules
    )
    labelled = _enrich(prepared, labeller, PlanOutput(spark, output))
    return labelled.select(
        "id", "description", "amount", "iso_currency_code", "direction", *Label._fields
    )


def enrich_statement_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher | None = None,
    join_rules: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Label valid rows of landed statement files using an enricher or the merchant rules, and write the results."""
    prepared = enrichment.build_requests_from_files(
        read_raw(spark, data_dir, "landed_files")
    )
    labeller = _build_labeller(
        enricher, read_raw(spark, data_dir, "merchant_rules"), join_rules
    )
    return _enrich(prepared, labeller, PlanOutput(spark, output)).select(
        "file_path", *REQUEST_FIELDS, *Label._fields
    )


def enrich_statement_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher | None = None,
    join_rules: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Label the statement files in a directory, streaming their rows to support files of any size."""
    inbox = Inbox(spark, new_scratch_path(spark, "statements"))
    inbox.deliver(
        filter_files_by_kind(read_raw(spark, data_dir, "landed_files"), "statement")
    )
    prepared = enrichment.build_requests_from_rows(
        scan_statement_files(inbox.files(), inbox.root, names="*")
    )
    labeller = _build_labeller(
        enricher, read_raw(spark, data_dir, "merchant_rules"), join_rules
    )
    return _enrich(prepared, labeller, PlanOutput(spark, output)).select(
        "file_path", *REQUEST_FIELDS, *Label._fields
    )


def relabel_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    old_rules: str = "merchant_name IS NOT NULL",
    new_rules: str = "category_id IS NOT NULL",
    old_enricher: Enricher | None = None,
    enricher: Enricher | None = None,
    join_rules: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Label the statements with the old and new rule sets, store both results and return the differences.

    Each rule set is a SQL filter on the merchant rules and can be overridden with an enricher.
    """
    target = PlanOutput(spark, output)
    rules = read_raw(spark, data_dir, "merchant_rules")
    prepared = enrichment.build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    )
    old_labels = _enrich(
        prepared,
        _build_labeller(old_enricher, rules.filter(old_rules), join_rules),
        target,
    )
    new_labels = _enrich(
        prepared, _build_labeller(enricher, rules.filter(new_rules), join_rules), target
    )
    return merchants.compare_labels(old_labels, new_labels)


def enrich_failed_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher = enrichment.check_descriptions,
    output: str | None = None,
) -> DataFrame:
    """Send the statements to an enricher in consecutive batches of 100 and report which batches failed."""
    prepared = enrichment.build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    )
    labelled = _enrich(
        prepared,
        enrichment.batch_in_statement_order(BatchLabeller(enricher)),
        PlanOutput(spark, output),
    )
    return labelled.groupBy("batch_no").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min(transaction_id) AS first_id"),
        F.expr("max(transaction_id) AS last_id"),
        total("amount").alias("total_amount"),
        F.expr("any(error IS NOT NULL OR was_retried) AS failed"),
        F.expr("count_if(NOT was_retried) AS n_enriched"),
    )


def retry_failed_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher | None = None,
    output: str | None = None,
) -> DataFrame:
    """Enrich the statements in batches of 100, then retry the stored failures until only invalid rows remain."""
    target = PlanOutput(spark, output)
    rules = read_raw(spark, data_dir, "merchant_rules")
    enricher = enricher or partial(
        enrichment.check_descriptions, then=build_rule_enricher(rules)
    )
    labeller = enrichment.batch_in_statement_order(BatchLabeller(enricher))
    prepared = enrichment.build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    )
    _enrich(prepared, labeller, target)
    enrichment.retry_failed(target.warehouse, labeller, target.landing)
    return enrichment.outcomes(
        target.warehouse, labeller, target.landing, prepared.requests
    ).selectExpr(
        "transaction_id",
        "description",
        "amount",
        "direction",
        "batch_no",
        "CASE WHEN error IS NOT NULL THEN 'failed' WHEN was_retried THEN 'recovered' ELSE 'enriched' END AS status",
        *Label._fields,
    )


def land_enricher_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    enricher: Enricher = enrichment.repeat_known_answers,
    output: str | None = None,
) -> DataFrame:
    """Store the full enricher response for each statement line, then extract merchant, location and counterparties."""
    prepared = enrichment.build_requests_from_table(
        read_raw(spark, data_dir, "card_statements")
    )
    labeller = enrichment.with_known_answers(
        read_raw(spark, data_dir, "fetched_transactions"), enricher
    )
    return merchants.extract_enrichment_details(
        _enrich(prepared, labeller, PlanOutput(spark, output))
    )


def enrich_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the merchant rules to current transactions that have no merchant name from the provider."""
    missing_merchant_df = read_current_transactions(spark, data_dir).filter(
        "merchant_name IS NULL AND name IS NOT NULL"
    )
    requests = materialize(
        missing_merchant_df.selectExpr("transaction_id", "name AS description")
    )
    labelled = ByJoin(read_raw(spark, data_dir, "merchant_rules"))(requests)
    return labelled.select("transaction_id", "description", *Label._fields)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which merchant rules match, are applied or are always shadowed, and count the unlabelled lines."""
    statements = read_raw(spark, data_dir, "card_statements")
    rules = read_raw(spark, data_dir, "merchant_rules")
    return merchants.count_rule_usage(statements, rules)


def frequent_descriptions(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent statement descriptions as candidates for new rules."""
    frequent_df = merchants.find_frequent_descriptions(
        read_raw(spark, data_dir, "card_statements"), min_share
    )
    return frequent_df.withColumnRenamed("n_lines", "approx_count")


def fuzzy_payee_match(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy-match statement descriptions containing typos or extra text to the provider's merchant names."""
    statements = read_raw(spark, data_dir, "card_statements")
    return merchants.find_similar_payees(
        statements, read_raw(spark, data_dir, "fetched_transactions"), threshold
    )


def merchant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the aliases of merchants whose name or entity ID has changed."""
    return merchants.cluster_merchant_aliases(
        read_raw(spark, data_dir, "fetched_transactions")
    )
