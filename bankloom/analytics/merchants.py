"""Entity resolution and enrichment reports for merchant names and statement descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.json_values import json_number, json_text
from bankloom.functions.text import lower_trim, keep_letters, strip_digits
from bankloom.operators.graphs import connected_components
from bankloom.operators.labelling import LABEL_COLUMNS, find_rule_matches
from bankloom.operators.lookup import lookup
from bankloom.operators.text_joins import similarity_join
from bankloom.operators.versions import first_per_key
from bankloom.schema.documents import COORDINATE_TYPE
from bankloom.scratch import materialize


def cluster_merchant_aliases(fetched_transactions: DataFrame) -> DataFrame:
    """Cluster merchant names that are connected through shared merchant entity ids."""
    name_entity_pairs = materialize(
        fetched_transactions.withColumn("merchant_key", lower_trim("merchant_name"))
        .selectExpr("merchant_key", "nullif(merchant_entity_id, '') AS entity")
        .filter("merchant_key != ''")
        .distinct()
    )
    members = materialize(
        connected_components(
            name_entity_pairs, "merchant_key", "entity"
        ).withColumnRenamed("component", "cluster_key")
    )
    sizes = (
        name_entity_pairs.join(members, "merchant_key")
        .groupBy("cluster_key")
        .agg(
            F.expr("count(DISTINCT merchant_key) AS n_names"),
            F.expr("count(DISTINCT entity) AS n_entities"),
        )
    )
    return lookup(members, sizes, ["cluster_key"]).select(
        "merchant_key", "cluster_key", "n_names", "n_entities"
    )


def find_similar_payees(
    statements: DataFrame, fetched_transactions: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Fuzzy match statement descriptions to merchant names by trigram similarity."""
    payees = statements.select(keep_letters("payeee").alias("payee_key"))
    merchants = fetched_transactions.select(
        keep_letters("merchant_name").alias("merchant_key")
    )
    return similarity_join(payees, merchants, threshold)


def find_frequent_descriptions(
    statements: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return descriptions that account for at least ``min_share`` of statement lines after stripping digits.

    Counts are exact. Partial aggregation within each partition makes frequent descriptions the cheapest to count.
    """
    counts = (
        statements.select(strip_digits("payeee").alias("description"))
        .filter("description != ''")
        .groupBy("description")
        .agg(F.expr("count(*) AS n_lines"))
    )
    min_lines = counts.selectExpr(f"sum(n_lines) * {min_share:.12f}").scalar()
    return counts.filter(F.col("n_lines") >= min_lines)


def count_rule_usage(statements: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the statement lines each rule matches and those where it takes precedence.

    Unmatched lines are counted in an extra row with a null ``rule_id``.
    """
    text_counts = (
        statements.filter("payeee IS NOT NULL")
        .groupBy(F.expr("lower(payeee) AS text"))
        .count()
    )
    matches = materialize(
        find_rule_matches(text_counts, "text", rules).select(
            "text", "count", "rule_id", "precedence"
        )
    )
    best_matches = first_per_key(matches, ["text"], ["precedence"]).select(
        "text", "rule_id"
    )
    count_dfs = [
        matches.selectExpr("rule_id", "count AS matched"),
        text_counts.join(best_matches, "text", "left").selectExpr(
            "rule_id", "count AS won"
        ),
        rules.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS rule_id"),
    ]
    usage = rules.select("rule_id")
    for count_df in count_dfs:
        usage = usage.unionByName(count_df, allowMissingColumns=True)
    return (
        usage.groupBy("rule_id")
        .agg(
            F.expr("coalesce(sum(matched), 0) AS n_matched"),
            F.expr("coalesce(sum(won), 0) AS n_won"),
        )
        .selectExpr(
            "rule_id",
            """CASE WHEN rule_id IS NULL THEN 'unmatched'
                    WHEN n_matched = 0 THEN 'unused'
                    WHEN n_won = 0 THEN 'shadowed'
                    ELSE 'active' END AS status""",
            "n_matched",
            "n_won",
        )
    )


def extract_enrichment_details(enriched: DataFrame) -> DataFrame:
    """Extract the merchant, location, category and counterparties from each landed request's enricher ``answer``."""
    counterparties = F.try_variant_get(
        "answer", "$.counterparties", "ARRAY<STRUCT<name: STRING>>"
    )
    names = F.array_compact(counterparties["name"])
    return enriched.select(
        "id",
        "description",
        "amount",
        "direction",
        json_text("answer", "$.merchant_name").alias("merchant_name"),
        json_text("answer", "$.website").alias("website"),
        json_text("answer", "$.location.city").alias("location_city"),
        json_number("answer", "$.location.lat", COORDINATE_TYPE.sql).alias(
            "location_lat"
        ),
        json_text("answer", "$.personal_finance_category.primary").alias(
            "personal_finance_category_primary"
        ),
        F.coalesce(F.array_size(counterparties), F.lit(0))
        .cast("BIGINT")
        .alias("n_counterparties"),
        F.when(F.array_size(names) > 0, F.array_join(names, ", ")).alias(
            "counterparty_names"
        ),
    )


def compare_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Compare each request's labels from two enrichers, classifying its rule as same, gained, lost or changed."""
    previous = old_labels.selectExpr(
        "request_id", *(f"{name} AS old_{name}" for name in LABEL_COLUMNS)
    )
    return new_labels.join(previous, "request_id", "left").selectExpr(
        *("id", "description", "amount", "direction"),
        *previous.drop("request_id").columns,
        *LABEL_COLUMNS,
        """CASE WHEN rule_id <=> old_rule_id THEN 'same' WHEN old_rule_id IS NULL THEN 'gained'
                WHEN rule_id IS NULL THEN 'lost' ELSE 'changed' END AS change""",
    )
