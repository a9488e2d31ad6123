"""Enrichment plan results are unaffected by other plans writing to the same output directory."""

from bankloom.plans import enriching
from bankloom.plans.support import load_sql_specifications
from tests.support.frames import assert_same_rows, run_sql

PLANS = (
    enriching.enrich_statement_table,
    enriching.enrich_failed_batches,
    enriching.retry_failed_batches,
    enriching.relabel_statements,
    enriching.land_enricher_answers,
)


def test_enrichment_plans_match_sql_with_shared_output(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    specifications = load_sql_specifications()
    enriching.enrich_statement_csv(spark, data_dir, output=str(tmp_path))
    for plan in (*PLANS, *PLANS[:-1]):
        assert_same_rows(
            plan(spark, data_dir, output=str(tmp_path)),
            run_sql(data_dir, specifications[plan.__name__]),
        )
