"""Check that plans with a SQL equivalent return exactly the same rows as that SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankloom.llm import plans
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support.frames import assert_same_rows, read_raw_rows


@pytest.mark.parametrize(
    "plan", [plans.exact_duplicates, plans.repeated_lines, plans.shingle_components]
)
def test_plan_matches_reference_sql(spark, data_dirs, tmp_path, plan):
    sample_rows = read_raw_rows(data_dirs["sf0.01"], "documents")
    edge_case_rows = [
        {"doc_id": -index, "text": text} for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_rows = [{"text": row["text"]} for row in sample_rows[:50]]
    documents = pa.Table.from_pylist(
        [*sample_rows, *sample_rows[:20], *edge_case_rows, *null_id_rows]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = (
            connection.sql(plans.read_plan_sql(plan.__name__))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(plan(spark, str(tmp_path)), expected)
