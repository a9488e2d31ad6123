"""Build small DataFrames and compare results regardless of row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankloom.schema.raw import RAW_TABLES
from bankloom.schema.shapes import to_ddl


def arrow_schema(table_name):
    return to_arrow_schema(StructType.fromDDL(to_ddl(RAW_TABLES[table_name])))


def make_raw_dataframe(spark, table_name, rows):
    """Build a DataFrame from dicts using a raw table's schema. Missing fields are null."""
    table = pa.Table.from_pylist(rows, arrow_schema(table_name))
    return spark.createDataFrame(table, to_ddl(RAW_TABLES[table_name]))


def read_raw_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows):
    return Counter(
        map(
            _normalize_value,
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {sorted(extra, key=str)[:2]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=str)[:2]}"
    )


def snapshot_warehouse(warehouse):
    """Return the rows of every non-empty warehouse table, for checking that a run changed nothing."""
    rows_by_table = {
        name: to_multiset(warehouse.read(table))
        for name, table in warehouse.tables().items()
    }
    return {name: rows for name, rows in rows_by_table.items() if rows}
