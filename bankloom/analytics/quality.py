"""Key, referential integrity and row count checks. Parquet enforces no constraints, so they run as queries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.functions.money import total
from bankloom.operators.versions import top_n_per_key
from bankloom.schema.tables import Table


class KeyUsage(NamedTuple):
    """A SQL expression ``value`` used as a key of ``domain``: foreign if ``relation`` is set, otherwise primary."""

    domain: str
    value: str
    relation: str | None = None


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _count_key_usages(
    table_usages: Iterable[tuple[DataFrame, Sequence[KeyUsage]]],
) -> DataFrame:
    """Count each key's occurrences per relation (``n``) and as a primary key (``n_owners``), in one scan per table."""

    def to_struct_sql(usage: KeyUsage) -> str:
        relation = f"'{usage.relation}'" if usage.relation else "CAST(NULL AS STRING)"
        return f"struct('{usage.domain}' AS domain, CAST({usage.value} AS STRING) AS key, {relation} AS relation)"

    key_dfs = (
        df.selectExpr(f"inline(array({', '.join(map(to_struct_sql, usages))}))")
        for df, usages in table_usages
        if usages
    )
    counts = (
        _union_all(key_dfs)
        .filter("key IS NOT NULL")
        .groupBy("domain", "key", "relation")
        .count()
    )
    primary_key_count = F.sum(F.expr("IF(relation IS NULL, n, 0)")).over(
        Window.partitionBy("domain", "key")
    )
    return counts.withColumnRenamed("count", "n").withColumn(
        "n_owners", primary_key_count
    )


def find_dangling_references(
    table_usages: Iterable[tuple[DataFrame, Sequence[KeyUsage]]],
) -> DataFrame:
    """Return foreign key values that have no parent row, with their reference counts."""
    return (
        _count_key_usages(table_usages)
        .filter("n_owners = 0")
        .selectExpr("relation", "key AS missing_key", "n AS n_references")
    )


def find_constraint_violations(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return all unique key and foreign key violations. The input must include each table's parent tables."""

    def build_key_sql(columns: Sequence[str]) -> str:
        return (
            columns[0]
            if len(columns) == 1
            else f"to_json(array({', '.join(f'string({c})' for c in columns)}))"
        )

    def get_key_usages(table: Table) -> list[KeyUsage]:
        primary_keys = (
            [KeyUsage(table.name, build_key_sql(table.key))] if table.key else []
        )
        return primary_keys + [
            KeyUsage(
                reference.parent.name,
                build_key_sql(reference.columns),
                f"{table.name}({', '.join(reference.columns)})",
            )
            for reference in table.references
        ]

    return (
        _count_key_usages(
            (df, get_key_usages(table)) for table, df in table_dfs.items()
        )
        .filter("n_owners = 0 OR relation IS NULL AND n > 1")
        .selectExpr(
            "coalesce(relation || ' references ', 'unique key of ') || domain AS rule",
            "key AS key_value",
            "n AS n_rows",
        )
    )


def find_duplicate_keys(table_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys that are duplicated within a fetch, per table.

    Each DataFrame has three columns: the fetch ID, the key, and a fingerprint shared only by exact duplicates.
    """
    all_keys = _union_all(
        df.toDF("fetch_id", "key", "identity").selectExpr(
            f"'{name}' AS table_name",
            "bigint(fetch_id)",
            "string(key) AS key_value",
            "string(identity)",
        )
        for name, df in table_dfs.items()
    )
    return (
        all_keys.filter("key_value IS NOT NULL")
        .groupBy("table_name", "fetch_id", "key_value")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT identity) AS n_distinct_rows"),
        )
        .filter("n_rows > 1")
    )


def preview_keys(previews: Mapping[str, tuple[DataFrame, int]]) -> DataFrame:
    """Return each table's ``n`` smallest keys and distinct key count, given a ``(keys, n)`` pair per table."""
    keys = _union_all(
        keys.toDF("row_key").selectExpr(
            f"'{name}' AS table_name", f"{n} AS n_shown", "row_key"
        )
        for name, (keys, n) in previews.items()
    )
    keys = keys.filter("row_key IS NOT NULL").distinct()
    key_counts = keys.groupBy("table_name").agg(F.expr("count(*) AS n_rows"))
    max_rows = max(n for _, n in previews.values())
    top_keys = top_n_per_key(
        keys, ["table_name"], ["row_key"], max_rows, "row_no"
    ).filter("row_no <= n_shown")
    return top_keys.join(key_counts, "table_name").select(
        "table_name", "row_no", "row_key", "n_rows"
    )


def count_table_rows(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return _union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS n_rows")
        for table, df in table_dfs.items()
    )


def with_row_counts(
    df: DataFrame, join_keys: Sequence[str], **related: DataFrame
) -> DataFrame:
    """Add one column per keyword argument, counting that DataFrame's rows that match on ``join_keys``."""
    counts = (
        _union_all(
            related_df.selectExpr(*join_keys, f"'{name}' AS source")
            for name, related_df in related.items()
        )
        .groupBy(*join_keys)
        .agg(*(F.expr(f"count_if(source = '{name}') AS {name}") for name in related))
    )
    return df.join(counts, list(join_keys), "left").fillna(0, list(related))


def compute_statement_totals(statements: DataFrame) -> DataFrame:
    """Compute control totals per account, used to check a copy of the statement table for data loss."""
    return statements.groupBy("account_id").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(transaction_id IS NULL) AS n_null_ids"),
        F.expr("count(DISTINCT payeee) AS n_payees"),
        total("amount").alias("total_amount"),
        F.expr("min(posted_date) AS first_date"),
        F.expr("max(posted_date) AS last_date"),
    )
