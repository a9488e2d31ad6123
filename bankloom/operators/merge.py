"""Merge strategies for keys that are already stored: replace and archive, overwrite, or keep the first version.

Each function returns only the rows to write. Stored rows are looked up by joining to the
incoming keys, so a small batch scans a large table without shuffling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.input_size import is_small_input
from bankloom.operators.key_filters import KeyFilter
from bankloom.operators.normalize import unnest
from bankloom.operators.sequences import SkewAwareWindow
from bankloom.operators.versions import first_per_key
from bankloom.schema.raw import FETCH_ORDER
from bankloom.scratch import materialize


def materialize_join_keys(keys: DataFrame, table: DataFrame) -> DataFrame:
    """Materialize ``keys`` if the table they will be joined to is large.

    Spark then knows their size at planning time and can broadcast a small key set instead of shuffling the table.
    """
    return keys if is_small_input(table) else materialize(keys)


def semi_join_stored(
    stored: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``rows``."""
    return stored.join(
        materialize_join_keys(rows.select(*key).distinct(), stored),
        list(key),
        "left_semi",
    )


def prune_stored(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prune a large stored table to the keys in ``rows``. A small table is returned unchanged."""
    return (
        stored
        if is_small_input(stored)
        else materialize(semi_join_stored(stored, rows, key))
    )


def filter_new_keys(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not stored yet."""
    return rows.join(
        prune_stored(stored.select(*key), rows, key), list(key), "left_anti"
    )


def deduplicate_new_records(
    records: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first version of each non-null key that is not stored yet."""
    return first_per_key(
        filter_new_keys(records.dropna(subset=list(key)), stored, key), key, order
    )


def overwrite(records: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows to upsert: the most recently fetched version of each incoming key, with its earliest ``created_at``.

    The ``stored`` rows for those keys are ranked with the incoming ones, so replays and late-arriving fetches are safe.
    """
    incoming = records.selectExpr(
        "*", "fetched_at AS created_at", "fetched_at AS updated_at"
    )
    versions = incoming.select(stored.columns).unionByName(stored)
    value_cols = ", ".join(
        f"`{name}`" for name in stored.columns if name not in (*key, "created_at")
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.expr(
                f"max_by(struct({value_cols}), struct(updated_at, fetch_id, row_pos)) AS winner"
            ),
            F.expr("min(created_at) AS created_at"),
        )
        .select(*key, "created_at", "winner.*")
    )


def tag_versions(
    records: DataFrame, key: Sequence[str], order: Sequence[str] = FETCH_ORDER
) -> DataFrame:
    """Deduplicate versions and set ``is_current`` on the latest one per key, even if its values are unchanged.

    ``source_fetch_id`` is the fetch that produced the version. ``file_import_id`` is the same fetch for the
    current version, and the superseding fetch for older versions.
    """
    versions = SkewAwareWindow.of(records, key, order, drop_copies=True).with_next(
        "_next", F.col("fetch_id")
    )
    return versions.rows.selectExpr(
        "* EXCEPT (_next)",
        "_next IS NULL AS is_current",
        "fetch_id AS source_fetch_id",
        "coalesce(_next, fetch_id) AS file_import_id",
    )


def tag_wide_versions(
    records: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like ``tag_versions``, for rows that are expensive to shuffle: single-version keys are tagged without a shuffle."""
    if is_small_input(records):
        return tag_versions(records, key, order)
    key_hash = F.xxhash64(*key)
    duplicate_hashes = materialize(
        records.groupBy(key_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    maybe_duplicate = KeyFilter.of(duplicate_hashes, "hash").passes(key_hash)
    tags = (
        "true AS is_current",
        "fetch_id AS source_fetch_id",
        "fetch_id AS file_import_id",
    )
    single_versions = records.filter(~maybe_duplicate).selectExpr("*", *tags)
    return tag_versions(records.filter(maybe_duplicate), key, order).unionByName(
        single_versions
    )


def explode_children(
    versions: DataFrame, key: Sequence[str], children_col: str, *kept: str
) -> DataFrame:
    """Explode the child records of tagged versions, copying each parent's tags to its children.

    Children stay nested until the parent's version is resolved, so an empty list can replace a non-empty one.
    """
    return unnest(
        versions,
        children_col,
        "child_pos",
        *key,
        "source_fetch_id",
        "row_pos",
        "file_import_id",
        *kept,
    )


def find_superseding_imports(
    records: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the import of each key's first incoming version, which supersedes the stored row."""
    return first_per_key(records, key, order).selectExpr(
        *key, "fetch_id AS file_import_id"
    )


def split_superseded(
    stored: DataFrame, superseding: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into retained and superseded rows.

    Superseded rows take their ``file_import_id`` from ``superseding``, which should already be materialized.
    In a large table, only rows that may be superseded are shuffled, and only once. The rest keep their clustering.
    """
    key = list(key)
    if is_small_input(stored):
        return stored.join(superseding, key, "left_anti"), stored.drop(
            "file_import_id"
        ).join(superseding, key)
    key_hash = F.xxhash64(*key)
    maybe_superseded = KeyFilter.of(
        superseding.select(key_hash.alias("hash")), "hash"
    ).passes(key_hash)
    successors = superseding.selectExpr(*key, "struct(file_import_id) AS _next")
    candidates = materialize(
        stored.filter(maybe_superseded).join(successors, key, "left")
    )
    retained = stored.filter(~maybe_superseded).unionByName(
        candidates.filter("_next IS NULL").drop("_next")
    )
    superseded = candidates.filter("_next IS NOT NULL").withColumn(
        "file_import_id", F.col("_next.file_import_id")
    )
    return retained, superseded.drop("_next")
