"""Fetch the provider's category list, which is not tied to a login, and keep the categories table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankloom.functions.times import to_iso_json
from bankloom.jobs.fetched import checked_categories
from bankloom.jobs.loaders import LOADERS
from bankloom.operators.documents import parse_documents
from bankloom.operators.normalize import flatten_categories
from bankloom.operators.versions import latest
from bankloom.schema import documents, tables
from bankloom.schema.tables import TIMESTAMP_TYPE, Table
from bankloom.scratch import materialize
from bankloom.sources.provider import BAD_REPLY, Provider
from bankloom.sources.snapshots import Feed, LandingArea
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

KIND = "categories"
CATEGORY_LISTS = Feed(
    "category_lists",
    {"fetch_id": "BIGINT", "body": "STRING"},
    ("fetch_id",),
    ("fetch_id",),
)

_COUNT_COLUMNS = ("n_records", "n_added", "n_changed", "n_stored")
CATEGORY_RUNS = Table(
    "category_runs",
    {
        "fetch_id": "BIGINT",
        "run_at": TIMESTAMP_TYPE,
        "status": "STRING",
        **dict.fromkeys(_COUNT_COLUMNS, "BIGINT"),
    },
    key=("fetch_id",),
)

_CATEGORIES_EXPR = (
    f"try_variant_get(document, '$.categories', 'ARRAY<{documents.CATEGORY.sql}>')"
)
_STATE_EXPR = "struct(category_group, hierarchy_level1, hierarchy_level2, hierarchy_level3) AS state"


def fetch_categories(
    warehouse: Warehouse, provider: Provider, runs: DataFrame, landing: LandingArea
) -> None:
    """Fetch and land the category list for each row of ``runs`` (``fetch_id``, ``run_at``), and load it if valid.

    ``category_runs`` records each run's changes. A failed call lands nothing and is recorded in
    ``failed_fetches``. Runs whose list has already landed are not fetched again.
    """
    with warehouse.run() as run:
        _fetch_and_land(
            run,
            provider,
            runs.join(landing.index(CATEGORY_LISTS), "fetch_id", "left_anti"),
            landing,
        )
        new_lists = landing.read(CATEGORY_LISTS).join(
            run.read(CATEGORY_RUNS), "fetch_id", "left_anti"
        )
        exploded = parse_documents(new_lists).selectExpr(
            "fetch_id", "fetched_at", f"posexplode_outer({_CATEGORIES_EXPR})"
        )
        records = exploded.selectExpr(
            "fetch_id", "fetched_at", "pos AS row_pos", "col.*"
        )
        validated = checked_categories(
            records.withColumnRenamed("group", "category_group")
        )
        validated = materialize(
            validated.withColumn("reason", F.expr("IF(row_pos IS NULL, NULL, reason)"))
        )

        invalid = validated.filter("reason IS NOT NULL")
        record = to_iso_json(F.struct(*invalid.drop("reason").columns))
        run.append(
            tables.REJECTED_FETCHES,
            invalid.withColumns({"kind": F.lit(KIND), "record": record}),
        )
        valid = validated.filter("row_pos IS NOT NULL").join(
            invalid, "fetch_id", "left_anti"
        )
        LOADERS[KIND].load(run, valid, ["fetched_at", "fetch_id"])
        run.append(
            CATEGORY_RUNS,
            _compute_run_outcomes(validated, valid, run.read(tables.CATEGORIES)),
        )


def _fetch_and_land(
    run: WarehouseTransaction, provider: Provider, runs: DataFrame, landing: LandingArea
) -> None:
    null_login_exprs = (
        "CAST(NULL AS BIGINT) AS token_id",
        "CAST(NULL AS STRING) AS access_token",
    )
    responses = provider.answer(
        runs.selectExpr("fetch_id", "run_at", f"'{KIND}' AS kind", *null_login_exprs)
    )
    error_code = F.expr(
        f"coalesce(error_code, IF({_CATEGORIES_EXPR} IS NULL, '{BAD_REPLY}', NULL))"
    )
    results = materialize(
        parse_documents(responses)
        .withColumn("error_code", error_code)
        .drop("document", "records")
    )
    failed = results.filter("error_code IS NOT NULL").select(
        *tables.FAILED_FETCHES.columns
    )
    run.append(tables.FAILED_FETCHES, failed.subtract(run.read(tables.FAILED_FETCHES)))
    succeeded = results.filter("error_code IS NULL").selectExpr(
        "*", "run_at AS fetched_at", "CAST(NULL AS STRING) AS bank"
    )
    landing.land(CATEGORY_LISTS, succeeded)


def _compute_run_outcomes(
    validated: DataFrame, valid: DataFrame, existing: DataFrame
) -> DataFrame:
    """Compute each run's status and counts, comparing every category with its previous fetched or stored version."""
    versions = latest(flatten_categories(valid), ["fetch_id", "category_id"])
    history = versions.selectExpr(
        "fetch_id", "fetched_at", "category_id", _STATE_EXPR
    ).unionByName(
        existing.selectExpr("category_id", _STATE_EXPR), allowMissingColumns=True
    )
    category_window = Window.partitionBy("category_id").orderBy(
        "fetched_at", "fetch_id"
    )
    changes = (
        history.withColumn("before", F.lag("state").over(category_window))
        .groupBy("fetch_id")
        .agg(
            F.expr("count_if(before IS NULL) AS n_added"),
            F.expr("count_if(before != state) AS n_changed"),
        )
    )
    cumulative_added = F.sum("n_added").over(Window.orderBy("run_at", "fetch_id"))
    return (
        validated.groupBy("fetch_id", F.expr("fetched_at AS run_at"))
        .agg(
            F.expr("IF(count(reason) = 0, 'loaded', 'rejected') AS status"),
            F.expr("count(row_pos) AS n_records"),
        )
        .join(changes, "fetch_id", "left")
        .fillna(0, ["n_added", "n_changed"])
        .withColumn(
            "n_stored", cumulative_added + existing.selectExpr("count(*)").scalar()
        )
    )
