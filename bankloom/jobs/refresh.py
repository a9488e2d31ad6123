"""Fetch provider responses into the landing area, then load them in the same run or a later one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions.file_names import snapshot_name
from bankloom.functions.times import time_literal
from bankloom.jobs.imports import (
    REPORT_KIND,
    ValidationResult,
    register_snapshots,
    check,
)
from bankloom.jobs.ledger import read_all_imports
from bankloom.jobs.loaders import LOADERS
from bankloom.operators.documents import TOO_LARGE, corruption_reason, parse_documents
from bankloom.operators.logins import linked, without_token
from bankloom.operators.merge import semi_join_stored, filter_new_keys
from bankloom.schema import tables
from bankloom.scratch import temporary_scratch
from bankloom.sources.provider import FETCH_KEY, PAGED_KIND, Provider
from bankloom.sources.snapshots import Feed, LandingArea
from bankloom.sources.warehouse import WarehouseTransaction, Warehouse

REFRESHED_KINDS = ("accounts", "transactions", "liabilities")
LOGIN_KINDS = (*REFRESHED_KINDS, "recurring_transactions", "asset_report")


@dataclass(frozen=True, eq=False)
class ReplyFeed(Feed):
    """A feed of provider responses. ``paged_kinds`` lists the kinds fetched with pagination."""

    paged_kinds: tuple[str, ...]


# One line per API call. A failed call in a paginated fetch ends its snapshot, even an empty one. Other
# failed calls produce no snapshot and are recorded under the FAILED_CALLS kind.
REPLIES = ReplyFeed(
    "replies",
    {
        "token_id": "BIGINT",
        "asked_kind": "STRING",
        "page_offset": "INT",
        "n_waits": "BIGINT",
        "error_code": "STRING",
        "body": "STRING",
    },
    order=("token_id", "page_offset"),
    indexed=(
        "token_id",
        "kind",
        "fetched_at",
        "bank",
        "asked_kind",
        "page_offset",
        "error_code",
    ),
    paged_kinds=(PAGED_KIND,),
)
FAILED_CALLS = "failed_calls"

# File names are not unique: two logins at the same bank can be fetched in the same second.
IMPORT_KEY = "concat_ws('/', 'provider', token_id, kind, fetched_at)"
# The login's token_id for imports fetched from the provider; null for all other imports.
TOKEN_ID_FROM_IMPORT_KEY = r"try_cast(regexp_extract(import_key, r'^provider/(-?[0-9]+)/[a-z_]+/[0-9 :.-]+\z', 1) AS BIGINT)"


def schedule_all(
    logins: DataFrame, run_at: datetime, kinds: Sequence[str] = REFRESHED_KINDS
) -> DataFrame:
    """Build a schedule with one fetch per login and kind."""
    return logins.select(
        "token_id",
        F.explode(F.lit(list(kinds))).alias("kind"),
        time_literal(run_at).alias("run_at"),
    )


def fetch_and_land(
    provider: Provider,
    logins: DataFrame,
    schedule: DataFrame,
    landing: LandingArea,
    feed: ReplyFeed = REPLIES,
) -> None:
    """Run the scheduled fetches for logins that have a token, and land the raw responses.

    Responses are written directly to the landing area, which holds the only copy. A failed fetch does not
    affect the others, and any pages it received are kept. Fetches that already have a landed snapshot are
    skipped; those that failed without one are retried.
    """
    fetches = schedule.select(*FETCH_KEY).join(linked(logins), "token_id")
    attempted = (
        _with_fetch_columns(landing.index(feed))
        .groupBy(*FETCH_KEY)
        .agg(F.expr("any(is_snapshot) AS has_snapshot"))
    )
    pending = fetches.join(attempted, list(FETCH_KEY), "left").filter(
        "has_snapshot IS NOT TRUE"
    )
    with temporary_scratch(landing.spark):
        requests = pending.selectExpr(
            *FETCH_KEY, "access_token", "bank_name AS bank", "has_snapshot"
        )
        responses = provider.answer(requests, feed.paged_kinds).withColumn(
            "is_paged", F.col("kind").isin(*feed.paged_kinds)
        )
        # Drop repeated failures, which are already recorded.
        landing_rows = responses.filter(
            "has_snapshot IS NULL OR error_code IS NULL"
        ).selectExpr(
            "* EXCEPT (kind)",
            f"IF(error_code IS NULL OR is_paged, kind, '{FAILED_CALLS}') AS kind",
            "kind AS asked_kind",
            "run_at AS fetched_at",
        )
        landing.land(feed, landing_rows)


def report_failures(
    run: WarehouseTransaction,
    landing: LandingArea,
    logins: DataFrame | None = None,
    feed: Feed = REPLIES,
) -> None:
    """Record the failed calls in the landing index and the logins skipped for having no token."""
    failed = _with_fetch_columns(landing.index(feed)).filter("error_code IS NOT NULL")
    run.append(
        tables.FAILED_FETCHES,
        filter_new_keys(failed, run.read(tables.FAILED_FETCHES), FETCH_KEY),
    )
    if logins is not None:
        run.overwrite(tables.SKIPPED_LOGINS, without_token(logins))


def import_landed(
    warehouse: Warehouse,
    landing: LandingArea,
    kinds: Sequence[str] = LOGIN_KINDS,
    clock: datetime | None = None,
    logins: DataFrame | None = None,
) -> None:
    """Load landed snapshots of the given kinds that were never loaded or rejected, and report failures.

    Accounts are committed first. Kinds without tables, such as investments, stay in the landing area.
    Deleted or undone imports are not reloaded.
    """
    with warehouse.run(clock) as run:
        report_failures(run, landing, logins)
        if "accounts" in kinds:
            _load_landed(run, landing, ["accounts"])
    if remaining_kinds := [
        kind for kind in kinds if kind in LOADERS and kind != "accounts"
    ]:
        with warehouse.run(clock) as run:
            _load_landed(run, landing, remaining_kinds)


def refresh_banks(
    warehouse: Warehouse,
    provider: Provider,
    logins: DataFrame,
    schedule: DataFrame,
    landing: LandingArea,
    kinds: Sequence[str] = REFRESHED_KINDS,
    clock: datetime | None = None,
) -> None:
    """Run, land and load the scheduled fetches of the given kinds. An interrupted refresh resumes from landed data."""
    fetch_and_land(
        provider, logins, schedule.filter(F.col("kind").isin(*kinds)), landing
    )
    import_landed(warehouse, landing, kinds, clock, logins)


def _with_fetch_columns(index: DataFrame) -> DataFrame:
    return index.selectExpr(
        "* EXCEPT (kind)",
        f"kind != '{FAILED_CALLS}' AS is_snapshot",
        "asked_kind AS kind",
        "fetched_at AS run_at",
    )


def _load_landed(
    run: WarehouseTransaction, landing: LandingArea, kinds: Sequence[str]
) -> None:
    """Validate and load snapshots ordered by fetch time, then login. Only deliveries with new snapshots are read."""
    kind_filter = F.col("kind").isin(*kinds)
    deliveries = landing.deliveries(REPLIES)
    if len(deliveries) > 1:
        processed = (
            read_all_imports(run)
            .select("file_path")
            .union(run.read(tables.REJECTED_FILES).select("file_path"))
        )
        landed = (
            landing.index(REPLIES)
            .filter(kind_filter)
            .withColumn("file_path", F.expr(IMPORT_KEY))
        )
        deliveries = [
            row[0]
            for row in filter_new_keys(landed, processed, ["file_path"])
            .select("delivery")
            .distinct()
            .collect()
        ]
    if deliveries:
        responses = landing.read(REPLIES, deliveries=deliveries).filter(kind_filter)
        register_snapshots(
            run, _validate_replies(responses, kinds), ["fetched_at", "token_id", "kind"]
        ).load(run)


def check_landed(
    landing: LandingArea, wanted: DataFrame, kinds: Sequence[str]
) -> ValidationResult:
    """Parse and validate the landed snapshots whose ``file_path`` appears in ``wanted``."""
    index = landing.index(REPLIES).withColumn("file_path", F.expr(IMPORT_KEY))
    deliveries = [
        row[0]
        for row in semi_join_stored(index, wanted, ["file_path"])
        .select("delivery")
        .distinct()
        .collect()
    ]
    responses = landing.read(REPLIES, deliveries=deliveries).withColumn(
        "file_path", F.expr(IMPORT_KEY)
    )
    return _validate_replies(
        semi_join_stored(
            responses.filter(F.col("kind").isin(*kinds)), wanted, ["file_path"]
        ),
        kinds,
    )


def _validate_replies(responses: DataFrame, kinds: Sequence[str]) -> ValidationResult:
    """Parse landed responses and validate them with ``check``. Each page of a fetch remains a separate row."""
    snapshots = responses.withColumns(
        {
            **dict.fromkeys(("import_key", "file_path"), F.expr(IMPORT_KEY)),
            "file_name": snapshot_name(
                F.col("kind"), F.col("bank"), F.col("fetched_at")
            ),
            "landed_at": F.col("fetched_at"),
            "first_pos": F.col("page_offset"),
        }
    )
    is_page = F.col("kind") == PAGED_KIND
    is_report = F.col("kind") == REPORT_KIND
    page_records = F.expr(
        "IF(body IS NULL, array(), try_variant_get(document, '$.transactions', 'ARRAY<VARIANT>'))"
    )
    page_error = F.expr(
        f"IF(body IS NOT NULL AND document IS NULL, '{TOO_LARGE}', NULL)"
    )
    documents = parse_documents(snapshots.filter(~is_report)).withColumns(
        {
            "records": F.when(is_page, page_records).otherwise(F.col("records")),
            "problem": F.when(is_page, page_error).otherwise(corruption_reason()),
        }
    )
    return check(documents, snapshots.filter(is_report), kinds)
