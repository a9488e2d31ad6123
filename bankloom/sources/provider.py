"""Fetch documents and pages from the bank data provider, either live or by replaying recorded replies.

A *fetch* is identified by login, kind and run time. A *call* requests one page of a fetch; unpaginated
kinds have a single page. Both providers share the pagination logic in ``_paginate_fetch``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from bankloom.functions.json_values import json_integer
from bankloom.functions.times import LOOK_BACK_DAYS, to_iso_json
from bankloom.operators.documents import is_well_formed, parse_documents
from bankloom.operators.input_size import repartition_if_needed
from bankloom.scratch import materialize
from bankloom.session import distribute_package

FETCH_KEY = ("token_id", "kind", "run_at")
_REPLY_KEY = (*FETCH_KEY, "page_offset", "attempt")
PAGED_KIND = "transactions"
PAGE_SIZE = 500
# For each kind that supports pagination, the JSON keys of the records array and the total record count.
PAGE_KEYS = {
    "transactions": ("transactions", "total_transactions"),
    "investments_transactions": (
        "investment_transactions",
        "total_investment_transactions",
    ),
}
# The recorded pages of a fetch are colocated in chunks of this many records.
RECORDS_PER_CHUNK = 100_000

RATE_LIMITED = "RATE_LIMIT_EXCEEDED"
NOT_READY = "PRODUCT_NOT_READY"
NO_REPLY = "NO_REPLY"
BAD_REPLY = "BAD_REPLY"
# A well-formed recorded page whose records cannot be counted because it exceeds the VARIANT size limit.
PAGE_TOO_LARGE = "PAGE_TOO_LARGE"

# The retryable error code for each kind. Kinds not listed here are never retried.
RETRYABLE_ERRORS = {
    "transactions": RATE_LIMITED,
    "liabilities": RATE_LIMITED,
    "recurring_transactions": RATE_LIMITED,
    "asset_report": NOT_READY,
}

_CALL_ARROW_SCHEMA = pa.schema(
    {
        "token_id": pa.int64(),
        "kind": pa.string(),
        "run_at": pa.timestamp("us"),
        "page_offset": pa.int32(),
        "n_waits": pa.int64(),
        "attempt": pa.int32(),
        "error_code": pa.string(),
        "n_records": pa.int32(),
        "declared_total": pa.int64(),
        "body": pa.string(),
    }
)
CALL_SCHEMA = from_arrow_schema(_CALL_ARROW_SCHEMA, prefer_timestamp_ntz=True)

Row = dict[str, Any]


class Provider(Protocol):
    def answer(
        self, fetches: DataFrame, paged_kinds: Sequence[str] = (PAGED_KIND,)
    ) -> DataFrame:
        """Run the fetches and return one ``CALL_SCHEMA`` row per call.

        ``fetches`` has one row per fetch, with its ``FETCH_KEY`` and the login's ``access_token``; any
        other columns are passed through to its calls. A failed call has an ``error_code`` and no ``body``,
        and ends its fetch. ``paged_kinds`` are paginated using the keys in ``PAGE_KEYS``.
        """


@dataclass(frozen=True)
class Request:
    """A request to a live client. ``access_token`` is the login's stored credential reference."""

    token_id: int
    access_token: str
    kind: str
    run_at: datetime
    start_date: date
    end_date: date
    page_offset: int
    page_size: int


class Reply(NamedTuple):
    """A live client's reply: a JSON body or the provider's error code."""

    body: str | None = None
    error_code: str | None = None


class _Attempt(NamedTuple):
    attempt: int | None
    error_code: str | None
    n_records: int | None = None
    declared_total: int | None = None
    body: str | None = None


def _paginate_fetch(
    fetch: Row, get_attempts: Callable[[int], Iterable[_Attempt]]
) -> Iterator[Row]:
    """Yield one call per page, skipping retryable errors, until a page fails, is empty or reaches the total."""
    retryable_error = RETRYABLE_ERRORS.get(fetch["kind"])
    offset = 0
    while True:
        result, n_retries = _Attempt(None, NO_REPLY), 0
        for attempt in get_attempts(offset):
            if retryable_error is None or attempt.error_code != retryable_error:
                result = attempt
                break
            n_retries += 1
        yield {**fetch, "page_offset": offset, "n_waits": n_retries, **result._asdict()}
        if result.error_code is not None or not result.n_records:
            return
        offset += result.n_records
        if offset >= result.declared_total:
            return


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    calls: Iterator[Row], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(calls, size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _get_passthrough_schema(fetches: DataFrame) -> StructType:
    return fetches.drop(*FETCH_KEY, "access_token").schema


@dataclass(frozen=True)
class LiveProvider:
    """Calls a client from the executors, ``concurrency`` fetches at a time.

    ``connect`` runs once per task and returns the client. Spark may retry a task, so requests
    must be idempotent. A client exception fails only the current fetch.
    """

    connect: Callable[[], Callable[[Request], Reply]]
    concurrency: int = 64
    page_size: int = PAGE_SIZE
    start_date: date | None = None
    end_date: date | None = None
    max_attempts: int = 30
    wait_seconds: float = 60.0

    def answer(
        self, fetches: DataFrame, paged_kinds: Sequence[str] = (PAGED_KIND,)
    ) -> DataFrame:
        distribute_package(fetches.sparkSession)
        schema = StructType([*CALL_SCHEMA, *_get_passthrough_schema(fetches)])
        partitioned = fetches.repartition(self.concurrency, *FETCH_KEY)
        return partitioned.mapInArrow(
            partial(self._fetch_all, to_arrow_schema(schema), paged_kinds), schema
        )

    def _fetch_all(
        self,
        schema: pa.Schema,
        paged_kinds: Sequence[str],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = self.connect()
        for fetch in _iter_rows(batches):
            get_attempts = partial(
                self._attempts, client, fetch, fetch["kind"] in paged_kinds
            )
            yield from _to_record_batches(
                _paginate_fetch(fetch, get_attempts), schema, size=16
            )

    def _attempts(
        self,
        client: Callable[[Request], Reply],
        fetch: Row,
        is_paged: bool,
        offset: int,
    ) -> Iterator[_Attempt]:
        end_date = self.end_date or fetch["run_at"].date()
        start_date = self.start_date or end_date - timedelta(days=LOOK_BACK_DAYS)
        login = fetch["token_id"], fetch["access_token"]
        request = Request(
            *login,
            fetch["kind"],
            fetch["run_at"],
            start_date,
            end_date,
            offset,
            self.page_size,
        )
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.wait_seconds)
            try:
                reply = client(request)
            except Exception as error:
                reply = Reply(error_code=f"CLIENT_ERROR:{type(error).__name__}")
            yield _parse_reply(
                PAGE_KEYS[request.kind] if is_paged else None, attempt, reply
            )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_reply(
    page_keys: tuple[str, str] | None, attempt: int, reply: Reply
) -> _Attempt:
    if reply.error_code is not None:
        return _Attempt(attempt, reply.error_code)
    try:
        document = json.loads(reply.body or "", parse_constant=_reject_json_constant)
    except ValueError:
        return _Attempt(attempt, BAD_REPLY)
    if page_keys is None:
        return _Attempt(attempt, None, body=reply.body)
    match isinstance(document, dict) and [document.get(key) for key in page_keys]:
        case [list(records), total] if type(total) is int:
            return _Attempt(attempt, None, len(records), total, reply.body)
    return _Attempt(attempt, BAD_REPLY)


@dataclass(frozen=True)
class RecordedProvider:
    """Replays a table of recorded replies to reproduce or audit past fetches without retry delays.

    Bodies are parsed in parallel and stay in the JVM. Pagination iterates over reply metadata in constant
    memory; unpaginated calls are resolved by aggregation. One shuffle then attaches the bodies to their calls.
    """

    replies: DataFrame

    def schedule(self) -> DataFrame:
        """Return the distinct fetch keys that have a recorded reply."""
        return self.replies.select(*FETCH_KEY).distinct()

    def answer(
        self, fetches: DataFrame, paged_kinds: Sequence[str] = (PAGED_KIND,)
    ) -> DataFrame:
        distribute_package(fetches.sparkSession)
        fetches = materialize(fetches.drop("access_token"))
        kinds, min_run_at = fetches.selectExpr(
            "collect_set(kind)", "string(min(run_at))"
        ).first()
        replies = self.replies.where(
            F.col("kind").isin(kinds) & (F.col("run_at") >= min_run_at)
        )
        parsed = _parse_recorded_replies(replies, paged_kinds)
        parsed = materialize(
            fetches.select(*FETCH_KEY).join(parsed, list(FETCH_KEY), "left")
        )
        is_paged = F.col("kind").isin(list(paged_kinds))
        pages = (
            parsed.where(is_paged)
            .repartition(*FETCH_KEY)
            .sortWithinPartitions(*_REPLY_KEY)
        )
        calls = pages.mapInArrow(_replay_fetches, CALL_SCHEMA).drop("body")
        calls = calls.unionByName(
            _resolve_unpaged_calls(parsed.where(~is_paged)), allowMissingColumns=True
        )
        calls_with_bodies = _attach_reply_bodies(
            calls.join(fetches, list(FETCH_KEY)), replies
        )
        return calls_with_bodies.select(
            *CALL_SCHEMA.names, *_get_passthrough_schema(fetches).names
        )


@dataclass(frozen=True)
class RecordedCategories:
    """Replays category list calls, building each body from the recorded rows with the same ``fetch_id``."""

    categories: DataFrame

    def schedule(self) -> DataFrame:
        return self.categories.groupBy("fetch_id").agg(
            F.expr("min(fetched_at) AS run_at")
        )

    def answer(self, fetches: DataFrame, paged_kinds: Sequence[str] = ()) -> DataFrame:
        entry = "struct(category_id, category_group AS group, hierarchy) AS entry"
        document = F.expr(
            f"struct(sort_array(collect_list(struct(row_pos, {entry}))).entry AS categories)"
        )
        entries = self.categories.dropDuplicates(["fetch_id", "row_pos"])
        bodies = entries.groupBy("fetch_id").agg(to_iso_json(document).alias("body"))
        calls = fetches.join(bodies, "fetch_id", "left").selectExpr(
            "*",
            "0 AS page_offset",
            "0L AS n_waits",
            f"IF(body IS NULL, '{NO_REPLY}', NULL) AS error_code",
        )
        return calls.to(StructType([*CALL_SCHEMA, *_get_passthrough_schema(fetches)]))


def _resolve_unpaged_calls(parsed_replies: DataFrame) -> DataFrame:
    """Return one call per fetch: its first attempt without a retryable error, and the retry count."""
    retryable_errors = ", ".join(
        f"'{kind}', '{error}'" for kind, error in RETRYABLE_ERRORS.items()
    )
    is_retryable = (
        f"coalesce(error_code = try_element_at(map({retryable_errors}), kind), false)"
    )
    return (
        parsed_replies.groupBy(*FETCH_KEY)
        .agg(
            F.expr(
                f"min(struct(attempt, error_code)) FILTER (WHERE page_offset = 0 AND NOT {is_retryable}) AS answer"
            ),
            F.expr(
                f"collect_list(attempt) FILTER (WHERE page_offset = 0 AND {is_retryable}) AS waits"
            ),
        )
        .selectExpr(
            *FETCH_KEY,
            "0 AS page_offset",
            "bigint(size(filter(waits, wait -> answer IS NULL OR wait < answer.attempt))) AS n_waits",
            "answer.attempt",
            f"IF(answer IS NULL, '{NO_REPLY}', answer.error_code) AS error_code",
        )
    )


def _attach_reply_bodies(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Attach bodies with a union and window, which keeps a fetch's pages adjacent, unlike a join on the page key."""
    bodies = replies.where("error_code IS NULL").selectExpr(
        *_REPLY_KEY, "body", "false AS is_call"
    )
    combined = calls.withColumn("is_call", F.lit(True)).unionByName(
        bodies, allowMissingColumns=True
    )
    chunked = combined.withColumn(
        "stretch", F.expr(f"page_offset DIV {RECORDS_PER_CHUNK}")
    ).repartition(*FETCH_KEY, "stretch")
    recorded_body = F.lag("body").over(
        Window.partitionBy(*_REPLY_KEY, "stretch").orderBy("is_call")
    )
    return chunked.withColumn(
        "body", F.when(F.isnull("error_code"), recorded_body)
    ).where("is_call")


def _parse_recorded_replies(
    replies: DataFrame, paged_kinds: Sequence[str]
) -> DataFrame:
    is_paged = F.col("kind").isin(list(paged_kinds))
    n_records = F.expr("int(NULL)")
    declared_total = F.lit(None)
    for kind in paged_kinds:
        records_path, total_path = (f"$.{key}" for key in PAGE_KEYS[kind])
        is_kind = F.col("kind") == kind
        size = F.array_size(
            F.try_variant_get("document", records_path, "ARRAY<BOOLEAN>")
        )
        n_records = F.when(is_kind, size).otherwise(n_records)
        declared_total = F.when(
            is_kind, json_integer("document", total_path)
        ).otherwise(declared_total)
    validation_error = (
        F.when(~is_well_formed(), BAD_REPLY)
        .when(is_paged & F.expr("document IS NULL AND records IS NULL"), PAGE_TOO_LARGE)
        .when(
            is_paged & F.expr("n_records IS NULL OR declared_total IS NULL"), BAD_REPLY
        )
    )
    return (
        parse_documents(repartition_if_needed(replies))
        .withColumns(
            {"n_records": n_records, "declared_total": declared_total.cast("BIGINT")}
        )
        .withColumn("error_code", F.coalesce("error_code", validation_error))
        .selectExpr(
            *FETCH_KEY,
            "page_offset",
            "attempt",
            "error_code",
            "IF(error_code IS NULL, n_records, NULL) AS n_records",
            "IF(error_code IS NULL, declared_total, NULL) AS declared_total",
        )
        .distinct()
    )


def _replay_fetches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    calls = (
        call
        for key, replies in groupby(_iter_rows(batches), itemgetter(*FETCH_KEY))
        for call in _paginate_fetch(
            dict(zip(FETCH_KEY, key)), partial(_iter_recorded_attempts, replies)
        )
    )
    return _to_record_batches(calls, _CALL_ARROW_SCHEMA, size=10_000)


def _iter_recorded_attempts(replies: Iterator[Row], offset: int) -> Iterator[_Attempt]:
    """Yield the attempts at ``offset``. Offsets only increase, so one pass over a fetch's sorted replies is enough."""
    for reply in replies:
        if reply["page_offset"] == offset:
            yield _Attempt(
                *itemgetter("attempt", "error_code", "n_records", "declared_total")(
                    reply
                )
            )
