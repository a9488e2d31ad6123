from dataclasses import replace
from datetime import datetime

from bankloom.jobs.categories import CATEGORY_LISTS, CATEGORY_RUNS, fetch_categories
from bankloom.jobs.refresh import (
    LOGIN_KINDS,
    REPLIES,
    fetch_and_land,
    import_landed,
    refresh_banks,
    schedule_all,
)
from bankloom.schema import tables
from bankloom.scratch import materialize
from bankloom.sources.provider import LiveProvider, RecordedProvider
from bankloom.sources.raw_tables import read_raw
from bankloom.sources.warehouse import Warehouse
from tests.support.clients import N_TRANSACTIONS, connect, connect_to_nothing
from tests.support.frames import (
    snapshot_warehouse,
    make_raw_dataframe,
    collect_sorted_tuples,
)

RUN_AT = datetime(2025, 6, 30, 12)
LIVE_PROVIDER = LiveProvider(connect, concurrency=2, max_attempts=4, wait_seconds=0)
OFFLINE_PROVIDER = replace(LIVE_PROVIDER, connect=connect_to_nothing)


def make_logins(spark, *behaviours):
    # The access tokens are fake: each selects a behaviour of the test client.
    rows = [
        {"token_id": n, "access_token": behaviour, "bank_name": "One Bank"}
        for n, behaviour in enumerate(behaviours)
    ]
    return make_raw_dataframe(spark, "bank_logins", rows)


def test_live_calls_paginate_retry_and_fail_independently(spark):
    logins_df = make_logins(spark, "busy", "always busy", "breaks", "garbles")
    responses_df = LIVE_PROVIDER.answer(
        schedule_all(logins_df, RUN_AT, ["transactions"]).join(logins_df, "token_id")
    )
    assert collect_sorted_tuples(
        responses_df, "token_id", "page_offset", "n_records", "n_waits", "error_code"
    ) == [
        (0, 0, 500, 2, None),
        (0, 500, 500, 2, None),
        (0, 1000, 201, 2, None),
        (1, 0, None, 4, "NO_REPLY"),
        (2, 0, 500, 0, None),
        (2, 500, None, 0, "CLIENT_ERROR:ConnectionError"),
        (3, 0, None, 0, "BAD_REPLY"),
    ]


def test_worker_failure_between_pages_does_not_drop_or_duplicate_pages(spark, landing):
    logins_df = make_logins(spark, "fine", "loses its worker", "fine")
    schedule_df = schedule_all(logins_df, RUN_AT, ["transactions"])
    fetch_and_land(
        replace(LIVE_PROVIDER, concurrency=1), logins_df, schedule_df, landing
    )
    expected_pages = [
        (token_id, offset) for token_id in range(3) for offset in (0, 500, 1000)
    ]
    assert (
        collect_sorted_tuples(landing.read(REPLIES), "token_id", "page_offset")
        == expected_pages
    )


def test_rate_limit_retries_depend_on_fetch_kind(spark):
    logins_df = make_logins(spark, "busy")
    responses_df = LIVE_PROVIDER.answer(
        schedule_all(logins_df, RUN_AT, ["accounts", "asset_report"]).join(
            logins_df, "token_id"
        )
    )
    assert collect_sorted_tuples(responses_df, "kind", "n_waits", "error_code") == [
        ("accounts", 0, "RATE_LIMIT_EXCEEDED"),
        ("asset_report", 2, None),
    ]


def test_live_refresh_loads_partial_results_and_records_failures(
    spark, warehouse, landing
):
    logins_df = make_logins(spark, "fine", "breaks", "sloppy", "")
    refresh_banks(
        warehouse, LIVE_PROVIDER, logins_df, schedule_all(logins_df, RUN_AT), landing
    )

    transactions_df = warehouse.read(tables.TRANSACTIONS)
    assert collect_sorted_tuples(
        transactions_df.groupBy("account_id", "name").count()
    ) == [
        (f"account {number}", "2020-07-01 to 2025-06-30", count)
        for number, count in enumerate([N_TRANSACTIONS, 500, N_TRANSACTIONS])
    ]
    assert transactions_df.filter(
        "int(split(transaction_id, '-')[1]) != row_pos"
    ).isEmpty()
    assert (
        collect_sorted_tuples(
            warehouse.read(tables.ACCOUNTS), "bank_name", "created_at"
        )
        == [("One Bank", RUN_AT)] * 3
    )
    assert collect_sorted_tuples(warehouse.read(tables.CREDIT), "account_id") == [
        ("account 0",),
        ("account 1",),
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.FAILED_FETCHES), "token_id", "kind", "page_offset"
    ) == [(1, "transactions", 500)]
    assert collect_sorted_tuples(warehouse.read(tables.REJECTED_FILES), "detail") == [
        ("$.credit[].is_overdue is null",)
    ]
    assert collect_sorted_tuples(warehouse.read(tables.SKIPPED_LOGINS), "token_id") == [
        (3,)
    ]


def test_refreshed_tables_can_be_rebuilt_from_landing_area_alone(
    spark, data_dirs, warehouse, landing, tmp_path
):
    provider = RecordedProvider(
        read_raw(spark, data_dirs["awkward"], "provider_replies")
    )
    logins_df = read_raw(spark, data_dirs["awkward"], "bank_logins")
    refresh_banks(
        warehouse,
        provider,
        logins_df,
        provider.schedule(),
        landing,
        LOGIN_KINDS,
        RUN_AT,
    )
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    import_landed(rebuilt_warehouse, landing, clock=RUN_AT)
    expected = snapshot_warehouse(warehouse)
    del expected["skipped_logins"]
    assert snapshot_warehouse(rebuilt_warehouse) == expected


def test_restart_fetches_only_data_not_yet_landed(spark, warehouse, landing):
    logins_df = make_logins(spark, "fine")
    schedule_df = schedule_all(logins_df, RUN_AT, ["accounts", "transactions"])
    fetch_and_land(
        OFFLINE_PROVIDER, logins_df, schedule_df.filter("kind = 'accounts'"), landing
    )
    fetch_and_land(LIVE_PROVIDER, logins_df, schedule_df, landing)
    refresh_banks(warehouse, OFFLINE_PROVIDER, logins_df, schedule_df, landing)
    assert (
        warehouse.read(tables.TRANSACTIONS).count() == N_TRANSACTIONS
        and len(landing.deliveries(REPLIES)) == 2
    )
    assert collect_sorted_tuples(
        warehouse.read(tables.ACCOUNTS), "current_balance"
    ) == [(5,)]
    assert collect_sorted_tuples(warehouse.read(tables.FAILED_FETCHES), "kind") == [
        ("accounts",)
    ]


def test_category_list_is_fetched_once_and_failed_call_lands_nothing(
    spark, warehouse, landing
):
    runs_df = spark.sql(f"SELECT 1L AS fetch_id, TIMESTAMP_NTZ '{RUN_AT}' AS run_at")
    fetch_categories(warehouse, OFFLINE_PROVIDER, runs_df, landing)
    assert not landing.deliveries(CATEGORY_LISTS) and set(
        snapshot_warehouse(warehouse)
    ) == {"failed_fetches"}
    fetch_categories(warehouse, LIVE_PROVIDER, runs_df, landing)
    assert collect_sorted_tuples(
        landing.read(CATEGORY_LISTS), "kind", "bank", "fetched_at"
    ) == [("categories", None, RUN_AT)]
    assert collect_sorted_tuples(warehouse.read(CATEGORY_RUNS)) == [
        (1, RUN_AT, "loaded", 1, 1, 0, 1)
    ]
    assert collect_sorted_tuples(
        warehouse.read(tables.CATEGORIES), "category_id", "hierarchy_level1"
    ) == [("1", "Food")]


def test_valid_response_too_large_to_parse_is_not_flagged_as_bad_reply(spark):
    kinds = ["liabilities", "transactions", "liabilities"]
    calls = [
        {"token_id": n, "kind": kind, "run_at": RUN_AT, "page_offset": 0, "attempt": 1}
        for n, kind in enumerate(kinds)
    ]
    # Synthetic 140 MB response bodies; the last one is truncated.
    notes_expr = "to_json(array_repeat(repeat(string(token_id), 100000), 1400))"
    body_expr = (
        f"""concat('{{"notes":', {notes_expr}, IF(token_id < 2, '}}', '')) AS body"""
    )
    recorded_df = (
        make_raw_dataframe(spark, "provider_replies", calls)
        .repartition(1)
        .selectExpr("* EXCEPT (body)", body_expr)
    )
    provider = RecordedProvider(materialize(recorded_df))
    responses_df = provider.answer(provider.schedule())
    assert collect_sorted_tuples(responses_df, "token_id", "error_code") == [
        (0, None),
        (1, "PAGE_TOO_LARGE"),
        (2, "BAD_REPLY"),
    ]
