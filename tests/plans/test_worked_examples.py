"""Check plans against hand-computed results, using synthetic rows that cover ties and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankloom.plans import accounts, enriching, merging, transactions
from tests.support.frames import arrow_schema, collect_dicts, collect_sorted_tuples

FETCHED_AT = datetime(2025, 3, 20)


def march_date(day):
    return date(2025, 3, 1) + timedelta(day - 1)


def posted(transaction_id, day, amount, account_id="a", **overrides):
    row = {"transaction_id": transaction_id, "account_id": account_id, "pending": False}
    return {**row, "date": march_date(day), "amount": Decimal(str(amount)), **overrides}


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes raw tables to a folder. Rows default to a single fetch, in the order given."""

    def write_tables(**tables):
        fetch_defaults = {
            "fetch_id": 1,
            "token_id": 1,
            "fetched_at": FETCHED_AT,
            "received_at": FETCHED_AT,
        }
        for name, rows in tables.items():
            records = [
                {**fetch_defaults, "row_pos": row_pos, **row}
                for row_pos, row in enumerate(rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(records, arrow_schema(name)),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def test_merge_always_replaces_matches_and_flags_only_older_rows_as_stale(
    spark, folder_of
):
    def incoming_fetch(fetch_id, days_later):
        fetched_at = FETCHED_AT + timedelta(days_later)
        return {
            "fetch_id": fetch_id,
            "fetched_at": fetched_at,
            "received_at": datetime(2025, 5, 1),
        }

    rows = [
        *(
            posted(name, 1, 1, category=["A", None, "B"])
            for name in ("kept", "newer", "older", "tied")
        ),
        posted("newer", 1, 2, **incoming_fetch(2, 1)),
        posted("newer", 1, 3, category=[], **incoming_fetch(2, 1)),
        {**posted("older", 1, 0, **incoming_fetch(3, -1)), "amount": None},
        posted("tied", 1, 1, **incoming_fetch(4, 0)),
        posted("added", 1, 5, **incoming_fetch(3, -1)),
    ]
    merged_df = merging.merge_transactions(spark, folder_of(fetched_transactions=rows))
    assert collect_sorted_tuples(
        merged_df,
        "transaction_id",
        "fetch_id",
        "amount",
        "category",
        "action",
        "is_stale",
    ) == [
        ("added", 3, 5, None, "inserted", False),
        ("kept", 1, 1, "A, B", "kept", False),
        ("newer", 2, 3, "", "replaced", False),
        ("older", 3, None, None, "replaced", True),
        ("tied", 4, 1, None, "replaced", False),
    ]


def test_daily_balances_are_backfilled_from_last_known_balance(spark, folder_of):
    account_rows = [
        {"account_id": "a", "type": "depository", "balances": {"current": 100}},
        {
            "account_id": "a",
            "type": "credit",
            "balances": {},
            "fetched_at": datetime(2025, 4, 1),
        },
        {"account_id": "card", "type": "credit", "balances": {"current": 50}},
        {"account_id": "unknown", "balances": {}},
    ]
    transaction_rows = [
        posted("on the day", 20, 10),
        posted("refund", 19, -3),
        posted("afterwards", 21, 500),
        posted("hold", 19, 500, pending=True),
        posted("charge", 19, 20, "card"),
    ]
    balances_df = accounts.daily_balances(
        spark,
        folder_of(fetched_accounts=account_rows, fetched_transactions=transaction_rows),
    )
    days = [march_date(day) for day in range(20 - 730, 21)]
    assert collect_sorted_tuples(balances_df, "account_id", "date", "balance") == [
        *(("a", day, balance) for day, balance in zip(days, [107] * 729 + [110, 100])),
        *(("card", day, balance) for day, balance in zip(days, [30] * 729 + [50, 50])),
    ]


def test_detects_recurring_payments_by_median_interval(
    spark, folder_of, warehouse, tmp_path
):
    last_day = 122  # 30 June
    frequencies = {
        **dict.fromkeys((6, 8), "WEEKLY"),
        **dict.fromkeys((12, 16), "BIWEEKLY"),
        **dict.fromkeys((27, 33), "MONTHLY"),
        **dict.fromkeys((350, 380), "ANNUALLY"),
    }
    offsets_by_name = {
        f"every {gap}": (-2 * gap, -gap, 0)
        for gap in (*frequencies, 5, 9, 11, 17, 26, 34, 349, 381)
    }
    offsets_by_name |= {
        "halfway": (-17, -9, 0),
        "two dates": (-7, 0, 0),
        "just active": (-28, -21, -14),
        "over": (-29, -22, -15),
    }
    rows = [
        posted(f"{name} {index}", last_day + offset, 1, name=name)
        for name, offsets in offsets_by_name.items()
        for index, offset in enumerate(offsets)
    ]
    wages = [
        ("w1", 1, -1),
        ("w2", 8, -1),
        ("w4", 15, "-1.02"),
        ("w3", 15, -1),
        ("zero", 22, 0),
    ]
    rows += [posted(*wage, merchant_name=" Wage ", name="other") for wage in wages]

    series = collect_dicts(
        accounts.detect_recurring(
            spark, folder_of(fetched_transactions=rows), output=str(tmp_path)
        )
    )
    assert {
        row["merchant_key"]: (row["frequency"], row["is_active"]) for row in series
    } == {
        **{f"every {gap}": (frequency, True) for gap, frequency in frequencies.items()},
        "just active": ("WEEKLY", True),
        "over": ("WEEKLY", False),
        "wage": ("WEEKLY", False),
    }
    (wage,) = (row for row in series if row["direction"] == "INFLOW")
    assert (wage["first_date"], wage["last_date"], wage["n_transactions"]) == (
        march_date(1),
        march_date(15),
        4,
    )
    assert (wage["average_amount"], wage["last_amount"]) == (
        Decimal("-1.01"),
        Decimal("-1.02"),
    )
    members = collect_sorted_tuples(
        warehouse.read(warehouse.tables()["detected_series_members"]),
        "transaction_id",
        "stream_id",
    )
    assert [
        member for member, stream_id in members if stream_id == wage["stream_id"]
    ] == ["w1", "w2", "w3", "w4"]
    assert len(members) == 10 * 3 + 4


def test_internal_transfers_pair_only_mutual_best_matches(spark, folder_of):
    rows = [
        *(posted("three days", 10, 1), posted("three days in", 7, -1, "b")),
        *(posted("four days", 10, 2), posted("four days in", 14, -2, "b")),
        *(posted("one account", 10, 3), posted("one account in", 10, -3)),
        *(
            posted("two logins", 10, 4),
            posted("two logins in", 10, -4, "b", token_id=2),
        ),
        *(
            posted("currency", 10, 5, iso_currency_code="CAD"),
            posted("currency in", 10, -5, "b"),
        ),
        *(
            posted("tie", 10, 6),
            posted("tie in 2", 9, -6, "b"),
            posted("tie in 1", 11, -6, "c"),
        ),
        *(
            posted("near", 10, 7),
            posted("far", 9, 7),
            posted("wanted", 10, -7, "b"),
            posted("left", 12, -7, "b"),
        ),
    ]
    pairs_df = transactions.internal_transfers(
        spark, folder_of(fetched_transactions=rows)
    )
    assert collect_sorted_tuples(
        pairs_df,
        "amount",
        "out_id",
        "in_id",
        "from_account",
        "to_account",
        "out_date",
        "days_apart",
    ) == [
        (1, "three days", "three days in", "a", "b", march_date(10), -3),
        (6, "tie", "tie in 1", "a", "c", march_date(10), 1),
        (7, "near", "wanted", "a", "b", march_date(10), 0),
    ]


def test_statement_line_matches_nearest_transaction_with_opposite_amount(
    spark, folder_of
):
    transaction_rows = [
        posted("t2", 9, 5),
        posted("t1", 11, 5),
        posted("t0", 13, 5),
        posted("hold", 10, 5, pending=True),
    ]
    lines = [
        ("a", 10, -5),
        ("a", 16, -5),
        ("a", 17, -5),
        ("a", 10, 5),
        ("a", 10, 0),
        (None, 10, -5),
    ]
    statements = [
        {
            "transaction_id": index,
            "account_id": account_id,
            "posted_date": march_date(day),
            "amount": amount,
        }
        for index, (account_id, day, amount) in enumerate(lines)
    ]
    transaction_rows.append(posted("zero", 10, 0))
    folder = folder_of(
        fetched_transactions=transaction_rows,
        card_statements=statements[:1] + statements,
    )
    matched_df = transactions.match_statements(spark, folder)
    assert collect_sorted_tuples(
        matched_df, "statement_id", "n_candidates", "matched_id", "days_apart"
    ) == [
        *[(0, 3, "t1", -1)] * 2,
        (1, 1, "t0", 3),
        (2, 0, None, None),
        (3, 0, None, None),
        (4, 1, "zero", 0),
        (5, 0, None, None),
    ]


def test_pending_chains_are_classified_as_complete_broken_or_cycle(spark, folder_of):
    parents = {
        "a": None,
        "b": "a",
        "c": "b",
        "d": "lost",
        "e": "d",
        "f": "f",
        "g": "h",
        "h": "g",
        "i": "h",
    }
    rows = [
        posted(name, n, n, pending_transaction_id=parent)
        for n, (name, parent) in enumerate(parents.items(), 1)
    ]
    chains_df = transactions.pending_chains(spark, folder_of(fetched_transactions=rows))
    assert collect_sorted_tuples(
        chains_df,
        "transaction_id",
        "root_id",
        "root_date",
        "root_amount",
        "depth",
        "status",
    ) == [
        ("b", "a", march_date(1), 1, 1, "complete"),
        ("c", "a", march_date(1), 1, 2, "complete"),
        ("d", "d", march_date(4), 4, 0, "broken"),
        ("e", "d", march_date(4), 4, 1, "broken"),
        *((name, None, None, None, None, "cycle") for name in "fghi"),
    ]


def test_due_dates_are_projected_from_last_payment(spark, folder_of):
    def make_series(stream_id, frequency, last_date, **overrides):
        row = {
            "direction": "OUTFLOW",
            "stream_id": stream_id,
            "is_active": True,
            "last_amount": {"amount": 2},
        }
        return {
            **row,
            "frequency": frequency,
            "last_date": date.fromisoformat(last_date),
            **overrides,
        }

    rows = [
        make_series(
            "month end", "MONTHLY", "2025-01-31", average_amount={"amount": -9}
        ),
        make_series("first day", "ANNUALLY", "2023-07-01"),
        make_series("day before", "ANNUALLY", "2024-06-30"),
        make_series("last day", "BIWEEKLY", "2025-09-16"),
        make_series("day after", "WEEKLY", "2025-09-24"),
        make_series("irregular", "UNKNOWN", "2025-06-30"),
        make_series("ended", "WEEKLY", "2025-06-30"),
        make_series("ended", "WEEKLY", "2025-06-30", is_active=None),
    ]
    upcoming_df = accounts.upcoming_payments(spark, folder_of(fetched_series=rows))
    assert collect_sorted_tuples(
        upcoming_df, "stream_id", "due_date", "expected_amount"
    ) == [
        ("first day", date(2025, 7, 1), 2),
        ("last day", date(2025, 9, 30), 2),
        ("month end", date(2025, 7, 31), -9),
        ("month end", date(2025, 8, 31), -9),
        ("month end", date(2025, 9, 30), -9),
    ]


def test_series_members_use_first_series_version_and_keep_earliest_link(
    spark, folder_of
):
    def make_series(stream_id, transaction_ids, direction="INFLOW", **fetch_metadata):
        return {
            "direction": direction,
            "stream_id": stream_id,
            "transaction_ids": transaction_ids,
            **fetch_metadata,
        }

    rows = [
        make_series("tied", ["t1", "t4"], fetch_id=2),
        make_series("s", ["t1", None, "t1", "t2"]),
        make_series("s", ["gained"]),
        make_series("empty", None),
        make_series("empty", ["gained"], fetch_id=2),
        make_series("s", ["t1"], "OUTFLOW"),
        make_series(
            "earlier", ["t2"], fetch_id=9, fetched_at=FETCHED_AT - timedelta(1)
        ),
    ]
    assert collect_sorted_tuples(
        merging.series_members(spark, folder_of(fetched_series=rows))
    ) == [
        *[
            ("INFLOW", "t1", "s", 1),
            ("INFLOW", "t2", "earlier", 9),
            ("INFLOW", "t4", "tied", 2),
        ],
        ("OUTFLOW", "t1", "s", 1),
    ]


def test_asset_items_keep_first_entry_and_first_report_header(spark, folder_of):
    def make_report(fetch_id, report_id, *items):
        entries = [
            item and {"item_id": item[0], "institution_name": item[1]} for item in items
        ]
        return {
            "fetch_id": fetch_id,
            "asset_report_id": report_id,
            "days_requested": fetch_id,
            "report_items": entries,
        }

    rows = [
        make_report(3, "r2", ("i", "late"), ("j", "only")),
        make_report(2, "r1", None, ("i", None), ("i", "second"), (None, "no id")),
        make_report(1, "r1"),
    ]
    items_df = merging.asset_items(spark, folder_of(asset_reports=rows))
    actual = collect_sorted_tuples(
        items_df,
        "item_id",
        "institution_name",
        "asset_report_id",
        "days_requested",
        "n_reports",
    )
    assert actual == [("i", None, "r1", 1, 2), ("j", "only", "r2", 3, 1)]


def test_net_worth_forward_fills_balances_to_each_month_end(spark, folder_of):
    def make_account(account_id, account_type, current_balance, fetched_at, token_id=1):
        fetch_metadata = {"fetched_at": fetched_at, "token_id": token_id}
        return {
            "account_id": account_id,
            "type": account_type,
            "balances": {"current": current_balance},
            **fetch_metadata,
        }

    rows = [
        make_account("joint", None, 100, datetime(2025, 4, 30, 23, 59, 59)),
        make_account("joint", None, None, datetime(2025, 5, 9)),
        make_account("joint", None, 70, datetime(2025, 6, 1), token_id=2),
        make_account("card", "credit", -5, datetime(2025, 5, 1)),
        make_account("odd", "Loan", 1, datetime(2025, 5, 1)),
        make_account("card", "credit", 999, datetime(2025, 7, 1)),
    ]
    net_worth_df = accounts.monthly_net_worth(spark, folder_of(fetched_accounts=rows))
    assert collect_sorted_tuples(
        net_worth_df.selectExpr(
            "month(month_end)", "token_id", "n_accounts", "assets", "debts", "net_worth"
        )
    ) == [
        *[
            (4, 1, 1, 100, 0, 100),
            (5, 1, 3, 101, -5, 106),
            (6, 1, 2, 1, -5, 6),
            (6, 2, 1, 70, 0, 70),
        ]
    ]


def test_rolling_windows_span_exactly_seven_and_thirty_days(spark, folder_of):
    rows = [
        posted(f"t{day}", day, amount)
        for day, amount in ((1, 100), (7, 20), (8, 3), (30, 0.4), (31, 0.05))
    ]
    rows += [
        posted("refund", 8, -1),
        posted("zero", 9, 0),
        posted("held", 8, 7),
        posted("held", 8, 7, pending=True),
    ]
    spend_df = transactions.rolling_spend(spark, folder_of(fetched_transactions=rows))
    assert collect_sorted_tuples(
        spend_df.selectExpr(
            "day(date)", "double(spend_7d)", "double(spend_30d)", "n_30d", "largest_30d"
        )
    ) == [
        *[(1, 100, 100, 1, 100), (7, 120, 120, 2, 100), (8, 23, 123, 3, 100)],
        *[(30, 0.4, 123.4, 4, 100), (31, 0.45, 23.45, 4, 20)],
    ]


def test_utilisation_requires_positive_limit_and_weighted_apr_requires_positive_balance(
    spark, folder_of
):
    fields = ("apr_percentage", "balance_subject_to_apr", "interest_charge_amount")
    aprs = [
        dict(zip(fields, values))
        for values in ((10, 300, 1), (30, 100, None), (99, -50, 2), (None, 500, 4))
    ]
    cards = [
        {"account_id": "over", "aprs": aprs},
        {"account_id": "zero", "aprs": aprs},
        {"account_id": "zero"},
    ]
    account_rows = [
        {"account_id": key, "balances": {"current": 150, "limit": limit}}
        for key, limit in (("over", 100), ("zero", 0))
    ]
    folder = folder_of(
        fetched_credit=[*cards, {"account_id": "unknown"}, {}],
        fetched_accounts=account_rows,
    )
    utilisation_df = accounts.credit_utilisation(spark, folder)
    assert collect_sorted_tuples(
        utilisation_df, "account_id", "utilisation", "weighted_apr", "interest_charged"
    ) == [
        *[
            ("over", 1.5, 15, 7),
            ("unknown", None, None, None),
            ("zero", None, None, None),
        ]
    ]


def line(transaction_id, payee, amount=-1):
    return {
        "transaction_id": transaction_id,
        "payeee": payee,
        "amount": Decimal(amount),
    }


def rule(rule_id, pattern, priority, merchant_name="M", category_id="C"):
    labels = {"merchant_name": merchant_name, "category_id": category_id}
    return {"rule_id": rule_id, "pattern": pattern, "priority": priority, **labels}


def test_retry_isolates_invalid_line_and_recovers_rest_of_batch(spark, folder_of):
    lines = [
        *(line(n, "Shop") for n in range(99)),
        line(99, "x" * 255),
        line(99, "x" * 256),
        *[line(100, "SHOP")] * 2,
    ]
    rules = [
        rule(1, "shop", None),
        rule(2, "sho", 5),
        rule(4, "Shop", 5),
        rule(3, "shoP", 5),
        rule(0, "", 0),
    ]
    retried_df = enriching.retry_failed_batches(
        spark, folder_of(card_statements=lines, merchant_rules=rules)
    )
    assert collect_sorted_tuples(
        retried_df.groupBy("batch_no", "status", "rule_id").count()
    ) == [
        *[
            (0, "enriched", 3, 99),
            (0, "enriched", None, 1),
            (1, "failed", None, 1),
            (1, "recovered", 3, 2),
        ]
    ]


@pytest.mark.parametrize("join_rules", [False, True])
def test_changed_rules_relabel_lines_including_duplicates(spark, folder_of, join_rules):
    rules = [
        rule(1, "a", 1, category_id=None),
        rule(2, "b", 2, merchant_name=None),
        rule(3, "c", 3),
    ]
    lines = [line(1, text) for text in ("a", "ab", "ab", "b", "c", "d")]
    folder = folder_of(card_statements=lines, merchant_rules=rules)
    changes_df = enriching.relabel_statements(spark, folder, join_rules=join_rules)
    assert collect_sorted_tuples(
        changes_df, "description", "old_rule_id", "rule_id", "change"
    ) == [
        *[
            ("a", 1, None, "lost"),
            ("ab", 1, 2, "changed"),
            ("ab", 1, 2, "changed"),
            ("b", None, 2, "gained"),
        ],
        *[("c", 3, 3, "same"), ("d", None, None, "same")],
    ]


def test_enricher_response_uses_last_exact_description_match(spark, folder_of):
    counterparties = [{"name": "B"}, None, {"name": None}, {"name": "A"}]
    location = {"lat": Decimal("0.0000001")}
    transaction_rows = [
        posted("t1", 1, 1, name="Shop", website="old.example"),
        posted(
            "t2", 1, 1, name="Shop", counterparties=counterparties, location=location
        ),
    ]
    lines = [line(1, "Shop"), line(2, "shop", 0), line(3, None)]
    folder = folder_of(card_statements=lines, fetched_transactions=transaction_rows)
    responses_df = enriching.land_enricher_answers(spark, folder)
    assert collect_sorted_tuples(
        responses_df,
        "id",
        "direction",
        "website",
        "location_lat",
        "n_counterparties",
        "counterparty_names",
    ) == [
        *[
            ("1", "OUTFLOW", None, location["lat"], 4, "B, A"),
            ("2", "INFLOW", None, None, 0, None),
        ]
    ]
