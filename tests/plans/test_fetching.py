"""Replayed fetches match a reference model that makes the API calls sequentially."""

from collections import Counter, defaultdict
from datetime import date

from bankloom.plans import fetching
from bankloom.schema.documents import MONEY_TYPE
from tests.support.data_sets import on_every_data_set
from tests.support.frames import assert_same_rows, read_raw_rows
from tests.support.model import (
    ReferenceDatabase,
    is_number,
    replayed_fetches,
    get_string_field,
    try_convert,
)


def linked_fetches(data_dir, *pagination_args):
    banks = {
        login["token_id"]: login["bank_name"]
        for login in read_raw_rows(data_dir, "bank_logins")
        if login["access_token"]
    }
    return [
        {**fetch, "bank": banks[fetch["token_id"]]}
        for fetch in replayed_fetches(data_dir, *pagination_args)
        if fetch["token_id"] in banks
    ]


def select_fields(fetch, *names):
    return {name: fetch[name] for name in names}


def loaded(data_dir, *kinds, on_day=lambda day: True):
    """Load matching fetches into a reference database. Failed fetches contribute only pages already received."""
    return ReferenceDatabase(
        {**fetch, "file_name": index, "file_path": index}
        for index, fetch in enumerate(linked_fetches(data_dir))
        if fetch["kind"] in kinds and on_day(fetch["run_at"].date())
        if fetch["error_code"] is None or fetch["pages"]
    )


@on_every_data_set
def test_refresh_all_banks(spark, data_dir):
    database = loaded(data_dir, "accounts", "transactions", "liabilities")
    accounts = database.current["accounts"]
    cards = database.current["liabilities"]
    transactions = database.current["transactions"].values()
    expected = []
    for account_id in {
        *accounts,
        *cards,
        *(record["account_id"] for record in transactions),
    }:
        amounts = [
            record["amount"]
            for record in transactions
            if record["account_id"] == account_id
        ]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        account = accounts.get(account_id)
        expected.append(
            {
                "account_id": account_id,
                "bank_name": account and account["file"]["bank"],
                "current_balance": account and account["balances"]["current"],
                "is_overdue": cards.get(account_id, {}).get("is_overdue"),
                "n_transactions": len(amounts),
                "total_amount": sum(non_null_amounts) if non_null_amounts else None,
                "n_history": sum(
                    record["account_id"] == account_id
                    for record in database.history["transactions"]
                ),
            }
        )
    assert_same_rows(fetching.refresh_all_banks(spark, data_dir), expected)


@on_every_data_set
def test_refresh_series_and_reports(spark, data_dir):
    database = loaded(data_dir, "recurring_transactions", "asset_report")
    assert dict(fetching.refresh_series_and_reports(spark, data_dir).collect()) == {
        "recurring_streams": len(database.series),
        "stream_members": len(database.members),
        "asset_report": len(database.reports),
        "asset_item": len(database.items),
        "asset_account": len(database.asset_accounts),
        "asset_transaction": len(database.asset_transactions),
        "asset_historical_balance": len(database.balances),
    }


@on_every_data_set
def test_fetch_transaction_pages(spark, data_dir):
    expected = [
        {
            **select_fields(fetch, "token_id", "run_at"),
            "row_pos": row_pos,
            "page_offset": page["offset"],
            "transaction_id": get_string_field(record, "transaction_id"),
            "account_id": get_string_field(record, "account_id"),
        }
        for fetch in linked_fetches(data_dir)
        for page in fetch["pages"]
        for row_pos, record in enumerate(page["transactions"], page["offset"])
    ]
    assert_same_rows(fetching.fetch_transaction_pages(spark, data_dir), expected)


@on_every_data_set
def test_fetch_snapshots(spark, data_dir):
    expected = [
        {
            **select_fields(
                fetch, "token_id", "kind", "run_at", "n_waits", "error_code"
            ),
            "landed": fetch["error_code"] is None,
            "n_chars": fetch["body"] and len(fetch["body"]),
        }
        for fetch in linked_fetches(data_dir)
        if fetch["kind"] != "transactions"
    ]
    assert_same_rows(fetching.fetch_snapshots(spark, data_dir), expected)


@on_every_data_set
def test_snapshot_completeness(spark, data_dir):
    expected = []
    for fetch in replayed_fetches(data_dir):
        if fetch["kind"] == "transactions":
            n_distinct = len(
                {
                    get_string_field(record, "transaction_id")
                    for record in fetch["document"]
                }
                - {None}
            )
            declared_total = (
                fetch["pages"][-1]["total_transactions"] if fetch["pages"] else None
            )
            expected.append(
                {
                    **select_fields(fetch, "token_id", "run_at", "error_code"),
                    "n_pages": len(fetch["pages"]),
                    "n_received": len(fetch["document"]),
                    "n_distinct": n_distinct,
                    "declared_total": declared_total,
                    "is_complete": fetch["error_code"] is None
                    and n_distinct >= declared_total,
                }
            )
    assert_same_rows(fetching.snapshot_completeness(spark, data_dir), expected)


@on_every_data_set
def test_import_fetched_snapshots(spark, data_dir):
    kinds = (
        "accounts",
        "transactions",
        "liabilities",
        "recurring_transactions",
        "asset_report",
    )
    database = loaded(data_dir, *kinds)
    current_by_file = defaultdict(list)
    for records in (
        *database.current.values(),
        database.series,
        database.asset_accounts,
    ):
        for record in records.values():
            current_by_file[record["file"]["file_path"]].append(record)
    expected = []
    for index, fetch in enumerate(linked_fetches(data_dir)):
        if (
            fetch["kind"] == "transactions"
            or fetch["kind"] in kinds
            and fetch["error_code"] is None
        ):
            is_rejected = database.statuses.get(index) == "rejected"
            n_records = database.n_records[index]
            if fetch["kind"] == "asset_report" and not is_rejected:
                n_records = sum(
                    len(item["accounts"])
                    for item in fetch["document"]["report"]["items"]
                )
            amounts = [
                record["amount"]
                for record in current_by_file[index]
                if record.get("amount") is not None
            ]
            expected.append(
                {
                    **select_fields(fetch, "token_id", "kind", "run_at"),
                    "bank_name": fetch["bank"],
                    "status": "rejected" if is_rejected else "loaded",
                    "n_records": n_records,
                    "n_kept": len(current_by_file[index]),
                    "kept_amount": sum(amounts) if amounts else None,
                }
            )
    assert_same_rows(fetching.import_fetched_snapshots(spark, data_dir), expected)


@on_every_data_set
def test_fetch_category_list(spark, data_dir):
    def get_attributes(row):
        return row["category_group"], *[*row["hierarchy"], None, None, None][:3]

    def is_valid(row):
        if None in (row["category_id"], row["category_group"], row["hierarchy"]):
            return False
        return all(
            len(text or "") <= n
            for text, n in zip(
                (row["category_id"], *get_attributes(row)), (8, 50, 255, 255, 255)
            )
        )

    snapshots = defaultdict(dict)
    for row in sorted(
        read_raw_rows(data_dir, "fetched_categories"), key=lambda row: row["row_pos"]
    ):
        snapshots[row["fetch_id"]][row["row_pos"]] = row
    stored, expected = {}, []
    for run_at, fetch_id in sorted(
        (min(row["fetched_at"] for row in snapshot.values()), key)
        for key, snapshot in snapshots.items()
    ):
        rows = snapshots[fetch_id].values()
        incoming = (
            {row["category_id"]: get_attributes(row) for row in rows}
            if all(map(is_valid, rows))
            else {}
        )
        expected.append(
            {
                "fetch_id": fetch_id,
                "run_at": run_at,
                "status": "loaded" if incoming else "rejected",
                "n_records": len(rows),
                "n_added": len(incoming.keys() - stored.keys()),
                "n_changed": sum(
                    stored.get(key, new) != new for key, new in incoming.items()
                ),
                "n_stored": len(stored := stored | incoming),
            }
        )
    assert_same_rows(fetching.fetch_category_list(spark, data_dir), expected)


@on_every_data_set
def test_import_rollback_matches_skipping_those_imports(spark, data_dir):
    days = sorted({fetch["run_at"].date() for fetch in linked_fetches(data_dir)}) or [
        date(2025, 1, 1)
    ]
    start_date, end_date, rollback_date = (
        days[len(days) * decile // 10] for decile in (5, 7, 9)
    )
    fields = {"transactions": ("transaction_id", "amount", "counterparties")}
    fields["liabilities"] = ("account_id", "last_statement_balance", "aprs")
    before_rollback = loaded(data_dir, *fields, on_day=lambda day: day < rollback_date)
    after_rollback = loaded(
        data_dir,
        *fields,
        on_day=lambda day: not start_date <= day <= end_date or day >= rollback_date,
    )
    expected = []
    for kind, (key, amount, children) in fields.items():
        n_history = Counter(record[key] for record in after_rollback.history[kind])
        for record_id, record in after_rollback.current[kind].items():
            pre_rollback_record = before_rollback.current[kind].get(record_id, record)
            expected.append(
                {
                    **select_fields(record["file"], "kind", "token_id", "run_at"),
                    **{
                        "record_id": record_id,
                        "amount": record[amount],
                        "n_children": len(record[children] or ()),
                    },
                    "restored": pre_rollback_record["file"]["file_path"]
                    > record["file"]["file_path"],
                    "n_history": n_history[record_id],
                }
            )
    actual_df = fetching.undo_imports(
        spark,
        data_dir,
        first_bad_day=start_date,
        last_bad_day=end_date,
        noticed_on=rollback_date,
    )
    assert_same_rows(actual_df, expected)


def get_decile_dates(data_dir, *deciles):
    days = sorted({fetch["run_at"].date() for fetch in linked_fetches(data_dir)}) or [
        date(2025, 1, 1)
    ]
    return [days[(len(days) - 1) * decile // 10] for decile in deciles]


@on_every_data_set
def test_reload_after_rollback_restores_original_state(spark, data_dir):
    fields = {"transactions": ("transaction_id", "amount", "counterparties")}
    fields["liabilities"] = ("account_id", "last_statement_balance", "aprs")
    database, (start_date, end_date), expected = (
        loaded(data_dir, *fields),
        get_decile_dates(data_dir, 4, 8),
        [],
    )
    for kind, (key, amount, children) in fields.items():
        n_history = Counter(record[key] for record in database.history[kind])
        for record_id, record in database.current[kind].items():
            counts = {
                "n_children": len(record[children] or ()),
                "n_history": n_history[record_id],
            }
            lineage = select_fields(record["file"], "kind", "token_id", "run_at")
            expected.append(
                {**lineage, "record_id": record_id, "amount": record[amount], **counts}
            )
    assert_same_rows(
        fetching.reload_undone_imports(
            spark, data_dir, first_bad_day=start_date, last_bad_day=end_date
        ),
        expected,
    )


@on_every_data_set
def test_account_import_rollback_matches_skipping_those_imports(spark, data_dir):
    start_date, end_date = get_decile_dates(data_dir, 6, 10)
    accounts = loaded(
        data_dir, "accounts", on_day=lambda day: day < start_date
    ).current["accounts"]
    expected = [
        {
            **{"account_id": account_id, "bank_name": account["file"]["bank"]},
            **{
                "current_balance": account["balances"]["current"],
                "updated_at": account["file"]["run_at"],
            },
        }
        for account_id, account in accounts.items()
    ]
    actual_df = fetching.undo_account_imports(
        spark, data_dir, first_bad_day=start_date, last_bad_day=end_date
    )
    assert_same_rows(actual_df.drop("created_at"), expected)


@on_every_data_set
def test_refresh_investments(spark, data_dir):
    def get_list_field(document, key):
        return (
            document[key]
            if isinstance(document, dict) and isinstance(document.get(key), list)
            else []
        )

    def sum_or_none(values):
        return (
            sum(non_null)
            if (non_null := [value for value in values if value is not None])
            else None
        )

    latest_fetches, trades = {}, {}
    for fetch in linked_fetches(
        data_dir, "investments_transactions", "investment_transactions"
    ):
        if fetch["kind"] == "investments_transactions":
            trades |= {
                get_string_field(trade, "investment_transaction_id"): trade
                for trade in fetch["document"]
            }
        elif fetch["kind"] == "investments_holdings":
            valid_holdings = [
                entry
                for entry in get_list_field(fetch["document"], "holdings")
                if get_string_field(entry, "security_id")
            ]
            latest_fetches |= {
                get_string_field(entry, "account_id"): (
                    valid_holdings,
                    fetch["document"],
                )
                for entry in valid_holdings
            }
    holdings_by_key = defaultdict(list)
    trades_by_key = defaultdict(list)
    security_names = {}
    for account_id in latest_fetches.keys() - {None}:
        holdings, document = latest_fetches[account_id]
        for entry in (
            entry
            for entry in holdings
            if get_string_field(entry, "account_id") == account_id
        ):
            holdings_by_key[key := (account_id, entry["security_id"])].append(entry)
            matches = (
                security
                for security in get_list_field(document, "securities")
                if get_string_field(security, "security_id") == key[1]
            )
            security_names[key] = get_string_field(next(matches, None), "name")
    for trade in map(trades.get, trades.keys() - {None}):
        trades_by_key[
            get_string_field(trade, "account_id"),
            get_string_field(trade, "security_id"),
        ].append(trade)
    expected = [
        {
            **{
                "account_id": key[0],
                "security_id": key[1],
                "security_name": security_names.get(key),
            },
            **{
                name: sum_or_none(
                    float(entry[field])
                    for entry in holdings_by_key[key]
                    if is_number(entry.get(field))
                )
                for name, field in (
                    ("quantity", "quantity"),
                    ("market_value", "institution_value"),
                )
            },
            "n_trades": len(trades_by_key[key]),
            **{
                f"total_{f}": sum_or_none(
                    try_convert(record.get(f), MONEY_TYPE)
                    for record in trades_by_key[key]
                )
                for f in ("amount", "fees")
            },
        }
        for key in {*holdings_by_key, *trades_by_key}
    ]
    assert_same_rows(fetching.refresh_investments(spark, data_dir), expected)
