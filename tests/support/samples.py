"""Factories for minimal valid documents containing synthetic test data."""

import json
from datetime import datetime

from tests.support.frames import make_raw_dataframe


def transaction(transaction_id, **overrides):
    null_fields = (
        "date",
        "name",
        "iso_currency_code",
        "payment_channel",
        "pending",
        "transaction_type",
        "category_id",
    )
    record = {
        "transaction_id": transaction_id,
        "account_id": "a",
        "amount": 1,
        "category": [],
        "location": {},
    }
    return {**record, "payment_meta": {}, **dict.fromkeys(null_fields), **overrides}


def card(account_id, rates=(), **overrides):
    null_fields = (
        "last_payment_amount",
        "last_payment_date",
        "last_statement_issue_date",
        "last_statement_balance",
        "minimum_payment_amount",
        "next_payment_due_date",
    )
    apr_defaults = dict.fromkeys(
        ("apr_type", "balance_subject_to_apr", "interest_charge_amount")
    )
    aprs = [{"apr_percentage": rate, **apr_defaults} for rate in rates]
    return {
        "account_id": account_id,
        "is_overdue": False,
        "aprs": aprs,
        **dict.fromkeys(null_fields),
        **overrides,
    }


def series(stream_id, *transaction_ids):
    string_fields = (
        "account_id",
        "category_id",
        "description",
        "merchant_name",
        "frequency",
        "status",
    )
    other_fields = (
        "first_date",
        "last_date",
        "is_active",
        "is_user_modified",
        "last_user_modified_datetime",
    )
    return {
        **dict.fromkeys(string_fields + other_fields),
        "stream_id": stream_id,
        "average_amount": {"amount": 1},
        "last_amount": {"amount": 1},
        "personal_finance_category": dict.fromkeys(
            ("primary", "detailed", "confidence_level")
        ),
        "transaction_ids": list(transaction_ids),
    }


def asset_report(report_id, account_id, balance):
    timestamp = "2025-01-01T00:00:00Z"
    account = {
        **dict.fromkeys(("mask", "name", "official_name", "type", "subtype")),
        "account_id": account_id,
        "days_available": 1.0,
        "balances": {"available": None, "current": balance, "iso_currency_code": None},
        "transactions": [],
        "historical_balances": [
            {"date": "2025-01-01", "current": balance, "iso_currency_code": None}
        ],
    }
    item = {
        "item_id": "i",
        "institution_name": None,
        "institution_id": None,
        "date_last_updated": timestamp,
    }
    header = {
        "asset_report_id": report_id,
        "date_generated": timestamp,
        "days_requested": 731,
    }
    return {"report": {**header, "items": [{**item, "accounts": [account]}]}}


def landed(kind, day, document, directory="in"):
    name = f"{kind}_My_Bank_202501{day:02}000000.json"
    body = document if isinstance(document, str) else json.dumps(document)
    return {
        "file_path": f"{directory}/{name}",
        "file_name": name,
        "landed_at": datetime(2025, 1, day),
        "body": body,
    }


def files(spark, *rows):
    return make_raw_dataframe(spark, "landed_files", list(rows))
