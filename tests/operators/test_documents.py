"""Tests for strict JSON parsing and schema validation. All documents, including corrupt ones, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from functools import reduce
from operator import getitem

import pytest
from pyspark.sql import functions as F

from bankloom.operators.documents import (
    corruption_reason,
    document_validation_error,
    parse_documents,
)
from bankloom.operators.validation import cast_document
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.session import ALLOW_DUPLICATE_KEYS_CONF
from tests.support.awkward_tables import EdgeCaseGenerator
from tests.support.model import parse_json, try_convert
from tests.support.samples import asset_report, card, series, transaction


def evaluate_on_documents(spark, kind, bodies, column):
    raw_df = spark.createDataFrame(
        [(i, kind, body) for i, body in enumerate(bodies)], ["place", "kind", "body"]
    )
    return [
        row.finding
        for row in sorted(
            parse_documents(raw_df).select("place", column.alias("finding")).collect()
        )
    ]


def test_body_must_be_exactly_one_json_value(spark):
    expected = {
        " \n[ ]\r\n": None,
        "[null, 1]": None,
        " \t\r\n": "empty",
        "[] []": "malformed",
        "[],[]": "malformed",
        "[]]": "malformed",
        '["cut': "malformed",
        "[1,]": "malformed",
        '[],["x"]': "malformed",
        "[01]": "malformed",
        '["a\tb"]': "malformed",
        '[{"a": 1]': "malformed",
        '[{"a": }, 1]': "malformed",
        "[NaN]": "malformed",
        "['a']": "malformed",
        "null": "wrong_root",
        "{}": "wrong_root",
        '"[]"': "wrong_root",
    }
    assert evaluate_on_documents(
        spark, "transactions", expected, corruption_reason()
    ) == list(expected.values())


def test_validation_errors_include_field_path(spark):
    without_amount = {
        name: value for name, value in transaction("t").items() if name != "amount"
    }
    cases = [
        (transaction("t", amount=None, unknown={"amount": "x"}), None),
        (without_amount, "$[].amount is missing"),
        (transaction("t", amount="1.00"), "$[].amount is invalid"),
        (transaction("t", amount=99999999.994), None),
        (transaction("t", amount=99999999.995), "$[].amount is invalid"),
        (
            transaction("t", personal_finance_category=None),
            "$[].personal_finance_category is null",
        ),
        (transaction("t", name="🌿" * 255), None),
        (
            transaction("t", location={"postal_code": "9" * 21}),
            "$[].location.postal_code is invalid",
        ),
        (transaction("t", category=["x" * 127, "y" * 126]), None),
        (transaction("t", category=["x" * 127, "y" * 127]), "$[].category is invalid"),
        (transaction("t", counterparties=[None]), "$[].counterparties[] is invalid"),
        (transaction("t", date="2025-02-29"), "$[].date is invalid"),
        (transaction("t", datetime="2025-02-28"), "$[].datetime is invalid"),
        (transaction(7), "$[].transaction_id is invalid"),
        (None, "$[] is invalid"),
    ]
    bodies = [json.dumps([transaction("fine"), record]) for record, _ in cases]
    assert evaluate_on_documents(
        spark, "transactions", bodies, document_validation_error(DOCUMENT_SCHEMAS)
    ) == [error for _, error in cases]


def test_reports_validation_errors_in_nested_fields(spark):
    body = json.dumps({"credit": [card("a", rates=[1000])]})
    expected_error = "$.credit[].aprs[].apr_percentage is invalid"
    assert evaluate_on_documents(
        spark, "liabilities", [body], document_validation_error(DOCUMENT_SCHEMAS)
    ) == [expected_error]


def test_casts_values_from_their_literal_text(spark):
    record_json = json.dumps(
        transaction("t", amount="replaced", datetime="2025-03-09T02:30+05:30")
    )
    body = f'[{record_json[:-1]}, "amount": 1005e-3}}]'
    ((typed_record,),) = evaluate_on_documents(
        spark,
        "transactions",
        [body],
        cast_document("records", DOCUMENT_SCHEMAS["transactions"]),
    )
    assert (typed_record.amount, typed_record.datetime) == (
        Decimal("1.01"),
        datetime(2025, 3, 9, 2, 30),
    )


def test_timestamps_accept_iso_8601_basic_format_and_decimal_comma(spark):
    expected = {
        "20250101T100005Z": datetime(2025, 1, 1, 10, 0, 5),
        "20250101T1030-0500": datetime(2025, 1, 1, 10, 30),
        "2025-01-01T10:00:00,5Z": datetime(2025, 1, 1, 10, 0, 0, 500_000),
        "20250101T10:00:00": None,
        "20250230T100000": None,
    }
    bodies = [json.dumps([transaction("t", datetime=text)]) for text in expected]
    timestamp_col = cast_document("records", DOCUMENT_SCHEMAS["transactions"])[
        0
    ].datetime
    assert evaluate_on_documents(spark, "transactions", bodies, timestamp_col) == list(
        expected.values()
    )


def with_text_at_path(document, path, length):
    """Return the document as JSON with ``path`` (e.g. ``0.location.city``) set to a string of the given length."""
    document_copy = json.loads(json.dumps(document))
    *parent_keys, leaf_key = (
        int(segment) if segment.isdigit() else segment for segment in path.split(".")
    )
    reduce(getitem, parent_keys, document_copy)[leaf_key] = "x" * length
    return json.dumps(document_copy)


def test_string_length_limits_are_inclusive(spark):
    currency_limits = {"iso_currency_code": 10, "unofficial_currency_code": 10}
    account_path = "report.items.0.accounts.0"
    report = asset_report("r", "a", 1)
    report["report"]["items"][0]["accounts"][0]["transactions"] = [
        transaction("t", original_description=None)
    ]
    documents = {
        "transactions": [
            transaction("t", counterparties=[{}], personal_finance_category={})
        ],
        "accounts": [{"account_id": "a", "balances": {}}],
        "categories": {
            "categories": [{"category_id": "1", "group": "g", "hierarchy": []}]
        },
        "liabilities": {"credit": [card("a", [1])]},
        "recurring_transactions": {
            "inflow_streams": [series("s")],
            "outflow_streams": [],
        },
        "asset_report": report,
    }
    limits = {
        "transactions": {
            "0": {
                "transaction_id": 255,
                "name": 255,
                "payment_channel": 50,
                "transaction_type": 50,
                **currency_limits,
            },
            "0.location": {
                "city": 255,
                "region": 50,
                "postal_code": 20,
                "country": 50,
                "store_number": 50,
            },
            "0.counterparties.0": {
                "name": 255,
                "type": 50,
                "confidence_level": 50,
                "phone_number": 50,
            },
            "0.personal_finance_category": {"primary": 255, "confidence_level": 50},
        },
        "accounts": {
            "0": {
                "account_id": 255,
                "mask": 10,
                "name": 255,
                "type": 50,
                "subtype": 50,
            },
            "0.balances": {**currency_limits, "iso_currency_code": 3},
        },
        "categories": {"categories.0": {"category_id": 8, "group": 50}},
        "liabilities": {
            "credit.0": {"account_id": 255},
            "credit.0.aprs.0": {"apr_type": 255},
        },
        "recurring_transactions": {
            "inflow_streams.0": {"stream_id": 255, "frequency": 50, "status": 50},
            "inflow_streams.0.personal_finance_category": {"confidence_level": 50},
        },
        "asset_report": {
            "report": {"asset_report_id": 50, "client_report_id": 50},
            "report.items.0": {
                "item_id": 50,
                "institution_name": 100,
                "institution_id": 50,
            },
            account_path: {
                "account_id": 50,
                "mask": 10,
                "name": 50,
                "official_name": 100,
                "type": 50,
                "subtype": 50,
            },
            f"{account_path}.balances": currency_limits,
            f"{account_path}.historical_balances.0": currency_limits,
            f"{account_path}.transactions.0": {
                "transaction_id": 50,
                "account_id": 50,
                **currency_limits,
            },
        },
    }
    for kind, document in documents.items():
        limits_by_path = {
            f"{parent}.{key}": limit
            for parent, field_limits in limits[kind].items()
            for key, limit in field_limits.items()
        }
        bodies = [
            with_text_at_path(document, path, limit + excess)
            for path, limit in limits_by_path.items()
            for excess in (0, 1)
        ]
        assert evaluate_on_documents(
            spark, kind, bodies, F.isnotnull(document_validation_error([kind]))
        ) == [False, True] * len(limits_by_path)


def test_parsing_raises_instead_of_overriding_session_config(spark):
    session = spark.newSession()
    session.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "false")
    with pytest.raises(RuntimeError, match=ALLOW_DUPLICATE_KEYS_CONF):
        parse_documents(session.sql("SELECT '[]' AS body"))
    assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_validation_matches_reference_on_randomly_corrupted_documents(spark):
    generator = EdgeCaseGenerator(seed=2)
    for kind, schema in DOCUMENT_SCHEMAS.items():
        bodies = [
            generator.body(generator.document(schema), spoil_share=0.6)
            for _ in range(600)
        ]
        expected = [
            try_convert(parse_json(body), schema) is not None for body in bodies
        ]
        assert (
            evaluate_on_documents(
                spark,
                kind,
                bodies,
                F.isnull(
                    F.coalesce(corruption_reason(), document_validation_error([kind]))
                ),
            )
            == expected
        )
        assert 100 < sum(expected) < 500
