"""Schemas of the raw input tables, which hold source data before validation and merging."""

from bankloom.schema import documents

MONEY = documents.MONEY_TYPE.sql

# Sort key for the versions of a fetched record, oldest first. Rows that tie are exact duplicates.
FETCH_ORDER = ("fetched_at", "fetch_id", "row_pos")

_FETCH_COLUMNS = {
    "fetch_id": "BIGINT",
    "row_pos": "INT",
    "token_id": "BIGINT",
    "fetched_at": "TIMESTAMP_NTZ",
    "received_at": "TIMESTAMP_NTZ",
}
_CURRENCY_AMOUNT_TYPE = f"STRUCT<amount: {MONEY}, iso_currency_code: STRING>"

RAW_TABLES: dict[str, dict[str, str]] = {
    "bank_logins": {
        "token_id": "BIGINT",
        "access_token": "STRING",
        "bank_name": "STRING",
        "bank_id": "STRING",
        "products": "STRING",
        "accounts": "STRING",
    },
    "institutions": {
        "institution_id": "STRING",
        "name": "STRING",
        "country_code": "STRING",
    },
    "merchant_rules": {
        "rule_id": "BIGINT",
        "pattern": "STRING",
        "merchant_name": "STRING",
        "category_id": "STRING",
        "priority": "INT",
    },
    "card_statements": {
        "transaction_id": "BIGINT",
        "account_id": "STRING",
        "posted_date": "DATE",
        "payeee": "STRING",  # transaction description; the misspelling matches the source database
        "amount": MONEY,
    },
    "fetched_transactions": {**_FETCH_COLUMNS, **documents.TRANSACTION.types()},
    "fetched_accounts": {**_FETCH_COLUMNS, **documents.ACCOUNT.types()},
    "fetched_credit": {**_FETCH_COLUMNS, **documents.CREDIT.types()},
    "fetched_series": {
        **_FETCH_COLUMNS,
        "direction": "STRING",
        **documents.RECURRING_STREAM.types(),
        "average_amount": _CURRENCY_AMOUNT_TYPE,
        "last_amount": _CURRENCY_AMOUNT_TYPE,
    },
    "fetched_categories": {
        "fetch_id": "BIGINT",
        "row_pos": "INT",
        "fetched_at": "TIMESTAMP_NTZ",
        "category_id": "STRING",
        "category_group": "STRING",
        "hierarchy": "ARRAY<STRING>",
    },
    "asset_reports": {
        "fetch_id": "BIGINT",
        "fetched_at": "TIMESTAMP_NTZ",
        **documents.ASSET_REPORT.scalar_types(),
        "report_items": f"ARRAY<{documents.ASSET_ITEM.sql}>",
    },
    "landed_files": {
        "file_path": "STRING",
        "file_name": "STRING",
        "landed_at": "TIMESTAMP_NTZ",
        "body": "STRING",
    },
    "provider_replies": {
        "token_id": "BIGINT",
        "kind": "STRING",
        "run_at": "TIMESTAMP_NTZ",
        "page_offset": "INT",
        "attempt": "INT",
        "replied_at": "TIMESTAMP_NTZ",
        "error_code": "STRING",
        "body": "STRING",
    },
}
