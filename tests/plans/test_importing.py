"""File imports match a reference model that loads files and records sequentially."""

from collections import Counter
from datetime import datetime
from bankloom.plans import streams
from tests.support.data_sets import on_every_data_set
from tests.support.frames import assert_same_rows
from tests.support.model import ReferenceDatabase, sort_by_arrival, landed_files


def assert_matches(actual_df, expected):
    """Compare only the columns of `actual_df`; the reference model's rows may have extra fields."""
    assert_same_rows(
        actual_df, [{name: row[name] for name in actual_df.columns} for row in expected]
    )


def count_records_per_file(*record_groups):
    return Counter(
        record["file"]["file_path"] for records in record_groups for record in records
    )


def flatten_balances(account):
    column_mapping = {
        "available": "available_balance",
        "current": "current_balance",
        "limit": "balance_limit",
    }
    return {
        column_mapping.get(name, name): value
        for name, value in account["balances"].items()
    }


def expected_transactions(database):
    n_history = Counter(
        record["transaction_id"] for record in database.history["transactions"]
    )
    for record in database.current["transactions"].values():
        finance_category = record["personal_finance_category"] or dict.fromkeys(
            ("primary", "detailed", "confidence_level")
        )
        structs = {
            "location": record["location"],
            "payment_meta": record["payment_meta"],
            "personal_finance_category": finance_category,
        }
        yield {
            **record["file"],
            **record,
            **{
                f"{parent}_{name}": value
                for parent, fields in structs.items()
                for name, value in fields.items()
            },
            "category": ", ".join(record["category"]),
            "n_counterparties": len(record["counterparties"] or []),
            "n_history": n_history[record["transaction_id"]],
        }


@on_every_data_set
def test_streaming_import_of_transaction_files(spark, data_dir):
    database = ReferenceDatabase(
        sort_by_arrival(landed_files(data_dir, "transactions"))
    )
    assert_matches(
        streams.stream_import_files(spark, data_dir), expected_transactions(database)
    )


@on_every_data_set
def test_streaming_import_of_other_file_kinds(spark, data_dir):
    database = ReferenceDatabase(
        sort_by_arrival(
            landed_files(
                data_dir, "liabilities", "recurring_transactions", "asset_report"
            )
        )
    )
    current_tables = (
        database.current["liabilities"],
        database.series,
        database.asset_transactions,
    )
    counts = {
        "n_records": database.n_records,
        "n_kept": count_records_per_file(
            *(records.values() for records in current_tables)
        ),
        "n_balances": count_records_per_file(database.balances),
    }
    expected = (
        file | {name: count[file["file_path"]] for name, count in counts.items()}
        for file in database.loaded.values()
    )
    assert_matches(streams.stream_import_other_kinds(spark, data_dir), expected)
