"""Reports on landed files match results from Python's standard JSON and CSV readers."""

import csv
import io
import re
from decimal import Decimal
from bankloom.plans import enriching
from bankloom.schema.documents import MONEY_TYPE, TRANSACTION
from bankloom.sources.statement_files import STATEMENT_COLUMNS
from tests.support.data_sets import on_every_data_set
from tests.support.frames import assert_same_rows, read_raw_rows
from tests.support.model import convert_field, landed_files, try_convert


def load_transaction_array_files(data_dir):
    return [
        file
        for file in landed_files(data_dir, "transactions")
        if isinstance(file["document"], list)
    ]


def objects_at(file, key):
    elements = file["document"].get(key) if isinstance(file["document"], dict) else None
    return (
        [element for element in elements if isinstance(element, dict)]
        if isinstance(elements, list)
        else []
    )


def sum_or_none(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def has_expected_root_type(file):
    return isinstance(
        file["document"],
        list if file["kind"] in ("transactions", "accounts", "enriched") else dict,
    )


def find_field_errors(record):
    if not isinstance(record, dict):
        yield "$", "invalid"
        return
    for name, field in TRANSACTION.fields.items():
        try:
            convert_field(record, name, field)
        except ValueError:
            yield name, (
                "missing"
                if name not in record
                else "null" if record[name] is None else "invalid"
            )


def read_csv_folder(folder):
    return [
        row
        for part in folder.glob("*.csv")
        for row in csv.DictReader(io.StringIO(part.read_text()))
    ]


def statement_requests(file):
    reader = csv.DictReader(io.StringIO(file["body"], newline=""))
    if not set(STATEMENT_COLUMNS) <= set(reader.fieldnames or ()):
        return
    for fields in reader:
        row = {name: fields[name] or None for name in STATEMENT_COLUMNS}
        numeric_match = re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", row["amount"] or "")
        row["amount"] = numeric_match and try_convert(
            abs(Decimal(row["amount"])), MONEY_TYPE
        )
        if None in (row["city"], row["region"]):
            row |= {"city": None, "region": None}
        if row["direction"] in ("INFLOW", "OUTFLOW") and all(
            row[name] is not None for name in STATEMENT_COLUMNS[:4]
        ):
            yield {"file_path": file["file_path"], **row}


@on_every_data_set
def test_statement_files_are_enriched_with_highest_priority_rule(spark, data_dir):
    rules = sorted(
        (rule for rule in read_raw_rows(data_dir, "merchant_rules") if rule["pattern"]),
        key=lambda rule: (
            rule["priority"] is None,
            rule["priority"],
            -len(rule["pattern"]),
            rule["rule_id"],
        ),
    )
    expected = []
    for file in landed_files(data_dir, "statement"):
        for request in statement_requests(file):
            matched_rule = next(
                (
                    rule
                    for rule in rules
                    if rule["pattern"].lower() in request["description"].lower()
                ),
                {},
            )
            expected.append(
                request
                | {
                    name: matched_rule.get(name)
                    for name in ("rule_id", "merchant_name", "category_id")
                }
            )
    assert_same_rows(enriching.enrich_statement_csv(spark, data_dir), expected)
    assert_same_rows(enriching.enrich_statement_folder(spark, data_dir), expected)
