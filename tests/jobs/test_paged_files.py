"""Tests for loading files in pages. The data is synthetic, and some of it is intentionally corrupted or padded."""

import json

import pytest

from bankloom.jobs import imports
from bankloom.jobs.imports import register_files, import_files
from bankloom.operators import json_chunks
from bankloom.plans.merging import flatten_transactions
from bankloom.schema import tables
from bankloom.sources.landing import list_landing_folder, read_landing_folder
from tests.support.frames import collect_sorted_tuples
from tests.support.samples import card, series, transaction

ID_AND_FIELDS = list(dict.fromkeys(["transaction_id", *tables.TRANSACTION_FIELDS]))

RECORDS = json.dumps(
    [
        transaction(f"t{n % 4}", amount=n, name='é😀 "],[7] \\', category=["a", "[1]"])
        for n in range(9)
    ],
    ensure_ascii=False,
)
CARDS = json.dumps([card("a", [1, 2]), card("b"), card("a", [3])], indent=2)
RECURRING_STREAMS = json.dumps([series("s1", "t1", "t2"), series("s2")])
ACCOUNTS = json.dumps([{"account_id": str(n), "balances": {}} for n in range(20)])
CATEGORIES = json.dumps(
    [
        {"category_id": str(n), "group": "place", "hierarchy": ["A", "B"]}
        for n in range(12)
    ]
)

# File kind -> file body -> expected record count or rejection reason.
EXPECTED_OUTCOMES = {
    "transactions": {
        RECORDS: 9,
        " [ ] ": 0,
        " \n": "empty",
        "[,]": "malformed",
        RECORDS[:-1]: "malformed",
        RECORDS[:-1] + " " * 700 + ",]": "malformed",
        RECORDS[:-1] + "}": "malformed",
        RECORDS * 2: "malformed",
        "[null, " + RECORDS[1:-1] + ", 1 2]": "malformed",
        '{"transactions": [null]}': "wrong_root",
        "7": "wrong_root",
        RECORDS.replace('"amount": 5', '"amount": "5"')[:-1] + ", null]": "invalid",
    },
    "liabilities": {
        f'{{"student": [1, [2], {{}}], "note": "[5]", "credit": {CARDS}, "other": {{"credit": [3]}}}}': 3,
        f'{{"credit": [null], "credit": {CARDS}}}': 3,
        f'{{"credit": {CARDS}, "credit": []}}': 0,
        f'{{"credit": {CARDS}, "student": [1 2]}}': "malformed",
        CARDS: "wrong_root",
        f'{{"student": {CARDS}}}': "invalid",
        f'{{"credit": {CARDS.replace("false", "null")}}}': "invalid",
    },
    "recurring_transactions": {
        f'{{"outflow_streams": {RECURRING_STREAMS}, "inflow_streams": {RECURRING_STREAMS.replace("s1", "s3")}}}': 4,
        f'{{"outflow_streams": {RECURRING_STREAMS}}}': "invalid",
    },
    "accounts": {ACCOUNTS: 20},
    "categories": {f'{{"categories": {CATEGORIES}}}': 12},
}


def test_paged_and_whole_file_reads_give_same_records_positions_and_errors(
    spark, warehouse, tmp_path, monkeypatch
):
    (folder := tmp_path / "in").mkdir()
    expected = {}
    for kind, bodies in EXPECTED_OUTCOMES.items():
        for day, (body, outcome) in enumerate(bodies.items(), 1):
            (folder / (name := f"{kind}_Bank_202501{day:02}000000.json")).write_text(
                body, encoding="utf-8"
            )
            expected[name] = outcome
    files_df = list_landing_folder(spark, str(folder))

    def register_and_verify():
        registration = register_files(
            warehouse.begin(), files_df, list(EXPECTED_OUTCOMES)
        )
        record_counts = dict(
            collect_sorted_tuples(registration.admitted, "file_name", "n_records")
        )
        records_df = registration.checked.records.filter("row_pos IS NOT NULL").select(
            "file_name", "row_pos", *EXPECTED_OUTCOMES
        )
        sorted_records = sorted(
            (row for row in records_df.collect() if row.file_name in record_counts),
            key=lambda row: row[:2],
        )
        rejected = collect_sorted_tuples(
            registration.rejected, "file_name", "problem", "detail"
        )
        assert (
            record_counts | {name: problem for name, problem, _ in rejected} == expected
        )
        return sorted_records, rejected, registration.checked.verdicts.count()

    *whole_file_results, n_files = register_and_verify()
    monkeypatch.setattr(imports, "WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(json_chunks, "CHUNK_BYTES", 601)
    *paged_results, n_pages = register_and_verify()
    assert (
        paged_results == whole_file_results
        and n_files == len(expected)
        and n_pages > 2 * n_files
    )


@pytest.mark.parametrize("scan", [list_landing_folder, read_landing_folder])
def test_oversized_liabilities_file_loads_in_order(spark, warehouse, tmp_path, scan):
    (folder := tmp_path / "in").mkdir()
    cards = [card(str(n % 1000), [n // 1000], note="x" * 100_000) for n in range(1400)]
    (path := folder / "liabilities_Bank_20250101000000.json").write_text(
        json.dumps({"credit": cards})
    )
    assert path.stat().st_size > json_chunks.MAX_ELEMENT_BYTES

    assert import_files(
        warehouse, scan(spark, str(folder), ["liabilities"]), ["liabilities"]
    ) == {"liabilities": 1}
    current_rates = collect_sorted_tuples(
        warehouse.read(tables.CREDIT_TABLES.children), "account_id", "apr_percentage"
    )
    assert sorted(current_rates) == sorted((str(n), int(n < 400)) for n in range(1000))
    assert collect_sorted_tuples(
        warehouse.read(tables.CREDIT_TABLES.history), "row_pos"
    ) == [(n,) for n in range(400)]
    assert warehouse.read(tables.REJECTED_FILES).isEmpty()
