"""Generate small synthetic raw tables that cover edge cases.

Values are drawn from small pools, so ties, duplicates, cycles and boundary dates are common. Nullable
fields are often null, and the documents include deliberately corrupted text.
"""

import csv
import io
import json
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from bankloom.schema.documents import DOCUMENT_SCHEMAS, TRANSACTION
from bankloom.schema.raw import RAW_TABLES
from bankloom.schema.shapes import (
    Date,
    Boolean,
    ListOf,
    Number,
    Record,
    Text,
    Timestamp,
)
from bankloom.sources.statement_files import STATEMENT_COLUMNS
from tests.support.frames import arrow_schema

# The third timestamp does not exist in the session time zone: it falls in a daylight saving time gap.
TIMESTAMPS = [
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 30, 23, 59, 59),
    datetime(2025, 5, 1),
    datetime(2025, 5, 20, 8),
    datetime(2025, 6, 1),
    datetime(2025, 6, 30, 12),
    datetime(2025, 7, 1),
]
DATES = [
    date(2025, 5, 1) + timedelta(days=offset)
    for offset in (-14, -7, -3, -1, 0, 0, 1, 2, 4, 7, 14)
]
EDGE_CASE_DATES = [
    date(2020, 6, 30),
    date(2020, 7, 1),
    date(2024, 2, 29),
    date(2024, 8, 31),
    date(2025, 3, 1),
    date(2025, 7, 1),
]
BANKS = [
    "Crédit Nord",
    "CRE\u0301DIT",
    " nord ",
    "My_100% Bank+",
    "Nord",
    "",
    "a:b*[c]",
]
DESCRIPTIONS = [
    "Corner Café",
    " corner café ",
    "CORNER CAFE #12  TOWN",
    "Corner Cafe",
    "100% Fuel_*",
    'Say "hi", ok',
    "line\nbreak",
    "🌿 shop",
    "",
    " ",
    "42",
    "x" * 300,
]
TRANSACTION_IDS = [f"t{index}" for index in range(150)] + ["", "T1", "🌿", "\uffee"]

VALUE_POOLS = {
    "transaction_id": TRANSACTION_IDS + ["t0"] * 60,
    "pending_transaction_id": TRANSACTION_IDS + ["unknown"] * 20,
    "transaction_ids": TRANSACTION_IDS[:12] + ["unknown"],
    "account_id": ["a1"] * 6 + ["a2"] * 4 + ["a3", "A1", "a4"],
    "stream_id": [f"s{index}" for index in range(14)],
    "asset_report_id": [f"r{index}" for index in range(6)],
    "item_id": ["i1", "i2", "i3", "i4"],
    "category_id": ["001", "002", "003", "004"],
    "iso_currency_code": ["CAD", "CAD", "CAD", "USD"],
    "direction": ["INFLOW", "OUTFLOW", "OUTFLOW", "outflow"],
    "frequency": ["WEEKLY", "BIWEEKLY", "MONTHLY", "MONTHLY", "ANNUALLY", "UNKNOWN"],
    "type": ["credit", "loan", "depository", "Credit"],
    "name": DESCRIPTIONS[:-1],
    "merchant_name": DESCRIPTIONS[:-1] + ["Corner Café"] * 12,
    "merchant_entity_id": [f"e{index}" for index in range(4000)] + [""] * 2000,
    "payeee": DESCRIPTIONS[:8] * 40 + DESCRIPTIONS,
    "pattern": [
        "corner",
        "CORNER",
        "café",
        "corner café",
        "%",
        "_*",
        "e",
        "",
        " ",
        "🌿",
        "\n",
        "x" * 40,
        "none",
    ],
    "bank_name": BANKS,
    "bank_id": ["b1", "b2", "b3", "b9"],
    "access_token": ["made-up-reference", "made-up-reference", "another", " ", ""],
}
WORDS = ["x", "y", "Zé", "", "(none)"]
AMOUNTS = [
    "5.00",
    "5.00",
    "5.00",
    "-5.00",
    "-5.00",
    "0.00",
    "0.01",
    "12.35",
    "-12.35",
    "999.99",
]

# Text between @ signs is serialized as an unquoted JSON number.
JSON_NUMBERS = [
    "@1.005@",
    "@-1.005@",
    "@1005e-3@",
    "@12@",
    "@0.1234567891@",
    "@99.994999@",
    "@-0.0@",
]
JSON_TIMESTAMPS = [
    "2025-03-09T02:30:00Z",
    "2025-01-02T03:04:05.678901+05:30",
    "2025-01-02T03:04Z",
    "2025-01-02T03:04:05",
]
INVALID_VALUES = [
    None,
    True,
    7,
    "7",
    "",
    [],
    {},
    [None],
    [3],
    ["y" * 127] * 2,
    "é" * 256,
    "@99999999.995@",
    "@1e400@",
    "2025-02-30",
    "2025-1-2",
    "2025-01-02\n",
    "2025-01-02T25:00:00",
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.choice = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def typed(self, name, data_type, null_share=0.1):
        if self.chance(null_share):
            return None
        if pa.types.is_struct(data_type):
            return {
                field.name: self.typed(field.name, field.type) for field in data_type
            }
        if pa.types.is_list(data_type):
            return [
                self.typed(name, data_type.value_type)
                for _ in range(self.random.randint(0, 4))
            ]
        if pa.types.is_string(data_type):
            return self.choice(VALUE_POOLS.get(name, WORDS))
        if pa.types.is_decimal(data_type):
            return Decimal(self.choice(AMOUNTS))
        if pa.types.is_date(data_type):
            return self.choice(EDGE_CASE_DATES if self.chance(0.2) else DATES)
        if pa.types.is_timestamp(data_type):
            return self.choice(TIMESTAMPS)
        if pa.types.is_boolean(data_type):
            return self.chance(0.25 if name == "pending" else 0.6)
        return self.random.randint(1, 12)

    def row(self, schema, non_nullable=(), null_share=0.1, **overrides):
        return {
            f.name: self.typed(
                f.name, f.type, 0 if f.name in non_nullable else null_share
            )
            for f in schema
        } | overrides

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def fetched(self, table_name, n_fetches, max_rows, non_nullable=(), null_share=0.1):
        """Generate fetched rows. Token ID and timestamps occasionally vary within a fetch; plans must allow for this."""
        schema = arrow_schema(table_name)
        metadata_columns = [
            column
            for column in ("token_id", "fetched_at", "received_at")
            if column in schema.names
        ]
        rows = []
        for fetch_id in range(1, n_fetches + 1):
            fetch_metadata = {
                column: self.typed(column, schema.field(column).type, 0)
                for column in metadata_columns
            }
            for row_pos in range(self.random.randint(1, max_rows)):
                overrides = {
                    "fetch_id": fetch_id,
                    "row_pos": row_pos,
                    **({} if self.chance(0.05) else fetch_metadata),
                }
                rows.append(
                    self.row(
                        schema,
                        (*metadata_columns, *non_nullable),
                        null_share,
                        **overrides,
                    )
                )
        return self.with_copies(rows)

    def habitual_transactions(self):
        """Generate recurring payments near each frequency's interval bounds, plus a dense cluster of equal amounts."""
        payments = []
        for index, gap in enumerate([5, 6, 7, 8, 11, 12, 16, 26, 27, 33, 349, 380] * 2):
            day = date(2025, 6, 30) - timedelta(
                days=self.choice([0, 2 * gap, 2 * gap + 1])
            )
            sign = self.choice([1, -1])
            for _ in range(self.random.randint(2, 6)):
                amount = sign * abs(Decimal(self.choice(AMOUNTS)))
                payments.append(
                    {"merchant_name": f"Biller {index}", "date": day, "amount": amount}
                )
                day -= timedelta(days=self.choice([0, gap, gap, gap, gap + 1, gap + 1]))
        for _ in range(120):
            payments.append(
                {
                    "account_id": self.choice(VALUE_POOLS["account_id"]),
                    "name": self.choice(DESCRIPTIONS[:3]),
                }
            )
        schema = arrow_schema("fetched_transactions")
        timestamp_columns = ("fetched_at", "received_at")
        defaults = {"fetch_id": 99, "token_id": 1, "account_id": "a1", "pending": False}
        return [
            self.row(
                schema,
                timestamp_columns,
                **defaults | payment,
                row_pos=row_pos,
                transaction_id=f"h{row_pos}",
            )
            for row_pos, payment in enumerate(payments)
        ]

    def document(self, schema, name=""):
        match schema:
            case Record():
                present_fields = {
                    key: field
                    for key, field in schema.fields.items()
                    if not (field.may_be_missing and self.chance(0.3))
                }
                return {
                    key: (
                        None
                        if field.may_be_null and self.chance(0.2)
                        else self.document(field.shape, key)
                    )
                    for key, field in present_fields.items()
                } | ({"Amount": {"amount": "unknown key"}} if self.chance(0.1) else {})
            case ListOf(element=element):
                return [
                    self.document(element, name)
                    for _ in range(self.random.randint(0, 3))
                ]
            case Text(max_length=max_length):
                pool = (
                    TRANSACTION_IDS[:12]
                    if name == "transaction_id"
                    else VALUE_POOLS.get(name, [*WORDS, "🌿" * (max_length or 300)])
                )
                return self.choice(pool)
            case Number():
                return self.choice(JSON_NUMBERS)
            case Boolean():
                return self.chance(0.5)
            case Date():
                return self.choice(DATES).isoformat()
            case Timestamp():
                return self.choice(JSON_TIMESTAMPS)

    def spoil(self, node):
        """Corrupt a document in place by removing or replacing one randomly chosen value."""
        if not node:
            return
        key = self.choice(list(node) if isinstance(node, dict) else range(len(node)))
        if isinstance(node[key], dict | list) and self.chance(0.85):
            self.spoil(node[key])
        elif self.chance(0.25):
            del node[key]
        else:
            node[key] = json.loads(json.dumps(self.choice(INVALID_VALUES)))

    def body(self, document, spoil_share=0.4):
        while self.chance(spoil_share):
            self.spoil(document)
        text = json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.chance(0.5)
        )
        text = re.sub('"@(.*?)@"', r"\1", text).replace(
            '"account_id":', '"account_id": 1, "account_id":', 1
        )
        corrupted_bodies = [
            "",
            " \r\n\t",
            text[:-1],
            text + "]",
            text + " x",
            text + ",1",
            "null",
            "{}",
            "[]",
            "[NaN]",
            "{'a': 1}",
        ]
        return (
            self.choice(corrupted_bodies)
            if self.chance(0.12)
            else text + self.choice(["", "\n"])
        )

    def loose_records(self, **pools):
        def make_record():
            return {
                key: self.choice([*pool, *pool, None, 1, "1", []])
                for key, pool in pools.items()
                if self.chance(0.9)
            }

        return [
            make_record() if self.chance(0.9) else self.choice([None, 3])
            for _ in range(self.random.randint(0, 6))
        ]

    def investments(self):
        id_pools = {
            "account_id": ["a1", "a2", "a3", "a4"] * 2,
            "security_id": ["x1", "x2"] * 4,
        }
        numeric_pools = dict.fromkeys(
            ("quantity", "institution_value", "cost_basis", "amount", "fees"),
            [*JSON_NUMBERS[:4], "@1e9@"],
        )
        trade_pools = {
            "investment_transaction_id": TRANSACTION_IDS[:12],
            "type": ["buy"],
            "iso_currency_code": ["CAD"],
        }
        return {
            "holdings": self.loose_records(**id_pools, **numeric_pools),
            "securities": self.loose_records(
                **id_pools, name=WORDS, ticker_symbol=WORDS, type=WORDS
            ),
            "investment_transactions": self.loose_records(
                **id_pools, **numeric_pools, **trade_pools
            ),
        }

    def statement(self):
        pools = {
            "amount": ["1.005", "-2", "0", ".5", "7.", "99999999.99"] * 3
            + ["99999999.995", "1,5", "1e2", " 3", "3\n", ""],
            "description": DESCRIPTIONS,
            "direction": VALUE_POOLS["direction"],
        }
        header = self.random.sample(
            [*STATEMENT_COLUMNS, "note"], self.choice([8, 8, 8, 7])
        )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.random.randint(0, 12)):
            fields = [
                self.choice(pools.get(column, WORDS * 2 + ['a\\"', "b\r\n"]))
                for column in header
            ]
            writer.writerow(
                self.choice([fields] * 8 + [fields[:-1], [*fields, "extra"], []])
            )
        return self.choice(
            [buffer.getvalue()] * 6
            + [buffer.getvalue().rstrip("\r\n"), buffer.getvalue()[:-9], ""]
        )

    def landed_files(self):
        kinds = ["transactions"] * 4 + [
            "liabilities",
            "recurring_transactions",
            "asset_report",
            "statement",
        ] * 2
        kinds += [
            "accounts",
            "categories",
            "enriched",
            "investments_holdings",
            "investments_transactions",
            "stray",
        ]
        timestamps = [
            "20250309023000",
            "20250501000000",
            "20250601000000",
            "20250230000000",
            "2025050100000",
            "20250501000060",
        ]
        for index in range(260):
            kind = self.choice(kinds)
            bank = self.choice(
                ["Crédit_", "My_100% Bank+_", "a:b*[c]_", "Nord_", "_", ""]
            )
            extension = self.choice(
                ["csv" if kind == "statement" else "json"] * 15 + ["JSON", "json.tmp"]
            )
            name = f"{kind}_{bank}{self.choice(timestamps)}.{extension}"
            if kind == "statement":
                body = self.statement()
            else:
                body = self.body(
                    self.document(DOCUMENT_SCHEMAS[kind])
                    if kind in DOCUMENT_SCHEMAS
                    else self.investments()
                )
            folder = self.choice(
                ["landing", "landing", "_hidden", "../outside", "/absolute"]
            )
            path = f"{folder}/{index}/{name}"
            yield {
                "file_path": path,
                "file_name": name,
                "landed_at": self.choice(TIMESTAMPS),
                "body": body,
            }

    def replies(self):
        error_codes = (
            [None] * 24
            + ["RATE_LIMIT_EXCEEDED"] * 5
            + ["PRODUCT_NOT_READY", "BANK_DOWN", ""]
        )
        kinds = ["transactions"] * 4 + ["accounts", "liabilities"] * 2
        kinds += ["asset_report", "recurring_transactions", "investments_holdings"]
        fetches = {
            (self.random.randint(1, 12), self.choice(kinds), self.choice(TIMESTAMPS))
            for _ in range(110)
        }
        for token_id, kind, run_at in sorted(fetches):
            for page_offset in range(-1, 7 if kind == "transactions" else 2):
                for attempt in self.random.sample(
                    range(5), self.choice([0, 1, 1, 2, 2, 3, 3, 3])
                ):
                    if kind == "transactions":
                        total = self.choice(
                            [3, 4, 5, 6] * 5 + [0, -1, "5", "@5.5@", None, True]
                        )
                        records = [
                            self.document(TRANSACTION)
                            for _ in range(self.choice([0, 1, 2, 2, 3, 3]))
                        ]
                        document = {
                            "transactions": records,
                            "total_transactions": total,
                        }
                    else:
                        document = (
                            self.document(DOCUMENT_SCHEMAS[kind])
                            if kind in DOCUMENT_SCHEMAS
                            else self.investments()
                        )
                    yield {
                        "token_id": token_id,
                        "kind": kind,
                        "run_at": run_at,
                        "page_offset": page_offset,
                        "attempt": attempt,
                        "replied_at": self.choice(TIMESTAMPS),
                        "error_code": self.choice(error_codes),
                        "body": (
                            None
                            if self.chance(0.03)
                            else self.body(document, spoil_share=0.15)
                        ),
                    }

    def tables(self):
        def make_rows(table_name, ids, non_nullable=()):
            schema = arrow_schema(table_name)
            return [
                self.row(schema, non_nullable, **{schema.names[0]: key}) for key in ids
            ]

        institution_countries = [
            ("b1", "CA"),
            ("b1", "US"),
            ("b2", "US"),
            ("b3", "CA"),
            ("b4", "CA"),
            ("b5", "CA"),
            ("b6", "CA"),
        ]
        transaction_rows = self.fetched(
            "fetched_transactions", 40, 20, ("transaction_id", "account_id")
        )
        statement_ids = [self.choice([None, *range(40)]) for _ in range(400)]
        return {
            "bank_logins": make_rows(
                "bank_logins", range(1, 12), ("access_token", "bank_name")
            ),
            "institutions": [
                {
                    "institution_id": key,
                    "country_code": country,
                    "name": self.choice(BANKS) + self.choice(["", " Inc"]),
                }
                for key, country in institution_countries
            ],
            "merchant_rules": make_rows("merchant_rules", range(18)),
            "card_statements": self.with_copies(
                make_rows("card_statements", statement_ids)
            ),
            "fetched_transactions": transaction_rows + self.habitual_transactions(),
            "fetched_accounts": self.fetched(
                "fetched_accounts", 25, 2, ("account_id",)
            ),
            "fetched_credit": self.fetched("fetched_credit", 25, 3),
            "fetched_series": self.fetched(
                "fetched_series", 25, 4, ("direction", "stream_id")
            ),
            "fetched_categories": self.fetched(
                "fetched_categories", 8, 4, null_share=0.04
            ),
            "asset_reports": make_rows(
                "asset_reports", range(1, 16), ("asset_report_id", "fetched_at")
            ),
            "landed_files": list(self.landed_files()),
            "provider_replies": self.with_copies(list(self.replies())),
        }


def _write(folder, tables):
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(name)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder, seed=1):
    return _write(folder, EdgeCaseGenerator(seed).tables())


def write_empty_tables(folder):
    return _write(folder, dict.fromkeys(RAW_TABLES, []))
