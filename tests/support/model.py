"""Row-by-row reference implementations of parsing, validation, loading and pagination, used to verify the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from bankloom.functions.file_names import FILE_EXTENSIONS
from bankloom.schema.documents import DOCUMENT_SCHEMAS
from bankloom.schema.shapes import (
    Date,
    Boolean,
    ListOf,
    Number,
    Record,
    Text,
    Timestamp,
)
from tests.support.frames import read_raw_rows

MALFORMED = object()
RETRYABLE_ERRORS = {
    ("transactions", "RATE_LIMIT_EXCEEDED"),
    ("liabilities", "RATE_LIMIT_EXCEEDED"),
    ("recurring_transactions", "RATE_LIMIT_EXCEEDED"),
    ("asset_report", "PRODUCT_NOT_READY"),
}


def require(condition):
    if not condition:
        raise ValueError("does not fit")


def parse_json(body):
    try:
        return json.loads(
            body or "", parse_float=Decimal, parse_constant=lambda _: require(False)
        )
    except ValueError:
        return MALFORMED


def is_number(value):
    return type(value) in (int, Decimal)


def get_string_field(record, key):
    value = record.get(key) if isinstance(record, dict) else None
    return value if isinstance(value, str) else None


def convert(value, schema):
    """Convert a value to the type defined by its schema. Raise ValueError if validation fails."""
    match schema:
        case Record():
            require(isinstance(value, dict))
            return {
                name: convert_field(value, name, field)
                for name, field in schema.fields.items()
            }
        case ListOf():
            require(isinstance(value, list))
            elements = [convert(element, schema.element) for element in value]
            require(
                schema.max_joined_length is None
                or len(", ".join(elements)) <= schema.max_joined_length
            )
            return elements
        case Text():
            require(
                isinstance(value, str)
                and len(value) <= (schema.max_length or len(value))
            )
            return value
        case Number(sql="INT"):
            require(is_number(value) and -(2**31) <= int(value) < 2**31)
            return int(value)
        case Number():
            precision, scale = map(int, re.findall(r"\d+", schema.sql))
            require(is_number(value) and abs(value) < 10**precision)
            rounded = Decimal(value).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
            require(abs(rounded) < 10 ** (precision - scale))
            return rounded
        case Boolean():
            require(isinstance(value, bool))
            return value
        case Date():
            require(isinstance(value, str) and len(value) == 10)
            return date.fromisoformat(value)
        case Timestamp():
            require(isinstance(value, str) and len(value) >= 16)
            return datetime.fromisoformat(value).replace(tzinfo=None)


def convert_field(record, name, field):
    if record.get(name) is None:
        require(field.may_be_null if name in record else field.may_be_missing)
        return None
    return convert(record[name], field.shape)


def try_convert(value, schema):
    try:
        return convert(value, schema)
    except ValueError:
        return None


def landed_files(data_dir, *kinds):
    """Return files of the given kinds sorted by file timestamp, with ``kind``, ``bank`` and the parsed ``document``."""
    files = []
    for file in read_raw_rows(data_dir, "landed_files"):
        name = file["file_name"]
        for kind in kinds:
            if name.startswith(f"{kind}_") and name.endswith(
                f".{FILE_EXTENSIONS[kind]}"
            ):
                bank, _, timestamp_str = (
                    name[len(kind) + 1 :].rpartition(".")[0].rpartition("_")
                )
                try:
                    require(len(timestamp_str) == 14 and timestamp_str.isdigit())
                    file_time = datetime.strptime(timestamp_str, "%Y%m%d%H%M%S")
                except ValueError:
                    file_time = file["landed_at"]
                files.append(
                    {
                        **file,
                        "kind": kind,
                        "bank": bank,
                        "time": file_time,
                        "document": parse_json(file["body"]),
                    }
                )
    return sorted(
        files,
        key=lambda file: (
            file["time"],
            file["file_name"],
            file["landed_at"],
            file["file_path"],
        ),
    )


def sort_by_arrival(files):
    return sorted(files, key=lambda file: (file["landed_at"], file["file_path"]))


class ReferenceDatabase:
    """In-memory model that loads files and records sequentially, tracking each record's source ``file``."""

    def __init__(self, files=()):
        self.loaded = {}
        self.statuses = {}
        self.current = defaultdict(dict)
        self.history = defaultdict(list)
        self.series, self.members = {}, {}
        self.reports = {}
        self.items = {}
        self.asset_accounts = {}
        self.asset_transactions = {}
        self.balances = []
        self.n_records = Counter()
        self.load(files)

    def load(self, files):
        for file in files:
            dedup_key = (
                file["file_path"]
                if file["kind"] == "asset_report"
                else file["file_name"]
            )
            document = try_convert(file["document"], DOCUMENT_SCHEMAS[file["kind"]])
            status = (
                "skipped"
                if dedup_key in self.loaded
                else "rejected" if document is None else "imported"
            )
            self.statuses[file["file_path"]] = status
            if status == "imported":
                self.loaded[dedup_key] = file
                self._load_document(file, document)

    def _load_document(self, file, document):
        match file["kind"]:
            case "transactions":
                self._replace(file, document, "transaction_id")
            case "accounts":
                self._replace(file, document, "account_id")
            case "categories":
                self._replace(file, document["categories"], "category_id")
            case "liabilities":
                self._replace(file, document["credit"], "account_id")
            case "recurring_transactions":
                self._add_series(file, document["inflow_streams"], "INFLOW")
                self._add_series(file, document["outflow_streams"], "OUTFLOW")
            case "asset_report":
                self._add_report(file, document["report"])

    def _replace(self, file, records, key_field):
        current = self.current[file["kind"]]
        for record in records:
            self.n_records[file["file_path"]] += 1
            if record[key_field] in current:
                self.history[file["kind"]].append(
                    {**current[record[key_field]], "displaced_by": file["file_path"]}
                )
            current[record[key_field]] = {**record, "file": file}

    def _add_series(self, file, records, direction):
        for record in records:
            self.n_records[file["file_path"]] += 1
            series_key = (direction, record["stream_id"])
            if series_key not in self.series:
                self.series[series_key] = {
                    **record,
                    "direction": direction,
                    "file": file,
                }
                for transaction_id in record["transaction_ids"]:
                    self.members.setdefault((direction, transaction_id), series_key)

    def _add_report(self, file, report):
        self.reports.setdefault(report["asset_report_id"], report)
        for item in report["items"]:
            self.items.setdefault(item["item_id"], item)
            for account in item["accounts"]:
                parent_ids = {
                    "item_id": item["item_id"],
                    "asset_report_id": report["asset_report_id"],
                }
                self.asset_accounts.setdefault(
                    account["account_id"], {**account, **parent_ids, "file": file}
                )
                for transaction in account["transactions"]:
                    self.n_records[file["file_path"]] += 1
                    self.asset_transactions.setdefault(
                        transaction["transaction_id"], {**transaction, "file": file}
                    )
                for balance in account["historical_balances"]:
                    self.balances.append(
                        {**balance, "account_id": account["account_id"], "file": file}
                    )


def replayed_fetches(
    data_dir, paginated_kind="transactions", records_key="transactions"
):
    """Replay recorded fetches in run order, returning the retry wait count, error, pages and document for each."""
    replies_by_fetch = defaultdict(lambda: defaultdict(dict))
    for reply in read_raw_rows(data_dir, "provider_replies"):
        replies_by_fetch[reply["run_at"], reply["token_id"], reply["kind"]][
            reply["page_offset"]
        ][reply["attempt"]] = reply
    return [
        {
            "run_at": run_at,
            "token_id": token_id,
            "kind": kind,
            **_replay_fetch(
                kind, replies_by_offset, kind == paginated_kind and records_key
            ),
        }
        for (run_at, token_id, kind), replies_by_offset in sorted(
            replies_by_fetch.items()
        )
    ]


def _replay_fetch(kind, replies_by_offset, records_key):
    fetch = {
        "n_waits": 0,
        "error_code": None,
        "pages": [],
        "document": [],
        "body": None,
    }
    while True:
        offset = len(fetch["document"])
        replies = [reply for _, reply in sorted(replies_by_offset[offset].items())]
        while replies and (kind, replies[0]["error_code"]) in RETRYABLE_ERRORS:
            fetch["n_waits"] += 1
            replies.pop(0)
        if not replies or replies[0]["error_code"] is not None:
            return {
                **fetch,
                "error_code": replies[0]["error_code"] if replies else "NO_REPLY",
            }
        page = parse_json(replies[0]["body"])
        if not records_key and page is not MALFORMED:
            return {**fetch, "document": page, "body": replies[0]["body"]}
        is_page = isinstance(page, dict) and isinstance(page.get(records_key), list)
        if not is_page or type(page.get(f"total_{records_key}")) is not int:
            return {**fetch, "error_code": "BAD_REPLY"}
        fetch["pages"].append({**page, "offset": offset})
        fetch["document"] += page[records_key]
        if (
            not page[records_key]
            or len(fetch["document"]) >= page[f"total_{records_key}"]
        ):
            return fetch
