"""Warehouse table definitions: columns, unique keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from bankloom.schema import documents
from bankloom.schema.shapes import Record

MONEY = documents.MONEY_TYPE.sql
BALANCE = documents.BALANCE_TYPE.sql
TIMESTAMP_TYPE = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class Clustering:
    """Sort order for writing data files. If ``is_gathered``, rows are first repartitioned by the leading column."""

    columns: tuple[str, ...] = ()
    is_gathered: bool = False


# A load affects few accounts and mostly recent dates, so with this clustering it touches few files.
BY_ACCOUNT = Clustering(("account_id",), is_gathered=True)
BY_ACCOUNT_AND_DATE = Clustering(("account_id", "date"), is_gathered=True)
# For rows that are written once by their import run and afterwards only touched by deletes.
BY_IMPORT = Clustering(("file_import_id",))


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which ``columns`` reference the key of ``parent``.

    Deleting the parent row deletes the referencing row, or sets the columns to null if ``cascades``
    is false.
    """

    columns: tuple[str, ...]
    parent: Table
    cascades: bool = True


@dataclass(frozen=True, eq=False)
class Table:
    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()
    clustering: Clustering = Clustering()


@dataclass(frozen=True)
class VersionedTables:
    """A current-state table, its child table, and the history table of each."""

    current: Table
    history: Table
    child_list: str
    children: Table
    children_history: Table


def _flat_transaction_columns() -> dict[str, str]:
    columns: dict[str, str] = {}
    for name, field in documents.TRANSACTION.fields.items():
        if isinstance(field.shape, Record):
            columns |= field.shape.scalar_types(f"{name}_")
        elif name != "counterparties":
            columns[name] = field.shape.sql
    return columns | {"category": "STRING"}


# Import ledger. ``import_key`` is the idempotency key that identifies a resubmitted snapshot.

_LEDGER_COLUMNS = {
    "import_id": "BIGINT",
    "import_key": "STRING",
    "kind": "STRING",
    "file_name": "STRING",
    "file_path": "STRING",
    "fetched_at": TIMESTAMP_TYPE,
    "landed_at": TIMESTAMP_TYPE,
    "n_records": "BIGINT",
    "description": "STRING",
    "created_at": TIMESTAMP_TYPE,
}
IMPORTS = Table("imports", _LEDGER_COLUMNS, key=("import_id",))
# Imports that were ``deleted`` or ``undone``. Their snapshots are reloaded only on explicit request.
WITHDRAWN_IMPORTS = Table(
    "withdrawn_imports",
    {**_LEDGER_COLUMNS, "withdrawal": "STRING", "withdrawn_at": TIMESTAMP_TYPE},
    key=("import_id",),
)
# Record versions restored from history by an undo.
RESTORED_VERSIONS = Table(
    "restored_versions",
    {"source_fetch_id": "BIGINT", "row_pos": "INT", "restored_at": TIMESTAMP_TYPE},
)

# ``source_fetch_id`` and ``row_pos`` identify a version's source. ``file_import_id`` is the source
# import on a current row, and the superseding import on a history row.
_LINEAGE_COLUMNS = {
    "source_fetch_id": "BIGINT",
    "row_pos": "INT",
    "file_import_id": "BIGINT",
}
_AUDIT_COLUMNS = {"created_at": TIMESTAMP_TYPE, "updated_at": TIMESTAMP_TYPE}
_IMPORT_FOREIGN_KEY = ForeignKey(("file_import_id",), IMPORTS)
_HISTORY_FOREIGN_KEYS = (
    _IMPORT_FOREIGN_KEY,
    ForeignKey(("source_fetch_id",), IMPORTS, cascades=False),
)

# Row position ranges already loaded for each typed fetch, since a fetch may span several batches.
LOADED_POSITIONS = Table(
    "loaded_positions",
    {"file_import_id": "BIGINT", "first": "INT", "last": "INT"},
    (),
    (_IMPORT_FOREIGN_KEY,),
    BY_IMPORT,
)

# Accounts and categories: upserted, so the latest version overwrites the row.

ACCOUNTS = Table(
    "accounts",
    {
        "account_id": "STRING",
        "bank_name": "STRING",
        "available_balance": BALANCE,
        "current_balance": BALANCE,
        "balance_limit": BALANCE,
        "iso_currency_code": "STRING",
        "unofficial_currency_code": "STRING",
        **documents.ACCOUNT.scalar_types(),
        **_AUDIT_COLUMNS,
        "fetch_id": "BIGINT",
        "row_pos": "INT",
    },
    key=("account_id",),
    clustering=BY_ACCOUNT,
)

CATEGORIES = Table(
    "categories",
    {
        "category_id": "STRING",
        "category_group": "STRING",
        "hierarchy_level1": "STRING",
        "hierarchy_level2": "STRING",
        "hierarchy_level3": "STRING",
        **_AUDIT_COLUMNS,
        "fetch_id": "BIGINT",
        "row_pos": "INT",
    },
    key=("category_id",),
)

# Transactions and credit: a new version replaces the current row, which moves to the history table.

TRANSACTION_FIELDS = _flat_transaction_columns()
# The bank login a row was fetched for. Landed files do not identify a login.
_LOGIN_COLUMNS = {"token_id": "BIGINT"}
_TRANSACTION_COLUMNS = {
    **TRANSACTION_FIELDS,
    **_LINEAGE_COLUMNS,
    **_LOGIN_COLUMNS,
    "fetched_at": TIMESTAMP_TYPE,
    **_AUDIT_COLUMNS,
}
_COUNTERPARTY_COLUMNS = {
    "transaction_id": "STRING",
    "child_pos": "INT",
    **documents.COUNTERPARTY.types(),
    **_LINEAGE_COLUMNS,
    **_LOGIN_COLUMNS,
    "account_id": "STRING",
}
TRANSACTIONS = Table(
    "transactions",
    _TRANSACTION_COLUMNS,
    ("transaction_id",),
    (_IMPORT_FOREIGN_KEY,),
    BY_ACCOUNT_AND_DATE,
)
TRANSACTIONS_HISTORY = Table(
    "transactions_history", _TRANSACTION_COLUMNS, (), _HISTORY_FOREIGN_KEYS, BY_IMPORT
)
COUNTERPARTIES = Table(
    "counterparties",
    _COUNTERPARTY_COLUMNS,
    key=("transaction_id", "child_pos"),
    references=(_IMPORT_FOREIGN_KEY, ForeignKey(("transaction_id",), TRANSACTIONS)),
    clustering=BY_ACCOUNT,
)
COUNTERPARTIES_HISTORY = Table(
    "counterparties_history",
    _COUNTERPARTY_COLUMNS,
    (),
    _HISTORY_FOREIGN_KEYS,
    BY_IMPORT,
)
TRANSACTION_TABLES = VersionedTables(
    TRANSACTIONS,
    TRANSACTIONS_HISTORY,
    "counterparties",
    COUNTERPARTIES,
    COUNTERPARTIES_HISTORY,
)

CREDIT_FIELDS = documents.CREDIT.scalar_types()
_APR_COLUMNS = {
    "account_id": "STRING",
    "child_pos": "INT",
    **documents.APR.types(),
    **_LINEAGE_COLUMNS,
}
CREDIT = Table(
    "credit",
    {**CREDIT_FIELDS, **_LINEAGE_COLUMNS},
    ("account_id",),
    (_IMPORT_FOREIGN_KEY,),
    BY_ACCOUNT,
)
CREDIT_HISTORY = Table(
    "credit_history", CREDIT.columns, (), _HISTORY_FOREIGN_KEYS, BY_IMPORT
)
CREDIT_APRS = Table(
    "credit_aprs",
    _APR_COLUMNS,
    key=("account_id", "child_pos"),
    references=(_IMPORT_FOREIGN_KEY, ForeignKey(("account_id",), CREDIT)),
    clustering=BY_ACCOUNT,
)
CREDIT_APRS_HISTORY = Table(
    "credit_aprs_history", _APR_COLUMNS, (), _HISTORY_FOREIGN_KEYS, BY_IMPORT
)
CREDIT_TABLES = VersionedTables(
    CREDIT, CREDIT_HISTORY, "aprs", CREDIT_APRS, CREDIT_APRS_HISTORY
)

# Recurring streams: insert-only, so the first version is kept.

RECURRING_STREAM_FIELDS = {
    "direction": "STRING",
    "stream_id": "STRING",
    "account_id": "STRING",
    "category_id": "STRING",
    "description": "STRING",
    "merchant_name": "STRING",
    "first_date": "DATE",
    "last_date": "DATE",
    "frequency": "STRING",
    "average_amount": MONEY,
    "last_amount": MONEY,
    "is_active": "BOOLEAN",
    "status": "STRING",
    "is_user_modified": "BOOLEAN",
    "last_user_modified_datetime": TIMESTAMP_TYPE,
    "pers_fin_primary_category": "STRING",
    "pers_fin_detailed_category": "STRING",
    "pers_fin_confidence_level": "STRING",
}
RECURRING_STREAMS = Table(
    "recurring_streams",
    {**RECURRING_STREAM_FIELDS, "file_import_id": "BIGINT"},
    key=("direction", "stream_id"),
    references=(_IMPORT_FOREIGN_KEY,),
    clustering=BY_IMPORT,
)
STREAM_MEMBERS = Table(
    "stream_members",
    {
        "direction": "STRING",
        "transaction_id": "STRING",
        "stream_id": "STRING",
        "file_import_id": "BIGINT",
    },
    key=("direction", "transaction_id"),
    references=(ForeignKey(("direction", "stream_id"), RECURRING_STREAMS),),
    clustering=BY_IMPORT,
)

# Asset reports: the first version of each entity is kept, and every balance is appended.

ASSET_REPORT = Table(
    "asset_report",
    {
        **documents.ASSET_REPORT.scalar_types(),
        "file_path": "STRING",
        "file_import_id": "BIGINT",
        "created_at": TIMESTAMP_TYPE,
    },
    key=("asset_report_id",),
)
_REPORT_CHILD_COLUMNS = {"asset_report_id": "STRING", "file_import_id": "BIGINT"}
_REPORT_FOREIGN_KEYS = (ForeignKey(("asset_report_id",), ASSET_REPORT),)

# Asset files have a separate ledger. Deleting a report cascades to it, so the report can be reloaded.
ASSET_IMPORTS = Table(
    "asset_imports",
    {**_LEDGER_COLUMNS, "asset_report_id": "STRING"},
    ("import_id",),
    _REPORT_FOREIGN_KEYS,
)
ASSET_ITEM = Table(
    "asset_item",
    {**documents.ASSET_ITEM.scalar_types(), **_REPORT_CHILD_COLUMNS},
    ("item_id",),
    _REPORT_FOREIGN_KEYS,
    BY_IMPORT,
)
ASSET_ACCOUNT = Table(
    "asset_account",
    {
        "account_id": "STRING",
        "item_id": "STRING",
        **_REPORT_CHILD_COLUMNS,
        **documents.ASSET_ACCOUNT.scalar_types(),
        "available_balance": MONEY,
        "current_balance": MONEY,
        "balance_limit": MONEY,
        "margin_loan_amount": MONEY,
        "iso_currency_code": "STRING",
        "unofficial_currency_code": "STRING",
    },
    key=("account_id",),
    references=_REPORT_FOREIGN_KEYS,
    clustering=BY_IMPORT,
)
ASSET_TRANSACTION = Table(
    "asset_transaction",
    {**documents.ASSET_TRANSACTION.types(), **_REPORT_CHILD_COLUMNS},
    key=("transaction_id",),
    references=_REPORT_FOREIGN_KEYS,
    clustering=BY_IMPORT,
)
ASSET_HISTORICAL_BALANCE = Table(
    "asset_historical_balance",
    {
        **_REPORT_CHILD_COLUMNS,
        "account_id": "STRING",
        "date": "DATE",
        "balance": MONEY,
        "iso_currency_code": "STRING",
        "unofficial_currency_code": "STRING",
    },
    references=_REPORT_FOREIGN_KEYS,
    clustering=BY_IMPORT,
)
ASSET_TABLES = (
    ASSET_REPORT,
    ASSET_ITEM,
    ASSET_ACCOUNT,
    ASSET_TRANSACTION,
    ASSET_HISTORICAL_BALANCE,
)

# Quarantine tables: rejected input and the reason for each rejection.

REJECTED_FILES = Table(
    "rejected_files",
    {
        "file_path": "STRING",
        "file_name": "STRING",
        "kind": "STRING",
        "landed_at": TIMESTAMP_TYPE,
        "problem": "STRING",
        "detail": "STRING",
        "body": "STRING",
    },
    key=("file_path", "landed_at"),
)
REJECTED_FETCHES = Table(
    "rejected_fetches",
    {
        "kind": "STRING",
        "fetch_id": "BIGINT",
        "row_pos": "INT",
        "reason": "STRING",
        "record": "STRING",
    },
    key=("kind", "fetch_id", "row_pos"),
)
REJECTED_STATEMENTS = Table(
    "rejected_statements",
    {"file_path": "STRING", "reason": "STRING", "record": "STRING"},
)
# An enrichment request: the lineage of its statement line and the payload sent to the enricher.
REQUEST_COLUMNS = {
    "file_path": "STRING",
    "transaction_id": "BIGINT",
    "signed_amount": MONEY,
    "id": "STRING",
    "description": "STRING",
    "amount": MONEY,
    "iso_currency_code": "STRING",
    "direction": "STRING",
    "city": "STRING",
    "region": "STRING",
}
SENT_REQUEST_COLUMNS = {
    "enricher": "STRING",
    "request_id": "STRING",
    **REQUEST_COLUMNS,
    "batch_no": "BIGINT",
}
# ``is_passing`` marks a transient failure (an outage), as opposed to a rejected batch.
FAILED_REQUESTS = Table(
    "failed_requests",
    {**SENT_REQUEST_COLUMNS, "error": "STRING", "is_passing": "BOOLEAN"},
    key=("enricher", "request_id"),
)
FAILED_FETCHES = Table(
    "failed_fetches",
    {
        "token_id": "BIGINT",
        "kind": "STRING",
        "run_at": TIMESTAMP_TYPE,
        "page_offset": "INT",
        "error_code": "STRING",
    },
    key=("token_id", "kind", "run_at"),
)
SKIPPED_LOGINS = Table(
    "skipped_logins", {"token_id": "BIGINT", "bank_name": "STRING"}, key=("token_id",)
)

# Tables populated from landed transaction, liability, recurring and asset files.
FILE_TABLES = (
    IMPORTS,
    TRANSACTIONS,
    TRANSACTIONS_HISTORY,
    COUNTERPARTIES,
    COUNTERPARTIES_HISTORY,
    CREDIT,
    CREDIT_HISTORY,
    CREDIT_APRS,
    CREDIT_APRS_HISTORY,
    RECURRING_STREAMS,
    STREAM_MEMBERS,
    *ASSET_TABLES,
)

# All tables of loaded bank data, in dependency order (parents before children).
LOADED_TABLES = (*FILE_TABLES, ASSET_IMPORTS, ACCOUNTS, CATEGORIES)
