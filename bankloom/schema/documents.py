"""Schemas of the provider's JSON documents: field names, types, length limits and required keys."""

from bankloom.schema.shapes import (
    Date,
    Boolean,
    ListOf,
    Number,
    Record,
    JsonType,
    Text,
    Timestamp,
    nullable,
    optional_non_null,
    required,
)

MONEY_TYPE = Number("DECIMAL(10,2)")
BALANCE_TYPE = Number("DECIMAL(15,2)")
PERCENTAGE_TYPE = Number("DECIMAL(5,2)")
COORDINATE_TYPE = Number("DECIMAL(10,7)")
DAY_COUNT_TYPE = Number("INT")

FINANCE_CATEGORY = Record(confidence_level=Text(50), detailed=Text(), primary=Text())

LOCATION = Record(
    address=Text(),
    city=Text(),
    region=Text(50),
    postal_code=Text(20),
    country=Text(50),
    lat=COORDINATE_TYPE,
    lon=COORDINATE_TYPE,
    store_number=Text(50),
)

PAYMENT_META = Record(
    reference_number=Text(),
    ppd_id=Text(),
    payee=Text(),
    by_order_of=Text(),
    payer=Text(),
    payment_method=Text(),
    payment_processor=Text(),
    reason=Text(),
)

COUNTERPARTY = Record(
    name=Text(),
    type=Text(50),
    website=Text(),
    logo_url=Text(),
    confidence_level=Text(50),
    entity_id=Text(),
    phone_number=Text(50),
)

TRANSACTION = Record(
    transaction_id=required(Text()),
    account_id=required(Text()),
    account_owner=Text(),
    amount=nullable(MONEY_TYPE),
    authorized_date=Date(),
    authorized_datetime=Timestamp(),
    date=nullable(Date()),
    datetime=Timestamp(),
    iso_currency_code=nullable(Text(10)),
    logo_url=Text(),
    merchant_entity_id=Text(),
    merchant_name=Text(),
    name=nullable(Text()),
    payment_channel=nullable(Text(50)),
    pending=nullable(Boolean()),
    pending_transaction_id=Text(),
    transaction_code=Text(),
    transaction_type=nullable(Text(50)),
    unofficial_currency_code=Text(10),
    category=required(ListOf(Text(), max_joined_length=255)),
    category_id=nullable(Text()),
    personal_finance_category=optional_non_null(FINANCE_CATEGORY),
    personal_finance_category_icon_url=Text(),
    location=required(LOCATION),
    payment_meta=required(PAYMENT_META),
    website=Text(),
    check_number=Text(),
    counterparties=optional_non_null(ListOf(COUNTERPARTY)),
)

APR = Record(
    apr_percentage=nullable(PERCENTAGE_TYPE),
    apr_type=nullable(Text()),
    balance_subject_to_apr=nullable(MONEY_TYPE),
    interest_charge_amount=nullable(MONEY_TYPE),
)

CREDIT = Record(
    account_id=required(Text()),
    is_overdue=required(Boolean()),
    last_payment_amount=nullable(MONEY_TYPE),
    last_payment_date=nullable(Date()),
    last_statement_issue_date=nullable(Date()),
    last_statement_balance=nullable(MONEY_TYPE),
    minimum_payment_amount=nullable(MONEY_TYPE),
    next_payment_due_date=nullable(Date()),
    aprs=required(ListOf(APR)),
)

RECURRING_STREAM = Record(
    stream_id=required(Text()),
    account_id=nullable(Text()),
    category_id=nullable(Text()),
    description=nullable(Text(None)),
    merchant_name=nullable(Text()),
    first_date=nullable(Date()),
    last_date=nullable(Date()),
    frequency=nullable(Text(50)),
    average_amount=required(Record(amount=nullable(MONEY_TYPE))),
    last_amount=required(Record(amount=nullable(MONEY_TYPE))),
    is_active=nullable(Boolean()),
    status=nullable(Text(50)),
    is_user_modified=nullable(Boolean()),
    last_user_modified_datetime=nullable(Timestamp()),
    personal_finance_category=required(
        Record(
            primary=nullable(Text()),
            detailed=nullable(Text()),
            confidence_level=nullable(Text(50)),
        )
    ),
    transaction_ids=required(ListOf(Text())),
)

ASSET_TRANSACTION = Record(
    transaction_id=required(Text(50)),
    account_id=nullable(Text(50)),
    amount=nullable(MONEY_TYPE),
    iso_currency_code=nullable(Text(10)),
    unofficial_currency_code=Text(10),
    original_description=nullable(Text()),
    date=nullable(Date()),
    pending=nullable(Boolean()),
)

ASSET_BALANCE = Record(
    date=nullable(Date()),
    current=nullable(MONEY_TYPE),
    iso_currency_code=nullable(Text(10)),
    unofficial_currency_code=Text(10),
)

ASSET_ACCOUNT = Record(
    account_id=required(Text(50)),
    name=nullable(Text(50)),
    official_name=nullable(Text(100)),
    mask=nullable(Text(10)),
    type=nullable(Text(50)),
    subtype=nullable(Text(50)),
    days_available=required(DAY_COUNT_TYPE),
    balances=required(
        Record(
            available=nullable(MONEY_TYPE),
            current=nullable(MONEY_TYPE),
            limit=MONEY_TYPE,
            margin_loan_amount=MONEY_TYPE,
            iso_currency_code=nullable(Text(10)),
            unofficial_currency_code=Text(10),
        )
    ),
    transactions=required(ListOf(ASSET_TRANSACTION)),
    historical_balances=required(ListOf(ASSET_BALANCE)),
)

ASSET_ITEM = Record(
    item_id=required(Text(50)),
    institution_name=nullable(Text(100)),
    institution_id=nullable(Text(50)),
    date_last_updated=required(Timestamp()),
    accounts=required(ListOf(ASSET_ACCOUNT)),
)

ASSET_REPORT = Record(
    asset_report_id=required(Text(50)),
    client_report_id=Text(50),
    date_generated=required(Timestamp()),
    days_requested=required(DAY_COUNT_TYPE),
    items=required(ListOf(ASSET_ITEM)),
)

ACCOUNT = Record(
    account_id=required(Text()),
    mask=Text(10),
    name=Text(),
    official_name=Text(),
    type=Text(50),
    subtype=Text(50),
    balances=required(
        Record(
            available=BALANCE_TYPE,
            current=BALANCE_TYPE,
            limit=BALANCE_TYPE,
            iso_currency_code=Text(3),
            unofficial_currency_code=Text(10),
        )
    ),
)

CATEGORY = Record(
    category_id=required(Text(8)),
    group=required(Text(50)),
    hierarchy=required(ListOf(Text())),
)

# Root schema for each kind of document that can be loaded into tables.
DOCUMENT_SCHEMAS: dict[str, JsonType] = {
    "accounts": ListOf(ACCOUNT),
    "categories": Record(categories=required(ListOf(CATEGORY))),
    "transactions": ListOf(TRANSACTION),
    "liabilities": Record(credit=required(ListOf(CREDIT))),
    "recurring_transactions": Record(
        inflow_streams=required(ListOf(RECURRING_STREAM)),
        outflow_streams=required(ListOf(RECURRING_STREAM)),
    ),
    "asset_report": Record(report=required(ASSET_REPORT)),
}
