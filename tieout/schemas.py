"""Input table schemas. All columns are nullable and no key constraints are enforced."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
LONG = LongType()
FLAG = BooleanType()
RATIO = DoubleType()
AMOUNT = DecimalType(18, 4)
TOTAL = DecimalType(38, 4)
CENTS = DecimalType(38, 2)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_LOT_VALUES_SCHEMA = build_schema(
    portfolio_number=TEXT,
    currency=TEXT,
    book_value=AMOUNT,
    ifrs_book_value=AMOUNT,
    accrued_income=AMOUNT,
    unrealized_gain_loss=AMOUNT,
)

LEDGER_LINE_SCHEMA = build_schema(
    period=DATE, run_id=LONG, account_number=TEXT, major_product=TEXT, balance=AMOUNT
)
LEDGER_SCHEMA = build_schema(LEDGER_LINE_SCHEMA, loaded_at=TIMESTAMP)
POSITIONS_SCHEMA = build_schema(
    build_schema(position_date=DATE, most_recent_ind=TEXT),
    _LOT_VALUES_SCHEMA,
    lot_id=LONG,
    loaded_at=TIMESTAMP,
)
ACCOUNTS_SCHEMA = build_schema(
    account_number=TEXT, account_description=TEXT, financial_field=TEXT
)
PORTFOLIOS_SCHEMA = build_schema(
    portfolio_number=TEXT, major_product=TEXT, portfolio_description=TEXT
)
REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    portfolio_number=TEXT,
    date_text=TEXT,
    financial_field=TEXT,
    requested_at=TIMESTAMP,
)
ACCOUNT_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, account_number=TEXT, date_text=TEXT, requested_at=TIMESTAMP
)
LEDGER_EXTRACT_SCHEMA = build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
POSITION_CORRECTIONS_SCHEMA = build_schema(
    build_schema(correction_id=LONG, lot_id=LONG, position_date=DATE, cancel_ind=TEXT),
    _LOT_VALUES_SCHEMA,
    issued_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "portfolios": PORTFOLIOS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "account_requests": ACCOUNT_REQUESTS_SCHEMA,
    "ledger_extract": LEDGER_EXTRACT_SCHEMA,
    "position_corrections": POSITION_CORRECTIONS_SCHEMA,
}
