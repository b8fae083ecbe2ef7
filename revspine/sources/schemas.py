"""Explicit schemas for all inputs. Nothing is inferred, so schema drift fails on read."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from revspine.functions.money import AMOUNT

STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "raw_accounts": _schema(
        account_id=STRING,
        account_name=STRING,
        country=STRING,
        created_at=TIMESTAMP_NTZ,
        status=STRING,
    ),
    "raw_subscriptions": _schema(
        subscription_id=STRING,
        account_id=STRING,
        plan_name=STRING,
        plan_interval=STRING,
        plan_price=AMOUNT,
        start_date=DATE,
        end_date=DATE,
        cancelled_at=TIMESTAMP_NTZ,
    ),
    "raw_invoices": _schema(
        invoice_id=STRING,
        account_id=STRING,
        subscription_id=STRING,
        amount=AMOUNT,
        currency=STRING,
        status=STRING,
        invoice_date=DATE,
        paid_at=TIMESTAMP_NTZ,
    ),
    "raw_exchange_rates": _schema(rate_date=DATE, currency=STRING, rate_to_usd=AMOUNT),
}

# Every change feed starts with these CDC metadata columns, followed by the record's full after-image.
CHANGE_HEADER = _schema(
    change_id=LongType(),
    changed_at=TIMESTAMP_NTZ,
    loaded_at=TIMESTAMP_NTZ,
    is_deleted=BooleanType(),
)

FEED_SCHEMAS = {
    "account_changes": StructType([*CHANGE_HEADER, *RAW_SCHEMAS["raw_accounts"]]),
    "subscription_changes": StructType(
        [*CHANGE_HEADER, *RAW_SCHEMAS["raw_subscriptions"]]
    ),
    "invoice_changes": StructType([*CHANGE_HEADER, *RAW_SCHEMAS["raw_invoices"]]),
}

# A delivery of CSV files, one row per line.
CSV_LINES = _schema(
    line_id=LongType(),
    table_name=STRING,
    file_name=STRING,
    line_no=IntegerType(),
    line=STRING,
)

SCHEMAS = {**RAW_SCHEMAS, **FEED_SCHEMAS, "csv_lines": CSV_LINES}
