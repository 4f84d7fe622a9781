"""Explicit schemas for payment records and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_TIMESTAMP = TimestampType()


def build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct of nullable fields, appended to the fields of ``base`` if provided."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# Payment message fields, in the column order used by every table.
TRANSACTION_SCHEMA = build_struct(
    transaction_id=_STRING,
    account_id=_STRING,
    customer_name=_STRING,
    amount=_DOUBLE,
    currency=_STRING,
    transaction_type=_STRING,
    channel=_STRING,
    merchant_name=_STRING,
    merchant_category=_STRING,
    location_city=_STRING,
    location_country=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    timestamp=_STRING,
    status=_STRING,
    device_id=_STRING,
    ip_address=_STRING,
)
TRANSACTION_FIELDS = tuple(TRANSACTION_SCHEMA.fieldNames())
NUMERIC_FIELDS = tuple(
    field.name for field in TRANSACTION_SCHEMA if field.dataType == _DOUBLE
)

# Alert table schema: payment fields plus the fraud rule outputs.
SCORED_SCHEMA = build_struct(
    TRANSACTION_SCHEMA,
    event_time=_TIMESTAMP,
    txn_count_5min=_INT,
    velocity_flag=_BOOLEAN,
    high_amount_flag=_BOOLEAN,
    card_testing_flag=_BOOLEAN,
    amount_flag=_BOOLEAN,
    geo_flag=_BOOLEAN,
    is_fraud_suspect=_BOOLEAN,
    risk_score=_INT,
    risk_level=_STRING,
    processed_at=_TIMESTAMP,
)
SCORED_COLUMNS = tuple(SCORED_SCHEMA.fieldNames())

ACCOUNT_STATE_SCHEMA = build_struct(
    customer_name=_STRING,
    segment=_STRING,
    home_country=_STRING,
    account_status=_STRING,
    opened_on=DateType(),
)
ACCOUNT_ATTRIBUTES = tuple(ACCOUNT_STATE_SCHEMA.fieldNames())

# msg_partition comes last so that the column order is the same when the log is partitioned on disk.
MESSAGE_SCHEMA = build_struct(
    topic=_STRING,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    broker_time=_TIMESTAMP,
    msg_offset=_LONG,
    msg_partition=_LONG,
)
MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")

# Alert message fields that a consumer needs for routing.
ALERT_SUMMARY_SCHEMA = build_struct(
    transaction_id=_STRING,
    amount=_DOUBLE,
    event_time=_TIMESTAMP,
    risk_score=_INT,
    risk_level=_STRING,
)

# Source partition, offset and IDs of an enriched message, plus its enrichment columns.
ENRICHMENT_SUMMARY_SCHEMA = build_struct(
    msg_partition=_LONG,
    msg_offset=_LONG,
    transaction_id=_STRING,
    account_id=_STRING,
    place_id=_LONG,
    geo_city=_STRING,
    geo_country=_STRING,
    merchant_id=_LONG,
    listed_category=_STRING,
)

INPUT_SCHEMAS = {
    "transactions": build_struct(TRANSACTION_SCHEMA, ingested_at=_TIMESTAMP),
    "raw_messages": MESSAGE_SCHEMA,
    "channel_feeds": build_struct(
        record_id=_LONG,
        feed=_STRING,
        schema_version=_INT,
        payload=_STRING,
        received_at=_TIMESTAMP,
    ),
    "ledger_entries": build_struct(
        entry_id=_LONG,
        transaction_id=_STRING,
        account_id=_STRING,
        amount=DecimalType(18, 2),
        currency=_STRING,
        booked_at=_TIMESTAMP,
    ),
    "fraud_labels": build_struct(
        label_id=_LONG, transaction_id=_STRING, label=_INT, labelled_at=_TIMESTAMP
    ),
    "accounts": StructType([*build_struct(account_id=_STRING), *ACCOUNT_STATE_SCHEMA]),
    "account_changes": build_struct(
        change_id=_LONG,
        account_id=_STRING,
        op=_STRING,
        ts_ms=_LONG,
        row_before=ACCOUNT_STATE_SCHEMA,
        row_after=ACCOUNT_STATE_SCHEMA,
    ),
    "consumer_commits": build_struct(
        commit_id=_LONG,
        sink=_STRING,
        msg_partition=_LONG,
        next_offset=_LONG,
        committed_at=_TIMESTAMP,
    ),
    "erasure_requests": build_struct(
        request_id=_LONG, account_id=_STRING, requested_at=_TIMESTAMP
    ),
    "merchants": build_struct(
        merchant_id=_LONG,
        merchant_name=_STRING,
        merchant_category=_STRING,
        onboarded_on=DateType(),
    ),
    "places": build_struct(
        place_id=_LONG,
        city=_STRING,
        country=_STRING,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
    ),
    "reader_grants": build_struct(grant_id=_LONG, reader=_STRING, country=_STRING),
    "model_registry": build_struct(
        version_id=_LONG,
        model_name=_STRING,
        aliases=ArrayType(_STRING),
        registered_at=_TIMESTAMP,
        model_file=BinaryType(),
    ),
}
