"""Builders for small test tables. All names, accounts, devices and addresses in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txwatch.schemas import TRANSACTION_FIELDS, INPUT_SCHEMAS

START = datetime(2025, 1, 10, 12, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3_600, 86_400

LAGOS = {"latitude": 6.5, "longitude": 3.4}
ABUJA = {"latitude": 9.1, "longitude": 7.5}
ACCRA = {"latitude": 5.6, "longitude": -0.2}
NULL_POSITION = {"latitude": None, "longitude": None}


def moment(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def payment(
    transaction_id: str, at: float = 0, delay: float = 1, **changes: object
) -> dict:
    """Build a legitimate payment with event time ``at`` seconds after ``START``, ingested ``delay`` seconds later."""
    return {
        "transaction_id": transaction_id,
        "account_id": "ACC1",
        "customer_name": "Test Holder",
        "amount": 100.0,
        "currency": "NGN",
        "transaction_type": "PURCHASE",
        "channel": "POS",
        "merchant_name": "Corner Shop",
        "merchant_category": "GROCERY",
        "location_city": "Lagos",
        "location_country": "Nigeria",
        **LAGOS,
        "timestamp": moment(at).isoformat(),
        "status": "SUCCESS",
        "device_id": "DEV1",
        "ip_address": "192.0.2.7",
        "ingested_at": moment(at) + timedelta(seconds=delay),
        **changes,
    }


def as_json(row: Mapping, *excluded_fields: str, **extra: object) -> str:
    return json.dumps(
        {
            **{
                name: row[name]
                for name in TRANSACTION_FIELDS
                if name not in excluded_fields
            },
            **extra,
        }
    )


def message(
    offset: int, value: Mapping | str | bytes | None, at: float = 0, partition: int = 0
) -> dict:
    payload = as_json(value) if isinstance(value, Mapping) else value
    return {
        "topic": "raw-transactions",
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "broker_time": moment(at),
        "msg_offset": offset,
        "msg_partition": partition,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def table(
    spark: SparkSession, rows: Iterable[Mapping], table_name: str = "transactions"
) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_inputs(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``directory`` and return its path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def append_stream_file(
    directory: Path, table_name: str, rows: Iterable[Mapping]
) -> None:
    """Write ``rows`` to a new Parquet file in a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
