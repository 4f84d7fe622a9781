"""Bronze layer jobs: partitioning, compaction, retention and channel feed ingestion."""

import math
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from itertools import accumulate
from posixpath import dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.time import (
    timestamp_literal,
    parse_iso_timestamp,
    utc_date,
    utc_month,
)
from txwatch.operators.feeds import (
    PAYLOAD_VERSIONS,
    parse_payload_version,
    parse_feed,
    union_feeds,
)
from txwatch.schemas import TRANSACTION_FIELDS
from txwatch.session import get_shuffle_partitions
from txwatch.sources.lake import (
    BRONZE,
    TARGET_FILE_BYTES,
    Lake,
    IdempotencyKey,
    Table,
    rebalance_for_write,
    partition_values,
)

EVENT_DATE_LAYOUT = ("year", "month", "day")
ARRIVAL_DATE_LAYOUT = ("arrival_date",)

BY_LOAD_MONTH = "bronze/by_load_month"
CHANNEL_PAYMENTS = "bronze/channel_payments"
CHANNEL_LOADS = "bronze/channel_loads"

RETENTION_DAYS = 90

_MAX_DAYS_PER_MONTH = 31
_MAX_TASKS_PER_DAY = 512


def bronze_table(lake: Lake, layout: tuple[str, ...] = EVENT_DATE_LAYOUT) -> Table:
    """Return the bronze table with ingestion timestamps, partitioned by event date or arrival date.

    An existing table keeps its original partition layout.
    """
    return _configure_date_table(lake.table(BRONZE, *layout))


def _configure_date_table(table: Table) -> Table:
    if table.exists() and not table.partition_by:
        raise ValueError(
            f"{table.location.path} was landed flat, without date folders or arrival times."
        )
    return table


def overwrite_bronze(
    transactions: DataFrame, lake: Lake, layout: tuple[str, ...] = EVENT_DATE_LAYOUT
) -> Table:
    """Overwrite bronze with ``transactions``. In the event date layout, undated rows go to the null partition."""
    table = bronze_table(lake, layout)
    return table.replace(_partition_for_write(transactions, table))


def append_landed(
    lake: Lake, transactions: DataFrame, step: IdempotencyKey | None = None
) -> None:
    table = bronze_table(lake)
    table.append(_partition_for_write(transactions, table), step)


def _partition_for_write(transactions: DataFrame, table: Table) -> DataFrame:
    event_date = utc_date(parse_iso_timestamp(F.col("timestamp")))
    is_event_layout = table.partition_by == EVENT_DATE_LAYOUT
    partition_exprs = (
        [F.year(event_date), F.month(event_date), F.dayofmonth(event_date)]
        if is_event_layout
        else [utc_date("ingested_at")]
    )
    return rebalance_for_write(
        transactions.withColumns(dict(zip(table.partition_by, partition_exprs))),
        *table.partition_by,
    )


def arrived_between(start_date: date, end_date: date) -> Column:
    return F.col("ingested_at").between(
        timestamp_literal(start_date),
        timestamp_literal(datetime.combine(end_date, time.max)),
    )


def read_by_arrival_date(
    lake: Lake, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Read bronze rows ingested in the inclusive date range. Partition pruning or statistics skip other files."""
    table = _configure_date_table(lake.view(BRONZE))
    df = table.read().where(arrived_between(start_date, end_date))
    if table.partition_by == ARRIVAL_DATE_LAYOUT:
        df = df.where(f"arrival_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    return df.select(*TRANSACTION_FIELDS, "ingested_at")


def retention_date() -> Column:
    """Return the date used for retention: the event date, falling back to the arrival date."""
    return utc_date(F.coalesce(parse_iso_timestamp(F.col("timestamp")), "ingested_at"))


def last_load_date(transactions: DataFrame) -> date | None:
    return transactions.agg(utc_date(F.max("ingested_at"))).first()[0]


def delete_expired_rows(
    table: Table, as_of: date, retention_days: int = RETENTION_DAYS
) -> Table:
    """Delete rows dated more than ``retention_days`` before ``as_of``.

    Expired event date partitions are dropped without being scanned.
    """
    cutoff = as_of - timedelta(days=retention_days)
    is_expired = needs_rewrite = retention_date() < cutoff
    if table.partition_by == EVENT_DATE_LAYOUT:
        file_partitions = {name: partition_values(name) for name in table.files()}
        cutoff_parts = [cutoff.year, cutoff.month, cutoff.day]
        table.drop(
            [
                name
                for name, parts in file_partitions.items()
                if None not in parts and list(map(int, parts)) < cutoff_parts
            ]
        )
        needs_rewrite = F.isnull("year") & is_expired
    files = table.files_with(lambda df: df.where(needs_rewrite))
    return (
        table.rewrite(files, table.read(files).where(~is_expired)) if files else table
    )


def monthly_table(lake: Lake) -> Table:
    return lake.table(BY_LOAD_MONTH, "load_month")


def append_daily_loads(transactions: DataFrame, table: Table) -> Table:
    """Append rows to their arrival month partition, writing separate files per day to simulate daily loads."""
    tasks_per_day = min(
        math.ceil(get_shuffle_partitions(table.spark) / 2), _MAX_TASKS_PER_DAY
    )
    task_id = (
        F.dayofmonth(utc_date("ingested_at")) - 1
    ) * tasks_per_day + F.spark_partition_id() % tasks_per_day
    by_day = (
        transactions.withColumn("_task", task_id)
        .repartitionById(_MAX_DAYS_PER_MONTH * tasks_per_day, "_task")
        .drop("_task")
    )
    return table.append(by_day.withColumn("load_month", utc_month("ingested_at")))


def files_by_month(table: Table) -> DataFrame:
    """Return the file count (``files``) and total size (``bytes``) of each month partition."""
    files = (
        table.read()
        .select("load_month", "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy("load_month").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Compact files smaller than ``target_bytes`` in each partition where doing so reduces the file count."""
    small_files = defaultdict(dict)
    for name in table.files():
        if (size := (table.location / name).size()) < target_bytes:
            small_files[dirname(name)][name] = size
    target_counts = {
        partition: math.ceil(sum(sizes.values()) / target_bytes)
        for partition, sizes in small_files.items()
    }
    target_counts = {
        partition: count
        for partition, count in target_counts.items()
        if count < len(small_files[partition])
    }
    if not target_counts:
        return table

    # The plan has one row per table partition, holding its range of task IDs. Each task writes one file.
    *task_offsets, num_tasks = accumulate(target_counts.values(), initial=0)
    plan = pa.table(
        {
            "_folder": list(target_counts),
            "_first": task_offsets,
            "_count": list(target_counts.values()),
        }
    )
    files = [name for partition in target_counts for name in small_files[partition]]
    df = table.read(files)
    depth = len(table.partition_by)
    partition_path = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
    )
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    repartitioned = (
        df.withColumns(
            {
                "_folder": F.url_decode(
                    F.replace(partition_path, F.lit("+"), F.lit("%2B"))
                ),
                "_draw": row_hash,
            }
        )
        .join(F.broadcast(table.spark.createDataFrame(plan)), "_folder", "left")
        .repartitionById(num_tasks, F.expr("int(_first + pmod(_draw, _count))"))
    )
    return table.rewrite(files, repartitioned.select(*df.columns))


def combine_feeds(lines: DataFrame, lake: Lake) -> DataFrame:
    """Write payments from all channel feeds to one table. Fields resolve by name, so one pass parses every feed."""
    return lake.save(CHANNEL_PAYMENTS, union_feeds([parse_feed(lines)]))


def append_versioned_loads(lines: DataFrame, lake: Lake) -> DataFrame:
    """Append one load per payload version, each with its own schema, and read the table with the merged schema."""
    table = lake.table(CHANNEL_LOADS)
    for version in PAYLOAD_VERSIONS:
        table.append(parse_payload_version(lines, version))
    return table.read()
