"""Event-time handling for streams: late data filtering, watermarks and the end-of-input sentinel.

Rows are accepted or rejected on their own ingestion delay, before the watermark is applied. For a stream
in arrival order, the watermark therefore never drops rows and only controls state eviction.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.time import (
    timestamp_literal,
    to_interval_string,
    micros_since_epoch,
)
from txwatch.operators.arrival import ALLOWED_LATENESS, is_on_time
from txwatch.operators.dedup import fields_up_to, first_record_agg

# Sentinel arrival time that signals end of input and closes every open window.
END_OF_INPUT = datetime(9999, 1, 1, tzinfo=UTC)
# A job's initial watermark, in microseconds, before it has processed any rows.
MIN_TIMESTAMP_MICROS = micros_since_epoch(datetime.min)

# Add a second because Spark drops rows exactly at the watermark, which still count as on time.
WATERMARK_DELAY = ALLOWED_LATENESS + timedelta(seconds=1)


def append_end_sentinel(df: DataFrame, arrival_col: str = "ingested_at") -> DataFrame:
    # Use a non-null ID, or a join would filter out the sentinel before it reached the watermark.
    sentinel = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias("transaction_id"),
        timestamp_literal(END_OF_INPUT).alias(arrival_col),
    )
    return df.unionByName(sentinel, allowMissingColumns=True)


def filter_end_sentinels(df: DataFrame) -> DataFrame:
    return df.where(F.col("ingested_at") == timestamp_literal(END_OF_INPUT))


def filter_on_time(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return on-time payments, optionally filtered by ``condition``. All on-time payments advance the watermark."""
    sentinel_time = timestamp_literal(END_OF_INPUT)
    event_time = F.when(F.col("ingested_at") == sentinel_time, sentinel_time).when(
        is_on_time(), F.col("event_time")
    )
    return apply_watermark(
        df.withColumn("event_time", event_time), "event_time", condition
    )


def apply_watermark(
    df: DataFrame, time_col: str, condition: Column | None = None
) -> DataFrame:
    """Watermark all rows with a non-null ``time_col``, then drop the sentinel and rows that fail ``condition``."""
    sentinel_time = timestamp_literal(END_OF_INPUT)
    # Use a single predicate on the time column: a filter on other columns alone would be pushed below the watermark.
    predicate = F.col(time_col) < (
        sentinel_time if condition is None else F.when(condition, sentinel_time)
    )
    return (
        df.where(F.isnotnull(time_col))
        .withWatermark(time_col, to_interval_string(WATERMARK_DELAY))
        .where(predicate)
    )


def filter_untimely(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the payments that ``filter_on_time`` excludes."""
    is_accepted = is_on_time() if condition is None else is_on_time() & condition
    return df.where(
        ~is_accepted & (F.col("ingested_at") != timestamp_literal(END_OF_INPUT))
    )


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate a watermarked stream on ``key_cols``, keeping the ``fields`` of the first record to arrive.

    A payment is emitted once neither a duplicate nor an earlier payment can still arrive on time,
    so output micro-batches are ordered and do not overlap in event time. Unlike ``dropDuplicates``,
    this uses map-side aggregation to reduce heavily duplicated keys before the shuffle.
    """
    tie_breakers = [name for name in fields_up_to(*fields) if name not in key_cols]
    first_records = df.groupBy(*key_cols).agg(
        first_record_agg(F.col("ingested_at"), tie_breakers).alias("first")
    )
    return first_records.select(
        *key_cols,
        *(f"first.{name}" for name in fields),
        F.col("first.arrival").alias("ingested_at"),
    )
