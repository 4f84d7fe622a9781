"""Stateful streaming jobs over ingested payments. Spark manages the state and evicts it as the watermark advances."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.functions.time import to_interval_string, utc_date
from txwatch.operators.dedup import TIEBREAK_FIELDS
from txwatch.operators.history_rules import PAYMENT_KEY
from txwatch.operators.reports import FRAUD_DIMENSIONS, fraud_counts
from txwatch.operators.rules import with_event_time, with_risk
from txwatch.session import get_shuffle_partitions
from txwatch.sources.lake import Lake
from txwatch.streaming.lateness import (
    filter_on_time,
    filter_untimely,
    deduplicate_stream,
    apply_watermark,
)
from txwatch.streaming.sinks import Sinks, build_table_sink

DISTINCT_PAYMENTS = "live/payments"
UNTIMELY_PAYMENTS = "quarantine/untimely_payments"
HOURLY_FRAUD = "live/fraud_hourly"
ALERT_CASES = "live/alert_cases"
LEDGER_MATCHES = "live/ledger_matches"

_DUPLICATES_PER_CHUNK = 256


def dedup_sinks(transactions: DataFrame, lake: Lake) -> Sinks:
    """Write deduplicated on-time payments, and quarantine rows that are late, early or missing an event time."""
    events = with_event_time(transactions)
    payments = deduplicate_stream(
        filter_on_time(events), ["transaction_id", "event_time"], TIEBREAK_FIELDS
    )
    return build_table_sink(payments, lake, DISTINCT_PAYMENTS) | build_table_sink(
        filter_untimely(events), lake, UNTIMELY_PAYMENTS
    )


def hourly_fraud_sink(
    transactions: DataFrame, lake: Lake, limits: RuleLimits = RuleLimits()
) -> Sinks:
    """Write fraud counts for each hourly window once the watermark passes its end."""
    scored = filter_on_time(with_risk(with_event_time(transactions), limits))
    counts = fraud_counts(scored, F.window("event_time", "1 hour"), *FRAUD_DIMENSIONS)
    return build_table_sink(
        counts.select(F.col("window.start").alias("hour_start"), *counts.columns[1:]),
        lake,
        HOURLY_FRAUD,
    )


def alert_case_sink(
    transactions: DataFrame,
    lake: Lake,
    gap: timedelta = timedelta(minutes=30),
    limits: RuleLimits = RuleLimits(),
) -> Sinks:
    """Sessionize each account's alerts with the given inactivity ``gap`` and write one case per session."""
    is_alert = F.col("account_id").isNotNull() & F.col("is_fraud_suspect")
    cases = (
        filter_on_time(with_risk(with_event_time(transactions), limits), is_alert)
        .groupBy("account_id", F.session_window("event_time", to_interval_string(gap)))
        .agg(
            F.min("event_time").alias("case_start"),
            F.max("event_time").alias("case_end"),
            F.count("*").alias("alert_count"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )
    return build_table_sink(cases.drop("session_window"), lake, ALERT_CASES)


def build_ledger_match_sink(
    transactions: DataFrame,
    ledger: DataFrame,
    lake: Lake,
    tolerance: timedelta = timedelta(hours=1),
) -> Sinks:
    """Left join payments to ledger entries booked within ``tolerance`` of their event time.

    Unmatched payments are emitted with nulls once the watermark rules out a match.

    A stream-stream join cannot split a hot key at runtime. To limit skew, the join key includes the date,
    and duplicate payments are aggregated into one row with a count, then exploded after the join.
    """
    event_time = F.col("event_time")
    booked_at = F.col("booked_at")
    payments = (
        filter_on_time(with_event_time(transactions))
        .groupBy(*PAYMENT_KEY)
        .agg(F.count("*").alias("copies"))
    )
    entries = (
        apply_watermark(ledger, "booked_at")
        .withColumn(
            "near_date",
            F.explode(
                F.sequence(
                    utc_date(booked_at - tolerance), utc_date(booked_at + tolerance)
                )
            ),
        )
        .select(
            "entry_id",
            "booked_at",
            "near_date",
            F.col("transaction_id").alias("booked_id"),
        )
    )
    join_conditions = [
        F.col("transaction_id") == F.col("booked_id"),
        utc_date(event_time) == F.col("near_date"),
        booked_at >= event_time - tolerance,
        booked_at <= event_time + tolerance,
    ]
    joined = payments.join(entries, join_conditions, "left").select(
        *PAYMENT_KEY, "entry_id", "booked_at", "copies"
    )
    return build_table_sink(joined, lake, LEDGER_MATCHES, _explode_duplicates)


def _explode_duplicates(counted: DataFrame) -> DataFrame:
    copy_count = F.col("copies")
    chunk_start = F.col("first")
    chunks = counted.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), copy_count, F.lit(_DUPLICATES_PER_CHUNK))),
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(counted.sparkSession), *PAYMENT_KEY, "entry_id", "first"
    )
    copy_index = F.explode(
        F.sequence(
            chunk_start, F.least(chunk_start + _DUPLICATES_PER_CHUNK - 1, copy_count)
        )
    )
    return repartitioned.withColumn("copy", copy_index).drop("copies", "first", "copy")
