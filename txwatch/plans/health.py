"""Metrics for the monitor's health dashboard."""

from pyspark.sql import DataFrame, SparkSession

from txwatch.functions.time import next_period_boundary
from txwatch.operators import health
from txwatch.operators.dedup import deduplicate_payments
from txwatch.operators.rules import with_event_time
from txwatch.schemas import SCORED_SCHEMA
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import ALERTS, Lake
from txwatch.streaming.monitor import monitor_sinks
from txwatch.streaming.sinks import LIVE_TRIGGER_INTERVAL, run


def alert_detection_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly payment-to-alert latency, assuming each message is processed at the next live trigger."""
    lake = Lake.fresh(spark)
    next_trigger = next_period_boundary("ingested_at", LIVE_TRIGGER_INTERVAL)
    run(
        monitor_sinks(
            Inputs(spark, sf_dir).stream("raw_messages"), lake, clock=next_trigger
        ),
        lake,
    )
    return health.alert_latency(lake.read(ALERTS, SCORED_SCHEMA))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current consumer lag per sink and partition."""
    return health.current_lag(*_read_log_and_commits(spark, sf_dir))


def consumer_lag_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sink's consumer lag at every commit."""
    return health.lag_history(*_read_log_and_commits(spark, sf_dir))


def lost_offset_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find offset gaps in the log and offsets that expired before a sink consumed them."""
    return health.find_lost_offsets(*_read_log_and_commits(spark, sf_dir))


def ingest_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the message volume, peak rate and busiest partition for each hour."""
    return health.hourly_throughput(Inputs(spark, sf_dir).read("raw_messages"))


def latency_p99(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily percentiles of payment-to-detection latency."""
    return health.daily_latency(
        deduplicate_payments(Inputs(spark, sf_dir).read("transactions"))
    )


def latency_percentiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of ingestion delay by month and channel."""
    return health.monthly_delays(
        with_event_time(Inputs(spark, sf_dir).read("transactions"))
    )


def channel_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age of the latest payment in each channel."""
    return health.freshness(with_event_time(Inputs(spark, sf_dir).read("transactions")))


def _read_log_and_commits(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, sf_dir)
    return inputs.read("raw_messages"), inputs.read("consumer_commits")
