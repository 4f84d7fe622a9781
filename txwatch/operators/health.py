"""Pipeline health metrics: consumer lag, lost offsets, throughput, latency and freshness.

Log partitions and dates have low cardinality, so no window here is partitioned by either alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import HealthLimits
from txwatch.functions.aggregates import MAX, SUM
from txwatch.functions.stats import null_as_false, alias_columns, quantile_estimates
from txwatch.functions.time import micros_between, seconds_between, utc_hour, utc_month
from txwatch.operators.arrival import delay_micros
from txwatch.operators.running import (
    FrameExtent,
    RunningAggregate,
    with_running_aggregates,
)
from txwatch.workspace import broadcast_if_small, materialize

_COMMIT_ORDER = ("committed_at", "commit_id")


def _offset_bounds(messages: DataFrame) -> DataFrame:
    return messages.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def _latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per sink and partition. After a rewind, this is not the highest offset."""
    return commits.groupBy("sink", "msg_partition").agg(
        F.max_by("next_offset", F.struct(*_COMMIT_ORDER)).alias("next_offset")
    )


def _lag(offset: Column) -> Column:
    lag = F.col("end_offset") - offset
    return F.when(lag < 0, 0).otherwise(lag)


def current_lag(
    messages: DataFrame, commits: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Compute consumer lag per sink and partition, measured from the start offset if the sink has no commit there."""
    sinks = commits.agg(F.collect_set("sink")).scalar()
    return (
        _offset_bounds(messages)
        .withColumn("sinks", sinks)
        .withColumn("sink", F.explode("sinks"))
        .join(_latest_commits(commits), ["sink", "msg_partition"], "left")
        .withColumn("lag", _lag(F.coalesce("next_offset", "start_offset")))
        .select("sink", "msg_partition", "end_offset", "next_offset", "lag")
        .withColumn("alert", F.col("lag") > limits.lag_messages)
    )


def lag_history(
    messages: DataFrame, commits: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Compute consumer lag at each commit and flag the commits at which an alert begins."""
    arrivals = messages.select(
        "msg_partition", F.col("broker_time").alias("at"), "msg_offset"
    )
    timeline = arrivals.unionByName(
        commits.withColumn("at", F.col("committed_at")), allowMissingColumns=True
    )
    end_offset_agg = {"end_offset": RunningAggregate(MAX, F.col("msg_offset") + 1)}
    lags = (
        with_running_aggregates(
            timeline,
            ["msg_partition"],
            ["at", "msg_offset", "commit_id"],
            end_offset_agg,
        )
        .where(F.col("commit_id").isNotNull())
        .withColumn("lag", _lag(F.col("next_offset")))
        .select(
            "commit_id", "sink", "msg_partition", "committed_at", "end_offset", "lag"
        )
        .withColumn("alert", null_as_false(F.col("lag") > limits.lag_messages))
    )
    previous_commit_agg = {
        "previous": RunningAggregate(
            MAX, F.struct(*_COMMIT_ORDER, "alert"), FrameExtent.PRECEDING
        )
    }
    return (
        with_running_aggregates(
            materialize(lags),
            ["sink", "msg_partition"],
            _COMMIT_ORDER,
            previous_commit_agg,
        )
        .withColumn(
            "alert_begins", F.col("alert") & ~null_as_false(F.col("previous.alert"))
        )
        .drop("previous")
    )


def find_lost_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find offset ranges that a sink silently skips: gaps in the log and messages that expired unconsumed."""
    gaps = _find_offset_gaps(messages).withColumn("kind", F.lit("gap"))
    expired = (
        _latest_commits(commits)
        .join(_offset_bounds(messages), "msg_partition")
        .where(F.col("next_offset") < F.col("start_offset"))
        .select(
            F.lit("expired").alias("kind"),
            "sink",
            "msg_partition",
            F.col("next_offset").alias("first_offset"),
            (F.col("start_offset") - 1).alias("last_offset"),
        )
    )
    lost_ranges = expired.unionByName(gaps, allowMissingColumns=True)
    return lost_ranges.withColumn(
        "lost_count", F.col("last_offset") - F.col("first_offset") + 1
    )


def _find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps by packing offsets into 64-bit bitmaps before the shuffle, unpacking only those with or next to a gap."""
    offset = F.col("msg_offset")
    base = F.col("base")
    bits = F.col("bits")
    bit_index = F.pmod(offset, F.lit(64))
    bitmaps = messages.groupBy("msg_partition", (offset - bit_index).alias("base")).agg(
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
        ).alias("bits"),
        F.max(offset).alias("last"),
    )
    present_offsets = F.filter(
        F.sequence(base, base + 63), lambda _, index: F.bit_get(bits, index) == 1
    )
    candidate_gaps = F.zip_with(
        F.concat(F.array("previous"), "present"),
        "present",
        lambda before, after: F.struct(
            (before + 1).alias("first_offset"), (after - 1).alias("last_offset")
        ),
    )
    previous_offset_agg = {
        "previous": RunningAggregate(MAX, F.col("last"), FrameExtent.PRECEDING)
    }
    return (
        with_running_aggregates(
            materialize(bitmaps), ["msg_partition"], ["base"], previous_offset_agg
        )
        .where((bits != -1) | (F.col("previous") < base - 1))
        .withColumn("present", present_offsets)
        .select("msg_partition", F.inline(candidate_gaps))
        .where(F.col("first_offset") <= F.col("last_offset"))
    )


def hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute hourly message volume, peak per-second rate and the busiest partition's share of messages."""
    count = F.col("messages")
    partition = F.col("msg_partition")
    is_per_second = F.col("second").isNotNull()
    grouped_counts = (
        messages.withColumns(
            {
                "hour_start": utc_hour("broker_time"),
                "second": F.unix_seconds("broker_time"),
            }
        )
        .groupingSets(
            [["hour_start", "second"], ["hour_start", partition]],
            "hour_start",
            "second",
            partition,
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.coalesce(F.length("msg_value"), F.lit(0))).alias("bytes"),
        )
    )
    message_count = F.sum(F.when(is_per_second, count))
    return grouped_counts.groupBy("hour_start").agg(
        message_count.alias("message_count"),
        F.sum(F.when(is_per_second, F.col("bytes"))).alias("value_bytes"),
        F.max(F.when(is_per_second, count)).alias("peak_per_second"),
        F.min_by(partition, F.when(~is_per_second, F.struct(-count, partition))).alias(
            "busiest_partition"
        ),
        (F.max(F.when(~is_per_second, count)) / message_count).alias("busiest_share"),
    )


def daily_latency(
    payments: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Compute the exact daily median, 99th percentile and maximum latency from payment to detection."""
    daily_stats = _latency_percentiles(
        payments.select("transaction_date", delay_micros().alias("latency")),
        "txn_count",
    )
    return daily_stats.withColumn(
        "alert", F.col("p99_seconds") > limits.latency_seconds
    )


def alert_latency(
    alerts: DataFrame, limits: HealthLimits = HealthLimits()
) -> DataFrame:
    """Compute stored alerts' latency per processing hour. Null and negative latencies only add to ``alert_count``."""
    latency = F.col("latency")
    latencies = alerts.select(
        utc_hour("processed_at").alias("hour_start"),
        micros_between("event_time", "processed_at").alias("latency"),
    )
    hourly_counts = latencies.groupBy("hour_start").agg(
        F.count("*").alias("alert_count"),
        F.count_if(latency >= 0).alias("measured_count"),
        F.count_if(
            (latency >= 0) & (latency < limits.latency_target_seconds * 1e6)
        ).alias("on_target_count"),
    )
    hourly_stats = hourly_counts.join(
        _latency_percentiles(latencies, "size").drop("size"), "hour_start", "left"
    )
    return hourly_stats.withColumn(
        "too_slow", null_as_false(F.col("p99_seconds") > limits.latency_seconds)
    )


def _latency_percentiles(df: DataFrame, count_col: str) -> DataFrame:
    """Compute the count and percentiles of non-negative ``latency`` (microseconds) per period, the first column."""
    period_col = df.columns[0]
    latency = F.col("latency")
    frequencies = materialize(
        df.groupBy(period_col, "latency").count().where(latency >= 0)
    )
    period_counts = frequencies.groupBy(period_col).agg(F.sum("count").alias(count_col))

    def percentile(percent: int) -> Column:
        return (
            F.min(F.when(F.col("rank") * 100 >= F.col(count_col) * percent, latency))
            / 1e6
        )

    return (
        with_running_aggregates(
            frequencies,
            [period_col],
            ["latency"],
            {"rank": RunningAggregate(SUM, F.col("count"))},
        )
        .join(broadcast_if_small(period_counts), period_col)
        .groupBy(period_col, count_col)
        .agg(
            *alias_columns(
                {
                    "p50_seconds": percentile(50),
                    "p99_seconds": percentile(99),
                    "max_seconds": percentile(100),
                }
            )
        )
    )


def monthly_delays(df: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles by month and channel, for tuning lateness thresholds."""
    return (
        df.where(delay_micros() >= 0)
        .groupBy(utc_month("ingested_at").alias("month_start"), "channel")
        .agg(
            F.count("*").alias("row_count"),
            *quantile_estimates(delay_micros() / 1e6, "seconds")
        )
    )


def freshness(
    df: DataFrame, limits: HealthLimits = HealthLimits(), as_of: Column | None = None
) -> DataFrame:
    """Compute the age of each channel's latest payment at ``as_of``, by default the latest ingestion time in ``df``.

    Rows with an event time after their ingestion time are ignored, so clock skew cannot mask an outage.
    """
    reference_time = df.agg(F.max("ingested_at")).scalar() if as_of is None else as_of
    return (
        df.groupBy("channel")
        .agg(
            F.max(F.when(delay_micros() >= 0, F.col("event_time"))).alias(
                "newest_event"
            )
        )
        .select("channel", reference_time.alias("as_of"), "newest_event")
        .withColumn("age_seconds", seconds_between("newest_event", "as_of"))
        .withColumn(
            "stale", ~null_as_false(F.col("age_seconds") <= limits.stale_seconds)
        )
    )
