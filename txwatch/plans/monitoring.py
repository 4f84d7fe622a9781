"""Queries that turn raw messages into alerts: parsing, scoring and stateless streams that consume the topic."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.jobs import dead_letters, gold, layers
from txwatch.operators import injection, messages, rules
from txwatch.operators.dedup import find_existing_rows
from txwatch.schemas import (
    ALERT_SUMMARY_SCHEMA,
    ENRICHMENT_SUMMARY_SCHEMA,
    TRANSACTION_FIELDS,
    MESSAGE_POSITION_COLUMNS,
    SCORED_SCHEMA,
    TRANSACTION_SCHEMA,
)
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import ALERTS, BRONZE, Lake
from txwatch.sources.topics import ALERT_TOPIC, ENRICHED_TOPIC, RAW_TOPIC, FolderTopic
from txwatch.streaming import monitor
from txwatch.streaming.sinks import run

MID_MARCH = date(2025, 3, 15)


def parse_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the messages that are complete JSON objects with a transaction ID."""
    return messages.parse(Inputs(spark, sf_dir).read("raw_messages"))


def event_time_utc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each timestamp string into a UTC event time and date, or nulls if it is invalid."""
    transactions = rules.with_event_time(Inputs(spark, sf_dir).read("transactions"))
    return transactions.select(
        "transaction_id", "timestamp", "event_time", "transaction_date"
    )


def score_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each transaction with its velocity, amount and country flags, risk score and risk level."""
    return rules.score(Inputs(spark, sf_dir).read("transactions"))


def suspect_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monitor's alerts in batch mode, each with the log position of its source message."""
    parsed_df = messages.parse(
        Inputs(spark, sf_dir).read("raw_messages"), keep=MESSAGE_POSITION_COLUMNS
    )
    return rules.build_alerts(parsed_df, keep=MESSAGE_POSITION_COLUMNS).drop(
        "processed_at"
    )


def fraud_alerts_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the alert table from historical transactions."""
    return gold.backfill_alerts(
        Inputs(spark, sf_dir).read("transactions"), Lake.fresh(spark)
    )


def inject_fraud_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the payments with synthetic fraud patterns injected for about 5% of IDs."""
    return injection.inject_patterns(
        Inputs(spark, sf_dir).read("transactions").select(*TRANSACTION_FIELDS)
    )


def planted_pattern_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rule recall for each injected pattern, by payment type."""
    return injection.catch_rates(inject_fraud_patterns(spark, sf_dir))


def messages_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's outcome after one run through bronze, quarantine, silver and gold."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    layers.run_layers(inputs.read("raw_messages"), inputs.read("accounts"), lake)
    return layers.get_message_outcomes(lake)


def fraud_monitor_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the monitor on all available messages and return the alert table."""
    lake = Lake.fresh(spark)
    run(monitor.monitor_sinks(Inputs(spark, sf_dir).stream("raw_messages"), lake), lake)
    return lake.read(ALERTS, SCORED_SCHEMA)


def bronze_ingest_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ingestion stream on all available messages and return the bronze table."""
    lake = Lake.fresh(spark)
    run(
        monitor.build_bronze_sink(Inputs(spark, sf_dir).stream("raw_messages"), lake),
        lake,
    )
    return lake.read(BRONZE, TRANSACTION_SCHEMA)


def monitor_restart_after_stop(
    spark: SparkSession, sf_dir: str, stop_at: date = MID_MARCH
) -> DataFrame:
    """Check recovery by counting bronze and alert rows per transaction ID at a stop and after two restarts."""
    lake = Lake.fresh(spark)
    topic = _folder_topic(lake, RAW_TOPIC)
    before_stop_df, after_stop_df = split_log(
        Inputs(spark, sf_dir).read("raw_messages"), stop_at
    )

    def run_monitor() -> None:
        run(monitor.monitor_sinks(topic.stream(), lake), lake)

    def snapshot_tables(tag_suffix: str) -> list[DataFrame]:
        """Snapshot the sink tables. Reading one pins its file list, so later writes are not visible."""
        tables = {
            "bronze_rows": lake.read(BRONZE, TRANSACTION_SCHEMA),
            "alert_rows": lake.read(ALERTS, SCORED_SCHEMA),
        }
        return [
            df.select("transaction_id", F.lit(tag + tag_suffix).alias("tag"))
            for tag, df in tables.items()
        ]

    topic.mirror(before_stop_df)
    run_monitor()
    snapshots_at_stop = snapshot_tables("_at_stop")
    topic.mirror(after_stop_df)
    run_monitor()
    run_monitor()
    tags = ("bronze_rows_at_stop", "alert_rows_at_stop", "bronze_rows", "alert_rows")
    tagged_df = reduce(DataFrame.union, snapshots_at_stop + snapshot_tables(""))
    return tagged_df.groupBy("transaction_id").agg(
        *(F.count_if(F.col("tag") == tag).alias(tag) for tag in tags)
    )


def live_topic_tail(
    spark: SparkSession, sf_dir: str, joins_at: date = date(2025, 3, 1)
) -> DataFrame:
    """Return the alerts from a monitor that starts at the topic's latest offsets and skips later offset gaps."""
    lake = Lake.fresh(spark)
    topic = _folder_topic(lake, RAW_TOPIC)
    backlog, new_messages = split_log(
        Inputs(spark, sf_dir).read("raw_messages"), joins_at
    )
    topic.mirror(backlog)
    tail_stream = topic.tail(lake.path(monitor.TAIL_START))
    topic.mirror(new_messages)
    run(monitor.monitor_sinks(tail_stream, lake), lake)
    return lake.read(ALERTS, SCORED_SCHEMA)


def publish_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each transaction as a keyed JSON message, then read it back and decode it."""
    topic = _folder_topic(Lake.fresh(spark), RAW_TOPIC)
    topic.publish(messages.encode(Inputs(spark, sf_dir).read("transactions")))
    return messages.decode(
        _cast_messages_to_string(topic.read()),
        keep=["topic", "msg_partition", "msg_key", "msg_value"],
    )


def alert_publisher_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the alert publisher and return the decoded messages from the alert topic."""
    lake = Lake.fresh(spark)
    topic = _folder_topic(lake, ALERT_TOPIC)
    run(
        monitor.build_alert_sink(Inputs(spark, sf_dir).stream("raw_messages"), topic),
        lake,
    )
    return messages.decode(
        _cast_messages_to_string(topic.read()),
        keep=["topic", "msg_key", "msg_value"],
        schema=ALERT_SUMMARY_SCHEMA,
    )


def enrichment_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the enrichment stream and return the place and merchant published for each message."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    topic = _folder_topic(lake, ENRICHED_TOPIC)
    raw_messages = inputs.stream("raw_messages")
    run(
        monitor.build_enrichment_sink(
            raw_messages, inputs.read("places"), inputs.read("merchants"), topic
        ),
        lake,
    )
    return messages.decode(topic.read(), schema=ENRICHMENT_SUMMARY_SCHEMA)


def stream_dead_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages that fail schema validation, with their rejection reasons."""
    lake = Lake.fresh(spark)
    run(monitor.schema_gate(Inputs(spark, sf_dir).stream("raw_messages"), lake), lake)
    value_bytes = F.length("msg_value").alias("value_bytes")
    return lake.read(monitor.DEAD_LETTERS).select(
        *MESSAGE_POSITION_COLUMNS, "reason", "bad_fields", value_bytes
    )


def dead_letter_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay dead letters twice and return each outcome with the payment's bronze and alert row counts."""
    lake = Lake.fresh(spark)
    run(monitor.schema_gate(Inputs(spark, sf_dir).stream("raw_messages"), lake), lake)
    dead_letters.replay_dead_letters(lake)
    outcomes = dead_letters.replay_dead_letters(lake)
    report = outcomes.select(
        *MESSAGE_POSITION_COLUMNS, "reason", "outcome", "transaction_id", "amount"
    )
    for name, table in {"bronze_rows": BRONZE, "alert_rows": ALERTS}.items():
        counts = (
            find_existing_rows(lake.read(table), outcomes)
            .groupBy("transaction_id")
            .count()
        )
        row_count = F.when(F.isnotnull("transaction_id"), F.coalesce("count", F.lit(0)))
        report = report.join(counts, "transaction_id", "left").select(
            *report.columns, row_count.alias(name)
        )
    return report


def split_log(raw_messages: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split messages by broker time into those before ``cutoff`` and those on or after it."""
    is_before_cutoff = F.col("broker_time") < timestamp_literal(cutoff)
    return raw_messages.where(is_before_cutoff), raw_messages.where(~is_before_cutoff)


def _folder_topic(lake: Lake, name: str) -> FolderTopic:
    return FolderTopic(lake.spark, lake.path(f"topics/{name}"), name)


def _cast_messages_to_string(raw_messages: DataFrame) -> DataFrame:
    return raw_messages.withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )
