"""Queries for feed ingestion, storage layout and table maintenance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.jobs import bronze, gold
from txwatch.operators.rules import with_event_time
from txwatch.plans.monitoring import MID_MARCH, split_log
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake
from txwatch.sources.topics import RAW_TOPIC, FolderTopic
from txwatch.streaming.monitor import monitor_sinks
from txwatch.streaming.sinks import run
from txwatch.workspace import materialize


def union_channel_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the payments from the ATM, POS, mobile and online feeds into one table."""
    return bronze.combine_feeds(
        Inputs(spark, sf_dir).read("channel_feeds"), Lake.fresh(spark)
    )


def schema_evolution_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append loads of every payload version and read them back with the merged schema."""
    return bronze.append_versioned_loads(
        Inputs(spark, sf_dir).read("channel_feeds"), Lake.fresh(spark)
    )


def bronze_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the bronze table by event date and return statistics for each partition."""
    bronze_df = bronze.overwrite_bronze(
        Inputs(spark, sf_dir).read("transactions"), Lake.fresh(spark)
    ).read()
    return (
        with_event_time(bronze_df)
        .groupBy("year", "month", "day")
        .agg(
            *_row_and_id_counts(),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def bronze_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply 90-day retention as of the last load date and return the remaining bronze rows."""
    transactions = Inputs(spark, sf_dir).read("transactions")
    table = bronze.overwrite_bronze(transactions, Lake.fresh(spark))
    if as_of := bronze.last_load_date(transactions):
        bronze.delete_expired_rows(table, as_of)
    retention_date = bronze.retention_date().alias("retention_date")
    return table.read().select(
        "transaction_id", "account_id", "timestamp", "ingested_at", retention_date
    )


def monitor_bronze_upkeep(
    spark: SparkSession, sf_dir: str, as_of: date = MID_MARCH
) -> DataFrame:
    """Stop the monitor at ``as_of`` for retention and compaction, resume it, and return the bronze rows."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.fresh(spark)
    topic = FolderTopic(spark, lake.path("topic"), RAW_TOPIC)
    first_batch, second_batch = split_log(inputs.read("raw_messages"), as_of)

    def process_messages(messages: DataFrame) -> None:
        topic.mirror(messages)
        run(monitor_sinks(topic.stream(), lake, by_date=True), lake)

    bronze.overwrite_bronze(inputs.read("transactions"), lake)
    process_messages(first_batch)
    bronze.compact(bronze.delete_expired_rows(bronze.bronze_table(lake), as_of))
    process_messages(second_batch)
    columns = (
        "transaction_id",
        "account_id",
        "amount",
        "timestamp",
        *bronze.EVENT_DATE_LAYOUT,
        "_metadata.file_name",
    )
    return bronze.bronze_table(lake).read().select(*columns)


def bronze_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the daily loads and return monthly row counts with file counts before and after compaction."""
    table = bronze.monthly_table(Lake.fresh(spark))
    bronze.append_daily_loads(Inputs(spark, sf_dir).read("transactions"), table)
    files_before = materialize(
        bronze.files_by_month(table).select(
            "load_month", F.col("files").alias("files_before")
        )
    )
    bronze.compact(table)
    files_after = bronze.files_by_month(table).select(
        "load_month", F.col("files").alias("files_after")
    )
    row_counts = table.read().groupBy("load_month").agg(*_row_and_id_counts())
    return row_counts.join(files_before, "load_month").join(files_after, "load_month")


def gold_zorder_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scored payments in Z-order and return each row with its data file name."""
    clustered = gold.cluster_scored_payments(
        Inputs(spark, sf_dir).read("transactions"), Lake.fresh(spark)
    )
    return clustered.withColumn("file_name", F.col("_metadata.file_name"))


def _row_and_id_counts() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("id_count"),
    ]
