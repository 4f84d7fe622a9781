"""Message topics backed by Kafka or a Parquet directory. Both return rows with ``schemas.MESSAGE_SCHEMA``."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from txwatch.schemas import MESSAGE_SCHEMA, build_struct
from txwatch.sources.inputs import stream_parquet
from txwatch.sources.lake import IdempotencyKey, Table
from txwatch.workspace import create_scratch_dir, short_lived, write_scratch

RAW_TOPIC = "raw-transactions"
ALERT_TOPIC = "fraud-alerts"
ENRICHED_TOPIC = "enriched-transactions"

KAFKA_SCHEME = "kafka://"

_FILE_OFFSETS_SCHEMA = build_struct(file=StringType(), first=LongType())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. credentials, ``maxOffsetsPerTrigger`` to limit the
    micro-batch size, or ``minPartitions`` to split a hot partition across several tasks.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        """Stream messages from the earliest retained offsets."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.source_options("earliest"))
            .load()
        )

    def tail(self, state_dir: str) -> DataFrame:
        """Stream messages published after the query first started. Spark checkpoints the starting offsets."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.source_options("latest"))
            .load()
        )

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.source_options("earliest"))
            .load()
        )

    def publish(
        self, messages: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Publish messages synchronously. Delivery is at-least-once: task or batch retries can produce duplicates."""
        to_kafka(messages).write.format("kafka").options(**self.sink_options()).save()

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options. Expired offsets are skipped so that data loss never fails the monitor."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, for archives, replays and running without a broker.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit the micro-batch size.
    A directory must be written either by ``publish`` or by a single streaming query, not both.
    """

    spark: SparkSession
    path: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 8

    def stream(self) -> DataFrame:
        """Stream all existing and new messages in the directory."""
        return stream_parquet(self.spark, self.path, MESSAGE_SCHEMA, **self.options)

    def tail(self, state_dir: str) -> DataFrame:
        """Stream messages after the end offsets recorded on the first run. Missing files are ignored."""
        offsets_table = Table(self.spark, state_dir)
        if not offsets_table.exists():
            offsets_table.replace(
                self.read()
                .groupBy("msg_partition")
                .agg(F.max("msg_offset").alias("last_skipped"))
            )
        messages = stream_parquet(
            self.spark,
            self.path,
            MESSAGE_SCHEMA,
            **{"ignoreMissingFiles": "true", **self.options},
        )
        return (
            messages.join(offsets_table.read(), "msg_partition", "left")
            .where(
                F.col("last_skipped").isNull()
                | (F.col("msg_offset") > F.col("last_skipped"))
            )
            .select(*MESSAGE_SCHEMA.fieldNames())
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def mirror(
        self, messages: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append messages read from another topic, preserving their partitions, offsets and timestamps."""
        Table(self.spark, self.path, ["msg_partition"]).append(
            messages.select(*MESSAGE_SCHEMA.fieldNames()), idempotency_key
        )

    @short_lived()
    def publish(
        self, messages: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append messages at each partition's next offsets, exactly once if ``idempotency_key`` is given.

        Messages are staged first so that per-file row counts give each file's base offset without a shuffle.
        """
        partitioned = self._addressed(messages)
        staging_dir = create_scratch_dir(self.spark, "outbox")
        write_scratch(partitioned, staging_dir, "msg_partition")
        staged = self.spark.read.schema(partitioned.schema).parquet(staging_dir.path)
        staged = staged.select("*", "_metadata.file_name", "_metadata.row_index")
        next_offsets = self._next_offsets(idempotency_key)
        base_offsets = {}
        for partition, file_name, row_count in sorted(
            staged.groupBy("msg_partition", "file_name").count().collect()
        ):
            base_offsets[f"{partition}/{file_name}"] = next_offsets.get(
                str(partition), 0
            )
            next_offsets[str(partition)] = (
                base_offsets[f"{partition}/{file_name}"] + row_count
            )
        # One row per write task and topic partition.
        file_offsets = self.spark.createDataFrame(
            pa.table(
                [list(base_offsets), list(base_offsets.values())],
                _FILE_OFFSETS_SCHEMA.names,
            ),
            _FILE_OFFSETS_SCHEMA,
        )
        joined = staged.join(
            F.broadcast(file_offsets),
            F.concat_ws("/", "msg_partition", "file_name") == F.col("file"),
        )
        self.mirror(
            joined.withColumn("msg_offset", F.expr("first + row_index")),
            idempotency_key and idempotency_key._replace(note=next_offsets),
        )

    def _next_offsets(self, idempotency_key: IdempotencyKey | None) -> dict[str, int]:
        table = Table(self.spark, self.path)
        if not table.exists() or (idempotency_key and table.note):
            return table.note or {}
        next_offsets = self.read().groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        return {str(partition): offset for partition, offset in next_offsets.collect()}

    def _addressed(self, messages: DataFrame) -> DataFrame:
        """Assign topic partitions by key hash. There is no shuffle, so a hot key's writes stay spread across tasks."""
        partition = F.pmod(
            F.xxhash64(F.coalesce("msg_key", "msg_value")), F.lit(self.partitions)
        )
        return messages.select(
            F.lit(self.name).alias("topic"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("broker_time"),
            partition.alias("msg_partition"),
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession,
    address: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://host:port`` address, or a ``FolderTopic`` for a directory path."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark, address.removeprefix(KAFKA_SCHEME), name, options or {}
        )
    return FolderTopic(spark, address, name, options or {})
