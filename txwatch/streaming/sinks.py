"""A streaming job is a set of named sinks that run concurrently, indefinitely or until available input is processed."""

import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txwatch.functions.time import to_interval_string
from txwatch.session import (
    PARQUET_DEFAULTS,
    is_single_machine,
    preferring,
    get_shuffle_partitions,
)
from txwatch.sources.lake import Lake, IdempotencyKey
from txwatch.workspace import short_lived

Sinks = dict[str, DataStreamWriter]
Job = Callable[[DataFrame, Lake], Sinks]

LIVE_TRIGGER_INTERVAL = timedelta(seconds=10)

_LIVE_POLL_SECONDS = 1
_DRAIN_POLL_SECONDS = 0.02

# RocksDB keeps state on disk so it can exceed the executor heap. Changelog checkpointing uploads only changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Hadoop already writes checksums, and its FileContext API spawns a process for every rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class RowsDroppedError(Exception):
    """Raised when a job's watermark drops rows because its input was out of order."""


def build_table_sink(
    df: DataFrame,
    lake: Lake,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Sinks:
    """Build an exactly-once append sink. Unlike Spark's file sink, this lets batch jobs maintain the table."""
    table = lake.table(name)

    def append_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if table.has(idempotency_key):
            # An already committed batch must still be computed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), idempotency_key)

    return build_foreach_batch_sink(df, name, append_batch)


def build_foreach_batch_sink(
    df: DataFrame, name: str, handler: Callable[[DataFrame, IdempotencyKey], object]
) -> Sinks:
    """Build a sink that calls ``handler`` with each micro-batch and an idempotency key that is stable on retry."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived():
            handler(batch_df, IdempotencyKey(f"{name} {query_id}", batch_id))

    return {name: df.writeStream.foreachBatch(process_batch)}


def get_checkpoint_path(sink_name: str, lake: Lake) -> str:
    return lake.path(f"checkpoints/{sink_name}")


def run(sinks: Sinks, lake: Lake, interval: timedelta | None = None) -> None:
    """Run each sink from its own checkpoint, triggering every ``interval`` until interrupted.

    If ``interval`` is None, process the available input and stop. An interrupt or any sink failure stops all sinks.
    """
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": to_interval_string(interval)}
    )
    with ExitStack() as stack:
        active_queries = []
        with preferring(lake.spark, _stream_defaults(lake.spark)):
            for name, writer in sinks.items():
                active_queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=get_checkpoint_path(name, lake)
                    )
                )
                stack.callback(active_queries[-1].stop)
        while active_queries:
            # Sleep in Python, because a signal received during a JVM call breaks that call.
            time.sleep(_DRAIN_POLL_SECONDS if interval is None else _LIVE_POLL_SECONDS)
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]


def _has_terminated(query: StreamingQuery) -> bool:
    """Return whether the query has terminated.

    Raises the query's error if it failed, or ``RowsDroppedError`` if it finished with rows dropped by the watermark.
    """
    if not query.awaitTermination(timeout=0.001):
        return False
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if any(operator.numRowsDroppedByWatermark for operator in operators):
        raise RowsDroppedError(
            "Rows arrived behind the watermark and were ignored. Feed the job in order of arrival."
        )
    return True


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = {
        **PARQUET_DEFAULTS,
        # Merge session windows before the shuffle so a single task does not process all of a hot account's rows.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_single_machine(spark):
        return {
            **defaults,
            **_LOCAL_CHECKPOINT_CONF,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        }
    return {**defaults, **ROCKSDB_STATE_CONF}
