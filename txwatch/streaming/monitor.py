"""Stateless streaming jobs that consume the payments topic."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.jobs.bronze import append_landed
from txwatch.operators.enrich import PlaceIndex, enrich
from txwatch.operators.messages import to_landed_rows, encode, parse, with_rejection
from txwatch.operators.rules import build_alerts, score
from txwatch.schemas import MESSAGE_POSITION_COLUMNS, SCORED_COLUMNS
from txwatch.sources.lake import ALERTS, BRONZE, Lake, IdempotencyKey
from txwatch.sources.topics import Topic
from txwatch.streaming.sinks import Sinks, build_foreach_batch_sink, build_table_sink
from txwatch.workspace import materialize

DEAD_LETTERS = "quarantine/dead_letters"
TAIL_START = "checkpoints/tail_start"

PREVIEW_ROWS = 10


def build_bronze_sink(messages: DataFrame, lake: Lake) -> Sinks:
    """Write every message that has a transaction ID to the bronze table, with its values unchanged."""
    if lake.table(BRONZE).partition_by:
        raise ValueError(
            f"{lake.path(BRONZE)} is laid out by date, and has to be continued that way."
        )
    return build_table_sink(parse(messages), lake, BRONZE)


def monitor_sinks(
    messages: DataFrame,
    lake: Lake,
    limits: RuleLimits = RuleLimits(),
    preview_rows: int = PREVIEW_ROWS,
    by_date: bool = False,
    clock: Column | None = None,
) -> Sinks:
    """Build the main job's sinks: all payments to bronze, suspected fraud to alerts, and a console preview of scores.

    With ``by_date``, bronze gets the date partitions and arrival times that retention and the batch jobs need.
    ``clock`` overrides the current time as ``processed_at``, and may reference the message's ``ingested_at``.
    Each sink consumes the topic independently, so the much larger bronze write never delays an alert.
    """
    transactions = to_landed_rows(messages)
    scored = score(transactions, limits, keep=["ingested_at"])
    scored = (
        scored if clock is None else scored.withColumn("processed_at", clock)
    ).drop("ingested_at")
    sinks = build_table_sink(scored.where("is_fraud_suspect"), lake, ALERTS)
    sinks |= (
        build_foreach_batch_sink(transactions, BRONZE, partial(append_landed, lake))
        if by_date
        else build_bronze_sink(messages, lake)
    )
    if preview_rows:
        sinks |= _build_preview_sink(scored, preview_rows)
    return sinks


def _build_preview_sink(scored: DataFrame, num_rows: int) -> Sinks:
    """Fetch and print only ``num_rows`` rows per batch. Spark's console sink would collect the whole batch."""
    return build_foreach_batch_sink(
        scored, "console", lambda batch, _: batch.show(num_rows, truncate=False)
    )


def build_alert_sink(
    messages: DataFrame, topic: Topic, limits: RuleLimits = RuleLimits()
) -> Sinks:
    """Publish each suspicious payment with its scores, keyed by account."""
    return _build_topic_sink(
        encode(build_alerts(parse(messages), limits), SCORED_COLUMNS), topic
    )


def build_enrichment_sink(
    messages: DataFrame, places: DataFrame, merchants: DataFrame, topic: Topic
) -> Sinks:
    """Publish each payment enriched with its nearest place, merchant record, and source partition and offset."""
    enriched = enrich(
        parse(messages, keep=MESSAGE_POSITION_COLUMNS),
        PlaceIndex.build(places),
        merchants,
    )
    return _build_topic_sink(encode(enriched, enriched.columns), topic)


def _build_topic_sink(messages: DataFrame, topic: Topic) -> Sinks:
    return build_foreach_batch_sink(messages, f"topics/{topic.name}", topic.publish)


def land(
    transactions: DataFrame,
    lake: Lake,
    idempotency_key: IdempotencyKey,
    limits: RuleLimits = RuleLimits(),
) -> None:
    """Append a batch of payments to bronze and suspected fraud to the alerts table, as the streaming monitor does."""
    lake.table(ALERTS).append(build_alerts(transactions, limits), idempotency_key)
    append_landed(lake, transactions, idempotency_key)


def schema_gate(
    messages: DataFrame, lake: Lake, limits: RuleLimits = RuleLimits()
) -> Sinks:
    """Ingest messages that pass schema validation, and dead-letter the rest intact with their rejection reason."""

    def route_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        validated = materialize(batch, lake.spark)
        is_valid = F.col("reason").isNull()
        land(
            materialize(to_landed_rows(validated.where(is_valid))),
            lake,
            idempotency_key,
            limits,
        )
        lake.table(DEAD_LETTERS).append(validated.where(~is_valid), idempotency_key)

    return build_foreach_batch_sink(with_rejection(messages), DEAD_LETTERS, route_batch)
