"""Reorder buffer that delivers a topic's payments in arrival order, as the stateful jobs require.

Each topic partition is ordered, but with size-limited micro-batches a consumer can be days further ahead in
one partition than in another, and a watermark would drop rows from the lagging one. The topic is therefore
first buffered in a table, up to its latest offsets. Rows are released to the job only once every partition
has advanced past them.
"""

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.time import to_micros, micros_since_epoch
from txwatch.operators.arrival import ALLOWED_LATENESS, is_on_time
from txwatch.operators.messages import to_landed_rows
from txwatch.operators.rules import with_event_time
from txwatch.schemas import INPUT_SCHEMAS, MESSAGE_POSITION_COLUMNS
from txwatch.sources.inputs import stream_parquet
from txwatch.sources.lake import Lake, IdempotencyKey
from txwatch.streaming.lateness import (
    MIN_TIMESTAMP_MICROS,
    END_OF_INPUT,
    append_end_sentinel,
)
from txwatch.streaming.replay import compute_batch_boundaries
from txwatch.streaming.sinks import Sinks, build_foreach_batch_sink, run
from txwatch.workspace import materialize

OUT_OF_ORDER_PAYMENTS = "quarantine/overtaken"
PARTITION_DRIFT = timedelta(minutes=5)

_INGESTED_SCHEMA = INPUT_SCHEMAS["transactions"]
_RELEASE = "release"
_END_OF_INPUT_MICROS = micros_since_epoch(END_OF_INPUT)


class TransactionFeed:
    """Exposes the payments in ``messages`` as an arrival-ordered ``transactions`` stream for the job ``name``.

    The feed waits for an idle partition until it lags the leading one by ``drift``. If that partition later
    delivers a payment behind the job's watermark, it is quarantined in ``OUT_OF_ORDER_PAYMENTS/<name>``.
    """

    def __init__(
        self,
        messages: DataFrame,
        lake: Lake,
        name: str,
        drift: timedelta = PARTITION_DRIFT,
    ):
        self._lake, self._drift = lake, drift
        # Table notes track progress: the latest arrival per partition (waiting) and the release cutoff (current).
        self._waiting = lake.table(f"feeds/{name}/waiting")
        self._current = lake.table(f"feeds/{name}/current")
        self._overtaken = lake.table(f"{OUT_OF_ORDER_PAYMENTS}/{name}")
        self._intake = build_foreach_batch_sink(
            to_landed_rows(messages, MESSAGE_POSITION_COLUMNS),
            f"feeds/{name}",
            self._take_in,
        )
        self._current.location.make_folder()
        if not self._waiting.exists():
            self._waiting.replace(lake.spark.read.schema(_INGESTED_SCHEMA).parquet())
        self.transactions = stream_parquet(
            lake.spark, self._current.location.path, _INGESTED_SCHEMA
        )

    def run(
        self, sinks: Sinks, interval: timedelta | None = None, finish: bool = False
    ) -> None:
        """Run a job that reads ``transactions``, either once or every ``interval`` until interrupted.

        The most recent payments stay buffered in case earlier ones arrive. Set ``finish`` to signal
        end of input, so that the job flushes all remaining rows.
        """
        if self._current.files():
            self._hand_over(sinks)
        while True:
            start_time = time.monotonic()
            run(self._intake, self._lake)
            self._release(sinks, finish)
            if interval is None or finish:
                return
            time.sleep(
                max(interval.total_seconds() - (time.monotonic() - start_time), 0)
            )

    def _take_in(self, batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        payments = materialize(with_event_time(batch), self._lake.spark)
        watermark = (self._current.note or MIN_TIMESTAMP_MICROS) - to_micros(
            ALLOWED_LATENESS
        )
        is_out_of_order = is_on_time() & (F.unix_micros("event_time") < watermark)
        partition_stats = (
            payments.groupBy("msg_partition")
            .agg(F.max(_ingested_at_micros()), F.bool_or(is_out_of_order))
            .collect()
        )
        if any(has_out_of_order for _, _, has_out_of_order in partition_stats):
            self._overtaken.append(payments.where(is_out_of_order), idempotency_key)
        max_arrivals = self._waiting.note or {}
        max_arrivals |= {
            str(partition): max(arrival, max_arrivals.get(str(partition), arrival))
            for partition, arrival, _ in partition_stats
        }
        self._waiting.append(
            payments.where(~is_out_of_order).select(*_INGESTED_SCHEMA.names),
            idempotency_key._replace(note=max_arrivals),
        )

    def _release(self, sinks: Sinks, finish: bool) -> None:
        max_arrivals = (self._waiting.note or {}).values() or [MIN_TIMESTAMP_MICROS]
        cutoff = (
            _END_OF_INPUT_MICROS
            if finish
            else max(min(max_arrivals), max(max_arrivals) - to_micros(self._drift))
        )
        ready = self._waiting.read().where(_ingested_at_micros() <= cutoff)
        if self._current.note == _END_OF_INPUT_MICROS or (
            ready.isEmpty() and not finish
        ):
            return
        for batch_end in [*compute_batch_boundaries(ready), cutoff]:
            batch_end = max(batch_end, self._current.note or batch_end)
            batch = self._waiting.read().where(_ingested_at_micros() <= batch_end)
            idempotency_key = IdempotencyKey(
                _RELEASE, self._current.last_number(_RELEASE) + 1, batch_end
            )
            self._current.replace(
                (
                    append_end_sentinel(batch)
                    if batch_end == _END_OF_INPUT_MICROS
                    else batch
                ),
                idempotency_key,
            )
            self._hand_over(sinks)

    def _hand_over(self, sinks: Sinks) -> None:
        """Remove the current batch from the buffer and run the job on it. Safe to retry after an interruption."""
        is_released = _ingested_at_micros() <= self._current.note
        files = self._waiting.files_with(lambda df: df.where(is_released))
        self._waiting.rewrite(files, self._waiting.read(files).where(~is_released))
        run(sinks, self._lake)
        self._current.drop(self._current.files())


def _ingested_at_micros() -> Column:
    return F.unix_micros("ingested_at")
