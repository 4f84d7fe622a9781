"""Replay stored tables through the streaming jobs, to backfill their output or test new rule thresholds."""

import math
import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.session import preferring, get_shuffle_partitions
from txwatch.sources.files import Location
from txwatch.sources.lake import Lake
from txwatch.streaming.lateness import append_end_sentinel
from txwatch.streaming.sinks import Sinks, get_checkpoint_path, run
from txwatch.workspace import create_scratch_dir, write_scratch

NUM_BATCHES_CONF_KEY = "spark.txwatch.replay.stretches"
MIN_REPLAY_BATCHES = 2
ROWS_PER_TASK = 250_000


class Replay:
    """Replays tables through a job in arrival order, one time range per micro-batch.

    Batches contain roughly equal numbers of ``transactions``, and each is small enough to fit
    in the job's state. The job is restarted from its checkpoints for each batch, so that it
    never reads a partial one.
    """

    def __init__(self, transactions: DataFrame):
        self._spark = transactions.sparkSession
        self._cuts = compute_batch_boundaries(
            transactions,
            int(self._spark.conf.get(NUM_BATCHES_CONF_KEY, str(MIN_REPLAY_BATCHES))),
        )
        self._folders: list[Location] = []
        self.transactions = self.stream(transactions, "ingested_at")

    def stream(self, df: DataFrame, arrival_col: str) -> DataFrame:
        """Stream ``df`` using the same batch boundaries as the transactions, ending with an end-of-input sentinel."""
        staging_dir = create_scratch_dir(self._spark, "replay")
        with_micros = append_end_sentinel(df, arrival_col).withColumn(
            "_micros", F.unix_micros(arrival_col).cast("double")
        )
        splits = [
            -math.inf,
            *(boundary + 0.5 for boundary in self._cuts),
            sys.float_info.max,
            math.inf,
        ]
        bucketed = Bucketizer(
            splits=splits, inputCol="_micros", outputCol="_bucket"
        ).transform(with_micros)
        bucketed = bucketed.select(
            *df.columns, F.col("_bucket").cast("int").alias("stretch")
        )
        write_scratch(bucketed, staging_dir / "waiting", "stretch")
        (staging_dir / "arrived").make_folder()
        self._folders.append(staging_dir)
        return self._spark.readStream.schema(df.schema).parquet(
            (staging_dir / "arrived" / "*").path
        )

    def run(self, sinks: Sinks, lake: Lake) -> None:
        """Run a job over this replay's streams to completion. The job accepts no further input afterwards."""
        if any(
            Location(self._spark, get_checkpoint_path(name, lake)).exists()
            for name in sinks
        ):
            raise FileExistsError(
                f"This job has already run in {lake.root}, and would take the replayed rows as late."
            )
        for batch_index in range(len(self._cuts) + 1):
            for staging_dir in self._folders:
                pending_dir = staging_dir / "waiting" / f"stretch={batch_index}"
                if pending_dir.exists():
                    pending_dir.move_to(staging_dir / "arrived" / str(batch_index))
            # Results finalized by one batch are emitted with the next, so only the last needs a no-data micro-batch.
            is_last = batch_index == len(self._cuts)
            with preferring(
                self._spark,
                {"spark.sql.streaming.noDataMicroBatches.enabled": str(is_last)},
            ):
                run(sinks, lake)


def compute_batch_boundaries(
    transactions: DataFrame, min_batches: int = 1
) -> list[int]:
    """Return the inclusive upper bound on arrival time, in microseconds, for every batch except the last."""
    num_batches = max(
        math.ceil(
            transactions.count()
            / (ROWS_PER_TASK * get_shuffle_partitions(transactions.sparkSession))
        ),
        min_batches,
    )
    if num_batches == 1:
        return []
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = F.percentile_approx(
        F.unix_micros("ingested_at"), probabilities, max(10_000, 10 * num_batches)
    )
    return sorted(set(transactions.agg(quantiles).first()[0] or []))
