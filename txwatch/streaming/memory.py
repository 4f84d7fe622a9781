"""Account history storage for streaming jobs, laid out to minimize the data read per micro-batch."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import in_group
from txwatch.functions.time import to_micros, utc_date
from txwatch.operators.lookback import History, Measure, Measures, OverallMeasure
from txwatch.session import run_concurrently
from txwatch.sources.lake import (
    Lake,
    IdempotencyKey,
    Table,
    rebalance_for_write,
    partition_values,
)
from txwatch.workspace import broadcast_if_small, materialize

_MICROS_PER_DAY = to_micros(timedelta(days=1))

Summaries = Mapping[str, DataFrame]


@dataclass(frozen=True)
class AccountHistoryStore:
    """Stores the history needed to compute ``measures``. Times are epoch microseconds and days are epoch days.

    Payments are partitioned by day and retained for the longest lookback window. When a day closes it is also
    pre-aggregated: per account and day for windowed measures, and per account for unbounded ones. Individual
    payments are then read only for the open day and for days that contain a window boundary. Those days are
    also included in the aggregates of unbounded measures, so these must use min or max to avoid double counting.
    """

    lake: Lake
    name: str
    measures: Measures

    @property
    def payments(self) -> Table:
        return self.lake.table(f"memory/{self.name}/payments", "day")

    def recall(
        self,
        payments: DataFrame,
        watermark: int,
        min_event_time: int,
        max_event_time: int,
    ) -> History | None:
        """Load history up to ``watermark`` for the accounts in ``payments``, given their event-time range."""
        if not self.payments.exists():
            return None
        accounts = broadcast_if_small(payments.select("account_id").distinct())
        day, spans = F.col("day"), self._spans()
        is_detail_day = day >= watermark // _MICROS_PER_DAY
        for span in spans.values():
            is_detail_day |= day.between(
                (min_event_time - span) // _MICROS_PER_DAY,
                (max_event_time - span) // _MICROS_PER_DAY,
            )

        def load_summary(name: str) -> DataFrame:
            partial_aggs = (
                self._summary(name).read().join(accounts, "account_id", "left_semi")
            )
            if name in spans:
                partial_aggs = self._merged(
                    name,
                    partial_aggs.where(
                        ~is_detail_day
                        & (day > (max_event_time - spans[name]) // _MICROS_PER_DAY)
                    ).drop("day"),
                )
            return broadcast_if_small(partial_aggs)

        measure_names = self._summarised()
        summaries = run_concurrently(
            self.lake.spark, (partial(load_summary, name) for name in measure_names)
        )
        detail_rows = (
            self.payments.read()
            .where(is_detail_day)
            .drop("day")
            .join(accounts, "account_id", "left_semi")
        )
        return History(detail_rows, dict(zip(measure_names, summaries)))

    def open_tables(self) -> list[Table]:
        """Open all tables, completing any interrupted commits. Call this before using the store from multiple threads."""
        return [self.payments, *map(self._summary, self._summarised())]

    def sum_up(
        self, payments: DataFrame, prev_watermark: int, watermark: int
    ) -> Summaries:
        """Compute the summaries for ``remember`` if a day closes. No table is modified, so ``recall`` results stay valid."""
        if watermark // _MICROS_PER_DAY <= prev_watermark // _MICROS_PER_DAY:
            return {}
        closed_day_rows = self._with_open_days(
            _with_day_column(payments), prev_watermark
        ).where(F.col("day") < watermark // _MICROS_PER_DAY)
        measure_names = self._summarised()
        summarize = partial(
            self._close_days, closed_day_rows, self._oldest_kept(watermark)
        )
        return dict(
            zip(
                measure_names,
                run_concurrently(
                    self.lake.spark,
                    (partial(summarize, name) for name in measure_names),
                ),
            )
        )

    def remember(
        self,
        payments: DataFrame,
        prev_watermark: int,
        watermark: int,
        idempotency_key: IdempotencyKey,
        summaries: Summaries | None = None,
    ) -> None:
        """Store all payments from ``prev_watermark`` up to ``watermark``, and evict expired history.

        ``summaries`` optionally supplies a precomputed ``sum_up`` result for the same payments.
        """
        summaries = (
            self.sum_up(payments, prev_watermark, watermark)
            if summaries is None
            else summaries
        )
        writes = [
            partial(self._summary(name).replace, summary, idempotency_key)
            for name, summary in summaries.items()
        ]
        run_concurrently(self.lake.spark, writes)
        table = self.payments
        df = _with_day_column(payments)
        files_to_replace = []
        first_open_day = prev_watermark // _MICROS_PER_DAY
        min_retained_day = self._oldest_kept(watermark)
        if watermark // _MICROS_PER_DAY > first_open_day:
            # Compact the small files of newly closed days as part of the same write.
            files_to_replace = [
                file_name
                for file_name in table.files()
                if not min_retained_day
                <= int(*partition_values(file_name))
                < first_open_day
            ]
            df = self._with_open_days(df, prev_watermark)
        table.rewrite(
            files_to_replace,
            rebalance_for_write(df.where(F.col("day") >= min_retained_day), "day"),
            idempotency_key,
        )

    def _with_open_days(self, df: DataFrame, watermark: int) -> DataFrame:
        table = self.payments
        return (
            df.unionByName(
                table.read().where(F.col("day") >= watermark // _MICROS_PER_DAY)
            )
            if table.exists()
            else df
        )

    def _oldest_kept(self, watermark: int) -> int:
        return (watermark - max(self._spans().values(), default=0)) // _MICROS_PER_DAY

    def _close_days(self, df: DataFrame, min_retained_day: int, name: str) -> DataFrame:
        measure = self.measures[name]
        table = self._summary(name)
        is_windowed = name in self._spans()
        group_cols = (
            ["day"]
            if is_windowed
            else [measure.per] if isinstance(measure, OverallMeasure) else []
        )
        partial_aggs = df.groupBy("account_id", *group_cols).agg(
            measure.aggregate.of_values(measure.value, in_group).alias(name)
        )
        partial_aggs = (
            partial_aggs.unionByName(table.read()) if table.exists() else partial_aggs
        )
        return materialize(
            partial_aggs.where(F.col("day") >= min_retained_day)
            if is_windowed
            else self._merged(name, partial_aggs)
        )

    def _merged(self, name: str, partial_aggs: DataFrame) -> DataFrame:
        merge_expr = self.measures[name].aggregate.of_parts(F.col(name), in_group)
        return partial_aggs.groupBy(*partial_aggs.drop(name).columns).agg(
            merge_expr.alias(name)
        )

    def _spans(self) -> dict[str, int]:
        return {
            name: to_micros(m.span)
            for name, m in self.measures.items()
            if isinstance(m, Measure) and m.span
        }

    def _summarised(self) -> list[str]:
        """Return the names of measures to pre-aggregate. Windows of a day or less never cover a full closed day."""
        return [
            name
            for name in self.measures
            if name not in self._spans() or self._spans()[name] > _MICROS_PER_DAY
        ]

    def _summary(self, name: str) -> Table:
        return self.lake.table(f"memory/{self.name}/{name.lstrip('_')}")


def _with_day_column(payments: DataFrame) -> DataFrame:
    return payments.withColumn("day", F.unix_date(utc_date("event_time")))
