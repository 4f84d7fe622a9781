"""Per-account lookback aggregates whose cost per payment does not grow with the account's history.

A plain sliding window works for most accounts, which have few payments. But Spark recomputes a sliding
frame for every row and assigns each account to one task, so busy accounts (hot keys) are first detected by sampling.

Each value of a busy account is added to its timeline twice: at its event time, and as a retraction one
span later. Time is divided into blocks one span long. A payment's lookback window then consists of the values
earlier in its block plus the retractions later in that block. Both are running aggregates, which can be
parallelized across tasks (the van Herk/Gil-Werman algorithm). Floating-point values are never subtracted,
so a very large amount leaves no rounding error once it falls out of the window.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch.functions.aggregates import SUM, MergeableAggregate, in_group
from txwatch.functions.stats import alias_columns
from txwatch.functions.time import to_micros
from txwatch.operators.running import (
    FrameExtent,
    RunningAggregate,
    with_running_aggregates,
)
from txwatch.session import get_shuffle_partitions
from txwatch.workspace import broadcast_if_small, materialize

BUSY_ROWS_SETTING = "spark.txwatch.busyAccountRows"
DEFAULT_BUSY_ROWS = 2_000
SAMPLES_PER_BUSY_ACCOUNT = 50
# Skew handling has a fixed overhead, worthwhile only once busy accounts together reach this multiple of the row threshold.
SPLIT_THRESHOLD = 5

_ORDER = ("_time", "transaction_id")


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` over the account's payments in a lookback window of ``span``, unbounded if None.

    ``reach`` controls ties on event time. ``FrameExtent.PRECEDING`` orders them by id and does not support a span.
    """

    aggregate: MergeableAggregate
    value: Column
    reach: FrameExtent
    span: timedelta | None = None


@dataclass(frozen=True)
class OverallMeasure:
    """An aggregate of ``value`` over all payments, partitioned by account and the ``per`` column."""

    aggregate: MergeableAggregate
    value: Column
    per: str


Measures = Mapping[str, Measure | OverallMeasure]


@dataclass(frozen=True)
class History:
    """Account history: individual ``payments`` plus, for some measures, pre-aggregated ``summaries`` of the rest.

    A summary stores its value under the measure's name, keyed by account and, for an ``OverallMeasure``, by ``per``.
    """

    payments: DataFrame
    summaries: Mapping[str, DataFrame]


def has_account_and_time() -> Column:
    """Return whether a payment has the account id and event time required for lookback aggregation."""
    return F.col("account_id").isNotNull() & F.col("event_time").isNotNull()


def with_lookback_measures(
    payments: DataFrame, measures: Measures, history: History | None = None
) -> DataFrame:
    """Add a column for each of ``measures``; it is null where there is nothing to aggregate.

    ``history`` must precede all of ``payments``. It contributes to the aggregates but is not returned.
    Both should be materialized, as they are scanned several times.
    """
    events = payments.withColumn("_asks", F.lit(True))
    if history is not None:
        events = events.unionByName(
            history.payments.withColumn("_asks", F.lit(False)), allowMissingColumns=True
        )
    values = {name: measure.value for name, measure in measures.items()}
    events = events.where(has_account_and_time()).withColumns(
        {"_time": F.unix_micros("event_time"), **values}
    )

    busy_accounts = _find_busy_accounts(events)
    if busy_accounts is None:
        parts = [_aggregate_regular_accounts(events, measures)]
    else:
        # Repartition explicitly, or adaptive query execution would give each side of the union only a share of the cores.
        regular_events = events.join(
            busy_accounts, "account_id", "left_anti"
        ).repartition(get_shuffle_partitions(busy_accounts.sparkSession), "account_id")
        parts = [
            _aggregate_busy_accounts(
                events.join(busy_accounts, "account_id", "left_semi"),
                measures,
                history is not None,
            ),
            _aggregate_regular_accounts(regular_events, measures),
        ]
    result = reduce(
        DataFrame.union, (part.select(*payments.columns, *measures) for part in parts)
    )
    for name, summary in history.summaries.items() if history else ():
        result = result.join(
            summary.withColumnRenamed(name, "_rest"), summary.drop(name).columns, "left"
        )
        merged = measures[name].aggregate.merge(F.col("_rest"), F.col(name))
        result = result.withColumn(name, merged).select(*payments.columns, *measures)
    return result.unionByName(
        payments.where(~has_account_and_time()), allowMissingColumns=True
    )


def _find_busy_accounts(events: DataFrame) -> DataFrame | None:
    """Detect busy accounts from a sample. Misclassifying an account affects only performance, not results."""
    row_threshold = int(
        events.sparkSession.conf.get(BUSY_ROWS_SETTING, str(DEFAULT_BUSY_ROWS))
    )
    min_samples = min(SAMPLES_PER_BUSY_ACCOUNT, row_threshold)
    counts = (
        events.select("account_id")
        .sample(min_samples / row_threshold, seed=0)
        .groupBy("account_id")
        .count()
    )
    busy_accounts = broadcast_if_small(counts.where(F.col("count") >= min_samples))
    return (
        busy_accounts
        if (busy_accounts.agg(F.sum("count")).first()[0] or 0)
        >= SPLIT_THRESHOLD * min_samples
        else None
    )


def _aggregate_regular_accounts(events: DataFrame, measures: Measures) -> DataFrame:
    def aggregate_over_window(name: str) -> Column:
        window = _window_spec(measures[name])
        return (
            measures[name]
            .aggregate.of_values(F.col(name), lambda agg: agg.over(window))
            .alias(name)
        )

    def sort_priority(name: str) -> int:
        """Rank the most specific window ordering first, so every ``Measure`` can reuse one sort."""
        return (
            2
            if isinstance(measures[name], OverallMeasure)
            else int(measures[name].reach is not FrameExtent.PRECEDING)
        )

    passthrough_columns = [name for name in events.columns if name not in measures]
    hashed = events.withColumn("_account_hash", F.xxhash64("account_id"))
    return hashed.select(
        *passthrough_columns,
        *map(aggregate_over_window, sorted(measures, key=sort_priority)),
    ).where("_asks")


def _window_spec(measure: Measure | OverallMeasure) -> WindowSpec:
    # Lead with the hash: Spark first compares an eight-byte prefix of the first sort column, and account ids share that prefix.
    account_keys = ("_account_hash", "account_id")
    if isinstance(measure, OverallMeasure):
        return Window.partitionBy(*account_keys, measure.per)
    if measure.reach is FrameExtent.PRECEDING:
        return (
            Window.partitionBy(*account_keys)
            .orderBy(*_ORDER)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
    start = (
        Window.unboundedPreceding if measure.span is None else -to_micros(measure.span)
    )
    end = Window.currentRow if measure.reach is FrameExtent.THROUGH else -1
    return Window.partitionBy(*account_keys).orderBy("_time").rangeBetween(start, end)


def _aggregate_busy_accounts(
    events: DataFrame, measures: Measures, has_history: bool
) -> DataFrame:
    lookback_measures = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Measure)
    }
    overall_measures = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, OverallMeasure)
    }
    result = (_aggregate_with_history if has_history else _aggregate_with_retractions)(
        events.drop(*overall_measures), lookback_measures
    )
    for name, measure in overall_measures.items():
        keys = ["account_id", measure.per]
        aggregated = events.groupBy(*keys).agg(
            measure.aggregate.of_values(F.col(name), in_group).alias(name)
        )
        result = result.join(broadcast_if_small(aggregated), keys, "left")
    return result


def _aggregate_with_retractions(
    events: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return the events flagged ``_asks``, with each measure's input value replaced by its lookback aggregate."""
    delays = {name: _retraction_delay(measure) for name, measure in measures.items()}
    delay = F.col("_delay")
    is_original = F.col("_delay") == 0
    payload = F.struct(
        *(
            name
            for name in events.columns
            if name not in ("account_id", *_ORDER, *measures)
        )
    )
    exploded = materialize(events).withColumn(
        "_delay", F.explode(F.lit(sorted({0, *delays.values()})))
    )
    timeline = exploded.select(
        "account_id",
        "transaction_id",
        "_delay",
        (F.col("_time") + delay).alias("_time"),
        F.when(is_original & F.col("_asks"), payload).alias("_payment"),
        *(
            F.when(delay.isin(0, delays[name]), F.col(name)).alias(name)
            for name in measures
        ),
    )
    aggregates, result_columns = {}, {}
    for name, measure in measures.items():
        value = F.col(name)
        prefix_col = f"_own_{name}"
        suffix_col = f"_echoed_{name}"
        block_col = f"_block_{delays[name]}"
        result_columns[name] = F.col(prefix_col)
        if measure.span is None:
            aggregates[prefix_col] = RunningAggregate(
                measure.aggregate, value, measure.reach
            )
        elif measure.aggregate is SUM:
            # Integer subtraction is exact, so a retraction can simply negate the value.
            aggregates[prefix_col] = RunningAggregate(
                SUM, F.when(is_original, value).otherwise(-value), measure.reach
            )
        else:
            timeline = timeline.withColumn(
                block_col, F.col("_time") - F.pmod("_time", F.lit(delays[name]))
            )
            aggregates[prefix_col] = RunningAggregate(
                measure.aggregate,
                F.when(is_original, value),
                measure.reach,
                restart=block_col,
            )
            aggregates[suffix_col] = RunningAggregate(
                measure.aggregate,
                F.when(~is_original, value),
                backwards=True,
                restart=block_col,
            )
            result_columns[name] = measure.aggregate.merge(
                F.col(suffix_col), F.col(prefix_col)
            )
    aggregated = with_running_aggregates(
        timeline.where(_any_not_null("_payment", *measures)),
        ["account_id"],
        _ORDER,
        aggregates,
    )
    return aggregated.where(F.col("_payment").isNotNull()).select(
        "account_id", *_ORDER, "_payment.*", *alias_columns(result_columns)
    )


def _retraction_delay(measure: Measure) -> int:
    if measure.span is None:
        return 0
    # The window start is inclusive, so a value exactly one span old must not be retracted yet.
    needs_extra_microsecond = (
        measure.aggregate is SUM and measure.reach is not FrameExtent.BEFORE
    )
    return to_micros(measure.span) + needs_extra_microsecond


def _aggregate_with_history(
    events: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute measures for new events without sorting or shuffling most of their history.

    History that falls within every new event's window is pre-aggregated to one row per account during the scan.
    Only values that expire between the first and last new event are added to the timeline.
    """
    new_events = events.where("_asks")
    past_events = events.where(~F.col("_asks"))
    min_time, max_time = (
        timestamp or 0
        for timestamp in new_events.agg(F.min("_time"), F.max("_time")).first()
    )
    shared_aggregates, expiring_values = {}, {}
    for name, measure in measures.items():
        in_all_windows, in_first_window = (
            (
                F.lit(True)
                if measure.span is None
                else F.col("_time") >= timestamp - to_micros(measure.span)
            )
            for timestamp in (max_time, min_time)
        )
        shared_aggregates[f"_lasting_{name}"] = measure.aggregate.of_values(
            F.when(in_all_windows, F.col(name)), in_group
        )
        expiring_values[name] = F.when(in_first_window & ~in_all_windows, F.col(name))
    timeline = new_events.unionByName(
        past_events.withColumns(expiring_values).where(_any_not_null(*measures))
    )
    summaries = broadcast_if_small(
        past_events.groupBy("account_id").agg(*alias_columns(shared_aggregates))
    )
    merged = {
        name: m.aggregate.merge(F.col(f"_lasting_{name}"), F.col(name))
        for name, m in measures.items()
    }
    return (
        _aggregate_with_retractions(timeline, measures)
        .join(summaries, "account_id", "left")
        .withColumns(merged)
    )


def _any_not_null(*columns: str) -> Column:
    return reduce(or_, (F.col(name).isNotNull() for name in columns))
