"""Skew-resistant running aggregates per key.

A plain window sends all rows of a key to one task. This module first samples the data to detect
skewed keys and choose boundaries that split their ordered rows into slices. Each slice is windowed
independently, then merged with its carry: the aggregate of the preceding slices, joined from a small
table. Non-skewed keys have a single slice and no carry. The rows are shuffled once, and the choice
of boundaries never affects the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txwatch.functions.aggregates import MergeableAggregate, Scope, in_group
from txwatch.functions.stats import alias_columns
from txwatch.session import get_shuffle_partitions
from txwatch.workspace import broadcast_if_small

SLICE_ROWS_SETTING = "spark.txwatch.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
SLICES_PER_TASK = 8
MIN_SLICES = 5
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32


class FrameExtent(Enum):
    """The window frame of a running aggregate within a key."""

    THROUGH = auto()
    """Rows up to and including the current row and its ties on the first order column."""

    BEFORE = auto()
    """Rows strictly before the current row on the first order column, which must be an integer."""

    PRECEDING = auto()
    """Rows before the current row by all order columns, which together must be unique within a key."""


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a key's preceding rows, or its following rows if ``backwards``.

    ``restart`` names a column that increases monotonically with the first order column; the aggregate
    resets whenever it changes.
    """

    aggregate: MergeableAggregate
    value: Column
    reach: FrameExtent = FrameExtent.THROUGH
    backwards: bool = False
    restart: str | None = None


RunningAggregates = Mapping[str, RunningAggregate]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    specs: RunningAggregates,
) -> DataFrame:
    """Add a column for each running aggregate in ``specs``. The first order column must not be null.

    ``df`` is scanned several times, so it should be materialized or cheap to recompute.
    """
    keyed_df = (
        df if keys else df.withColumn("_everything", F.col(order_cols[0]).isNotNull())
    )
    keys = list(keys) or ["_everything"]
    boundaries = _find_slice_boundaries(keyed_df, keys, order_cols)
    if boundaries is None:
        return keyed_df.select(
            *df.columns, *alias_columns(_window_aggregates(keys, order_cols, specs))
        )

    sliced_df = _with_cells(
        keyed_df, keys, order_cols, specs, boundaries, keep_small_keys=True
    )
    cell_cols = [*sliced_df.columns[len(keyed_df.columns) :], *keys]
    local_df = sliced_df.repartition(
        get_shuffle_partitions(df.sparkSession), *cell_cols
    ).withColumns(_window_aggregates(cell_cols, order_cols, specs))
    skewed_df = _with_cells(
        keyed_df, keys, order_cols, specs, boundaries, keep_small_keys=False
    )
    carry_df = broadcast_if_small(
        _compute_carry_aggregates(skewed_df, keys, cell_cols, order_cols, specs)
    )
    joined_df = local_df.join(
        carry_df,
        [F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in cell_cols],
        "left",
    )
    for name, spec in specs.items():
        local_agg = F.when(~_carry_covers_frame(spec, cell_cols), F.col(name))
        joined_df = joined_df.withColumn(
            name, spec.aggregate.merge(F.col(f"_carried_{name}"), local_agg)
        )
    return joined_df.select(*df.columns, *specs)


def _window_aggregates(
    partition_cols: Sequence[str], order_cols: Sequence[str], specs: RunningAggregates
) -> dict[str, Column]:
    return {
        name: spec.aggregate.of_values(
            spec.value, _window_scope(partition_cols, order_cols, spec, spec.reach)
        )
        for name, spec in specs.items()
    }


def _window_scope(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    spec: RunningAggregate,
    extent: FrameExtent,
) -> Scope:
    """Build an expanding-frame scope. Spark evaluates it in one pass, but recomputes a sliding frame for every row."""
    direction = F.desc if spec.backwards else F.asc
    window: WindowSpec = Window.partitionBy(
        *partition_cols, *filter(None, [spec.restart])
    )
    if extent is FrameExtent.PRECEDING:
        window = window.orderBy(*map(direction, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    else:
        frame_end = Window.currentRow if extent is FrameExtent.THROUGH else -1
        window = window.orderBy(direction(order_cols[0])).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
    return lambda expr: expr.over(window)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted boundaries per skewed key, their maximum count per key, and whether any tie on the first order column."""

    by_key: DataFrame
    most: int
    split_a_tie: bool


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample slice boundaries for skewed keys, or return None if there are no such keys.

    Slice size grows with the table, so ``MAX_SLICES`` bounds the sample size and the boundary count.
    """
    spark = df.sparkSession
    row_count = df.count()
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    if row_count < MIN_SLICES * min_slice_rows:
        return None
    slice_rows = max(
        min_slice_rows,
        row_count // min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES),
    )
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sort_keys_df = df.select(
        F.struct(*keys).alias("_cut_key"), F.struct(*order_cols).alias("point")
    )
    boundaries_df = broadcast_if_small(
        sort_keys_df.sample(step / slice_rows, seed=0)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("_cut_key").orderBy("point")),
        )
        .where(F.col("position") % step == 0)
        .groupBy("_cut_key")
        .agg(F.sort_array(F.collect_set("point")).alias("_cuts"))
        .withColumn("_cut_firsts", F.col("_cuts")[order_cols[0]])
    )
    has_tie = F.size(F.array_distinct("_cut_firsts")) < F.size("_cuts")
    max_boundaries, has_tied_boundaries = boundaries_df.agg(
        F.max(F.size("_cuts")), F.bool_or(has_tie)
    ).first()
    return (
        _SliceBoundaries(boundaries_df, max_boundaries, has_tied_boundaries)
        if max_boundaries
        else None
    )


def _with_cells(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    specs: RunningAggregates,
    boundaries: _SliceBoundaries,
    keep_small_keys: bool,
) -> DataFrame:
    """Add columns identifying each row's cell, a sub-partition of a skewed key; null for other keys.

    Cells are slices, split further wherever an aggregate resets. The first order column normally
    determines the slice. The other order columns are used only when ties on it exceed the slice size.
    Tied rows then get separate cells, marked by ``_tie``, so that they are still treated as peers.
    """
    sliced_df = df.join(
        boundaries.by_key,
        F.struct(*keys) == F.col("_cut_key"),
        "left" if keep_small_keys else "inner",
    )
    slice_index = F.col("_slice")
    first_order_col = F.col(order_cols[0])
    bounds_col, sort_key = "_cut_firsts", first_order_col
    cell_exprs = {
        "_slice": slice_index,
        **{f"_cell{name}": F.col(name) for name in _restart_columns(specs)},
    }
    if boundaries.split_a_tie:
        bounds_col, sort_key = "_cuts", F.struct(*order_cols)
        cell_exprs["_tie"] = F.when(
            first_order_col.isin(
                F.get("_cut_firsts", slice_index - 1), F.get("_cut_firsts", slice_index)
            ),
            first_order_col,
        )
    # Unrolled binary search for the number of boundaries at or before the row. Never filter on its
    # result: the optimizer would inline every step into the next, doubling the expression each time.
    sliced_df = sliced_df.withColumn("_slice", F.lit(0))
    for stride in (2**bit for bit in reversed(range(boundaries.most.bit_length()))):
        at_or_after_boundary = F.get(bounds_col, slice_index + (stride - 1)) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice", slice_index + F.when(at_or_after_boundary, stride).otherwise(0)
        )
    return sliced_df.select(
        *df.columns,
        *(
            F.when(F.isnotnull(bounds_col), expr).alias(name)
            for name, expr in cell_exprs.items()
        ),
    )


def _restart_columns(specs: RunningAggregates) -> list[str]:
    return sorted({spec.restart for spec in specs.values() if spec.restart})


def _compute_carry_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    cell_cols: Sequence[str],
    order_cols: Sequence[str],
    specs: RunningAggregates,
) -> DataFrame:
    """For each cell of a skewed key, merge the partial aggregates of the cells in its window frame."""
    partial_aggs = {
        name: spec.aggregate.of_values(spec.value, in_group)
        for name, spec in specs.items()
    }
    cells_df = sliced_df.groupBy(*cell_cols, *_restart_columns(specs)).agg(
        F.min(order_cols[0]).alias("_start"), *alias_columns(partial_aggs)
    )

    def build_scope(name: str, extent: FrameExtent) -> Scope:
        return _window_scope(keys, ["_start", "_slice"], specs[name], extent)

    def aggregate_over_cells(name: str, extent: FrameExtent) -> Column:
        aggregate = specs[name].aggregate
        return (aggregate.of_anchored or aggregate.of_parts)(
            F.col(name), build_scope(name, extent)
        )

    anchored_aggs = {
        name: spec.aggregate.anchor(F.col(name), build_scope(name, FrameExtent.THROUGH))
        for name, spec in specs.items()
    }
    cells_df = cells_df.withColumns(anchored_aggs)
    carry_exprs = {f"_carried_{name}": F.col(name) for name in cell_cols}
    for name, spec in specs.items():
        carry = aggregate_over_cells(name, spec.reach)
        if spec.reach is FrameExtent.THROUGH:
            carry = F.when(_carry_covers_frame(spec, cell_cols), carry).otherwise(
                aggregate_over_cells(name, FrameExtent.PRECEDING)
            )
        carry_exprs[f"_carried_{name}"] = carry
    return cells_df.select(*alias_columns(carry_exprs))


def _carry_covers_frame(spec: RunningAggregate, cell_cols: Sequence[str]) -> Column:
    """Flag tied rows whose carry is the full result because it spans all tied cells, including their own."""
    return (
        F.isnotnull("_tie")
        if "_tie" in cell_cols and spec.reach is FrameExtent.THROUGH
        else F.lit(False)
    )
