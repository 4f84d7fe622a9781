"""Aggregates that support partial aggregation and merging, so one task need not process all rows for a key.

All aggregates ignore nulls and return null for empty input unless noted otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

Scope = Callable[[Column], Column]


def in_group(function: Column) -> Column:
    """Identity scope for ``groupBy`` aggregation. For a window, use ``lambda function: function.over(window)``."""
    return function


@dataclass(frozen=True)
class MergeableAggregate:
    """Functions to aggregate raw values, aggregate partial results, and merge two partial results.

    When ``of_parts`` would be recomputed for every row of an expanding window frame, applying ``anchor`` and then
    ``of_anchored`` in separate windows gives the same result in a single pass.
    """

    of_values: Callable[[Column, Scope], Column]
    of_parts: Callable[[Column, Scope], Column]
    merge: Callable[[Column, Column], Column]
    anchor: Callable[[Column, Scope], Column] = lambda part, scope: part
    of_anchored: Callable[[Column, Scope], Column] | None = None


def _make_simple_aggregate(
    function: Callable[[Column], Column], merge: Callable[[Column, Column], Column]
) -> MergeableAggregate:
    def aggregate(value: Column, scope: Scope) -> Column:
        return scope(function(value))

    return MergeableAggregate(aggregate, aggregate, merge)


def _null_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def _make_moments_struct(count: Column, mean: Column, sum_squares: Column) -> Column:
    return F.struct(
        count.alias("count"), mean.alias("mean"), sum_squares.alias("squares")
    )


def _compute_moments(value: Column, scope: Scope) -> Column:
    """Compute moments, clamping the mean to [min, max] so that identical values merge to exactly zero variance."""
    mean = F.greatest(
        F.least(scope(F.avg(value)), scope(F.max(value))), scope(F.min(value))
    )
    return _make_moments_struct(
        scope(F.count(value)), mean, scope(F.regr_sxx(value, value))
    )


def _merge_moment_pair(a: Column, b: Column) -> Column:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which avoids subtracting large sums."""
    count = a["count"] + b["count"]
    delta = b["mean"] - a["mean"]
    sum_squares = (
        a["squares"] + b["squares"] + delta**2 / (1 / a["count"] + 1 / b["count"])
    )
    merged = _make_moments_struct(
        count, a["mean"] + delta * b["count"] / count, sum_squares
    )
    return F.when(a["mean"].isNull(), b).when(b["mean"].isNull(), a).otherwise(merged)


def _merge_moments(partials: Column) -> Column:
    """Merge partial moments with a fold, even for two: a few inlined updates exceed the JVM's method size limit."""
    return F.aggregate(
        partials,
        F.lit(None).cast("struct<count: bigint, mean: double, squares: double>"),
        _merge_moment_pair,
    )


def _add_moments_origin(part: Column, scope: Scope) -> Column:
    return part.withField("origin", scope(F.first(part["mean"], ignorenulls=True)))


def _merge_shifted_moments(part: Column, scope: Scope) -> Column:
    """Merge moments shifted by the first partial's mean. That partial is always included, limiting cancellation error."""
    count = scope(F.sum(part["count"]))
    delta = part["mean"] - part["origin"]
    mean_delta = F.try_divide(scope(F.sum(part["count"] * delta)), count)
    min_mean = scope(F.min(part["mean"]))
    max_mean = scope(F.max(part["mean"]))
    between_sum_squares = F.greatest(
        scope(F.sum(part["count"] * delta**2)) - count * mean_delta**2, F.lit(0.0)
    )
    mean = F.greatest(
        F.least(scope(F.max(part["origin"])) + mean_delta, max_mean), min_mean
    )
    return _make_moments_struct(
        count,
        mean,
        scope(F.sum(part["squares"]))
        + F.when(min_mean < max_mean, between_sum_squares).otherwise(0.0),
    )


# Sum of integer values.
SUM = _make_simple_aggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = _make_simple_aggregate(F.min, F.least)
MAX = _make_simple_aggregate(F.max, F.greatest)

# Unordered distinct values. Intended for low-cardinality columns.
DISTINCT = MergeableAggregate(
    lambda value, scope: _null_if_empty(scope(F.collect_set(value))),
    lambda part, scope: _null_if_empty(
        F.array_distinct(F.flatten(scope(F.collect_set(F.sort_array(part)))))
    ),
    lambda a, b: F.coalesce(F.array_union(a, b), a, b),
)

# Count, mean and sum of squared deviations from the mean. For empty input, only the last two are null.
MOMENTS = MergeableAggregate(
    _compute_moments,
    lambda part, scope: _merge_moments(scope(F.collect_list(part))),
    lambda a, b: _merge_moments(F.array(a, b)),
    _add_moments_origin,
    _merge_shifted_moments,
)
