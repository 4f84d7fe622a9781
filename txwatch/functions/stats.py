"""Column and aggregation helpers for reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the quantile sketch's relative rank error to 1 in 10,000.
QUANTILE_ACCURACY = 10_000


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that selecting it evaluates it once per row.

    Predicate pushdown inlines a projected expression into a downstream filter, once per reference.
    The optimizer cannot push such a filter below a generator.
    """
    return F.explode(F.array(expression))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def compute_summary_rows(
    df: DataFrame, rows: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of aggregates in one pass over ``df``. All rows are returned even for empty input."""
    return df.agg(
        F.array(*(F.struct(*alias_columns(row)) for row in rows)).alias("rows")
    ).select(F.inline("rows"))


def expand_by_case(counts: DataFrame, **cases: Sequence) -> DataFrame:
    """Replicate a small DataFrame of counts for each of a few cases, given as columns of equal length.

    An all-null row is added first so that every case appears even when ``counts`` is empty.
    """
    padded = counts.unionByName(
        counts.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    return padded.select(
        "*",
        F.inline(
            F.arrays_zip(*alias_columns({n: F.lit(list(v)) for n, v in cases.items()}))
        ),
    )


def quantile_estimates(value: Column, unit: str) -> list[Column]:
    """Return ``p50_<unit>``, ``p95_<unit>`` and ``p99_<unit>`` aggregates from a single mergeable sketch."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}_{unit}")
        for index, percentile in enumerate(percentiles)
    ]
