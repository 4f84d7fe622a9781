"""Z-order sort keys, which enable file skipping for filters on any of several columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.aggregates import SUM
from txwatch.operators.running import RunningAggregate, with_running_aggregates
from txwatch.workspace import broadcast_if_small, materialize

CODE_BITS = 16


def with_z_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``z_value`` to a materialized table by interleaving up to three columns' codes, most significant first."""
    encoded = df
    for name in columns:
        encoded = encoded.join(broadcast_if_small(_rank_codes(df, name)), name, "left")
    codes = [F.coalesce(f"_code_{name}", F.lit(0)) for name in columns]
    return encoded.select(*df.columns, interleave_bits(codes).alias("z_value"))


def _rank_codes(df: DataFrame, column: str) -> DataFrame:
    """Map distinct values to evenly spaced codes by rank, so skew wastes no code space. Null ranks first, at 0."""
    distinct_values = materialize(df.select(column).distinct())
    total_count, non_null_count = distinct_values.agg(
        F.count("*"), F.count(column)
    ).first()
    ranked = with_running_aggregates(
        distinct_values.dropna(),
        [],
        [column],
        {"position": RunningAggregate(SUM, F.lit(1))},
    )
    rank = F.col("position") - 1 + (total_count - non_null_count)
    return ranked.select(
        column,
        F.call_function("div", rank * 2**CODE_BITS, F.lit(total_count)).alias(
            f"_code_{column}"
        ),
    )


def interleave_bits(codes: Sequence[Column]) -> Column:
    return sum(
        F.shiftleft(
            F.bit_get(code, F.lit(bit)).cast("bigint"), bit * len(codes) + offset
        )
        for offset, code in enumerate(reversed(codes))
        for bit in range(CODE_BITS)
    )
