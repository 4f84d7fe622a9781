"""Helpers for order-insensitive comparison of query results, with floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txwatch.schemas import INPUT_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware UTC timestamps."""
    table = df.toArrow()
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def column(df: DataFrame, name: str, by: str = "transaction_id") -> dict:
    """Collect column ``name`` into a dictionary keyed by column ``by``, asserting that the keys are unique."""
    rows = collect_rows(df.select(by, name))
    assert len({row[by] for row in rows}) == len(rows)
    return {row[by]: row[name] for row in rows}


def collect_transaction_ids(df: DataFrame) -> set[str]:
    """Collect the transaction ids, asserting that there are no duplicates."""
    ids = [row.transaction_id for row in df.select("transaction_id").collect()]
    assert len(set(ids)) == len(ids)
    return set(ids)


def run_sql(statement: str, input_dir: Path | str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys()
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row: Mapping) -> list:
    """Build a sort key with non-float values first, so floating-point error does not determine row pairing."""
    fields = [(name, row[name]) for name in sorted(row)]
    non_float_fields = [
        (name, value is None, value)
        for name, value in fields
        if not isinstance(value, float)
    ]
    return [
        non_float_fields,
        [(name, f"{value:.6e}") for name, value in fields if isinstance(value, float)],
    ]
