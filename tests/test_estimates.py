"""Tests comparing sketch-based estimates with exact results."""

import math

import pytest

from tests.compare import collect_rows, run_sql
from txwatch.plans.detection import amount_limit_quantiles
from txwatch.plans.health import latency_percentiles_approx
from txwatch.plans.reporting import active_accounts_approx
from txwatch.plans.sql import render_specification


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else awkward_dir


def pair_with_exact_rows(
    approx_df, exact_name: str, input_dir: str
) -> list[tuple[dict, dict]]:
    """Pair each approximate row with its exact row, using the first two columns as the join key."""
    approx_rows = collect_rows(approx_df)
    exact_rows = run_sql(render_specification(exact_name), input_dir).to_pylist()
    exact_by_key = {tuple(row.values())[:2]: row for row in exact_rows}
    assert len(approx_rows) == len(exact_by_key) > 0
    return [(row, exact_by_key[tuple(row.values())[:2]]) for row in approx_rows]


def test_active_account_estimates_are_within_five_percent(spark, folder):
    for estimate, exact in pair_with_exact_rows(
        active_accounts_approx(spark, folder), "exact_active_accounts", folder
    ):
        for column_name in ("active_accounts", "suspect_accounts"):
            assert estimate[column_name] == pytest.approx(
                exact[column_name], rel=0.05, abs=2
            )


@pytest.mark.parametrize(
    ("query", "exact_name"),
    [
        (amount_limit_quantiles, "sorted_amounts"),
        (latency_percentiles_approx, "sorted_delays"),
    ],
)
def test_quantile_rank_error_is_within_tolerance(spark, folder, query, exact_name):
    for estimate, exact in pair_with_exact_rows(
        query(spark, folder), exact_name, folder
    ):
        values, (count, *quantiles) = exact["sorted"], list(estimate.values())[2:]
        assert count == len(values)
        for probability, quantile in zip((0.50, 0.95, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= quantile
                <= values[min(max_rank, count) - 1]
            )
