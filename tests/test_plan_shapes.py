"""Tests for the physical plan properties that determine performance at scale."""

import pytest

from tests.records import payment, table
from txwatch.jobs.bronze import overwrite_bronze
from txwatch.plans.catalogue import discover_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name: str) -> str:
        discover_queries()[query_name](spark, str(data_dir / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "suspect_messages",
        "score_transactions",
        "cleanse_transactions",
        "reverse_geocode",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not any(
        node in plan
        for node in ("hashpartitioning", "Python", "NestedLoop", "Cartesian")
    )


def test_filter_on_parsed_fields_does_not_reparse(plan_of):
    assert plan_of("suspect_messages").count("from_json") == 1
    assert plan_of("latency_percentiles_approx").count("try_cast") == 1


def test_plan_partially_deduplicates_before_shuffle_and_prunes_columns(plan_of):
    plan = plan_of("amount_limit_quantiles")
    assert "row_number(), 1, Partial" in plan
    assert "merchant_name" not in plan


def test_features_share_one_shuffle_for_non_skewed_accounts(plan_of):
    assert plan_of("model_predict").count("Exchange hashpartitioning") == 1


def test_date_filter_prunes_bronze_partitions(spark, lake, capsys):
    overwrite_bronze(table(spark, [payment("a")]), lake).read().where(
        "year = 2025"
    ).explain()
    assert "PartitionFilters: [isnotnull(year" in capsys.readouterr().out
