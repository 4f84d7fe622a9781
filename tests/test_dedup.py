"""Tests for deduplicating payments without shuffling rows whose key is unique."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.records import payment, table
from txwatch.operators.dedup import deduplicate_repeated_keys, first_copies


@pytest.fixture
def rows_offered(spark):
    """Return a callable that checks against a full dedup and counts how many of the 26 rows were compared."""
    duplicates = [
        payment("a", delay=2),
        payment("a", amount=1.0),
        payment("b"),
        payment("b"),
        payment(""),
        payment(""),
    ]
    df = table(spark, [*duplicates, *(payment(f"t{n}") for n in range(20))]).replace(
        "", None, "transaction_id"
    )

    def count_candidates() -> int:
        candidate_counts = []

        def deduplicate(candidates_df):
            candidate_counts.append(candidates_df.count())
            return first_copies(candidates_df, "amount")

        deduplicated_df = deduplicate_repeated_keys(df, ["transaction_id"], deduplicate)
        assert_same_rows(
            collect_rows(deduplicated_df), collect_rows(first_copies(df, "amount"))
        )
        return sum(candidate_counts)

    return count_candidates


def test_compares_only_rows_with_duplicate_keys(rows_offered):
    assert rows_offered() == 6


def test_hash_collisions_do_not_merge_distinct_keys(rows_offered, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda key: F.isnull(key).cast("long"))
    assert rows_offered() == 26


def test_compares_all_rows_when_duplicate_keys_exceed_broadcast_limit(
    rows_offered, monkeypatch
):
    monkeypatch.setattr("txwatch.workspace.SURELY_SMALL_BYTES", 0)
    monkeypatch.setattr("txwatch.workspace.BROADCAST_MAX_ROWS", 2)
    assert rows_offered() == 26
