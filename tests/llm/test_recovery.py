"""Tests for task retries after a mid-task failure, such as executor loss."""

import random
from itertools import islice

import pytest
from pyspark import TaskContext

from tests.llm.samples import replace_random_words, documents, random_words
from txwatch.llm import batches
from txwatch.llm.decontamination import find_overlaps
from txwatch.llm.token_store import write_tokens


@pytest.fixture
def fail_first_attempts(monkeypatch):
    """Return a function that patches ``map_partitions`` so each task's first attempt fails after one output batch."""
    original_map_partitions = batches.map_partitions

    def flaky_map_partitions(df, func, schema):
        def fail_on_first_attempt(input_batches):
            is_first_attempt = TaskContext.get().attemptNumber() == 0
            yield from islice(func(input_batches), 1 if is_first_attempt else None)
            if is_first_attempt:
                raise ConnectionError("This failure is made up for the test.")

        return original_map_partitions(df, fail_on_first_attempt, schema)

    return lambda: monkeypatch.setattr(batches, "map_partitions", flaky_map_partitions)


def test_token_store_excludes_shards_from_failed_attempts(
    spark, tmp_path, byte_bpe, fail_first_attempts
):
    rng = random.Random(21)
    docs = documents(spark, [" ".join(random_words(rng, 50)) for _ in range(40)])
    baseline_store = write_tokens(
        docs, str(tmp_path / "undisturbed"), byte_bpe, end_id=2
    )
    fail_first_attempts()
    retried_store = write_tokens(docs, str(tmp_path / "retried"), byte_bpe, end_id=2)
    assert (
        len(list((tmp_path / "retried").glob("*.dac")))
        > retried_store.manifest().count()
    )
    assert sorted(retried_store.documents().collect()) == sorted(
        baseline_store.documents().collect()
    )


def test_task_retries_do_not_drop_or_duplicate_overlaps(spark, fail_first_attempts):
    rng = random.Random(22)
    question = random_words(rng, 30)
    docs = documents(
        spark,
        [
            " ".join(
                random_words(rng, 40) + replace_random_words(rng, question, 1) * (n % 2)
            )
            for n in range(10)
        ],
    )
    benchmark = documents(spark, [" ".join(question)]).toDF("item_id", "text")
    fail_first_attempts()
    assert sorted(map(tuple, find_overlaps(docs, benchmark).collect())) == [
        (n, 0, 40, 0, 30) for n in range(1, 10, 2)
    ]
