import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import table
from txwatch.llm import mixing

DOCS_SCHEMA = "doc_id long, source string, text string"


def test_pfair_slots_match_known_schedule():
    # Deadlines alone would give the first source two consecutive slots, but its second block is released at slot 2.
    assert mixing.pfair_slots([3, 1, 1, 1]) == [[0, 2, 4], [1], [3], [5]]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_pfair_lag_stays_below_one_block(shares):
    slots = mixing.pfair_slots(shares)
    period = sum(shares)
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, slots):
        for time in range(period + 1):
            assert (
                abs(
                    sum(slot < time for slot in source_slots)
                    - Fraction(share * time, period)
                )
                < 1
            )


def test_blocks_are_full_and_follow_weights_regardless_of_partitioning(spark, setting):
    rng = random.Random(5)
    weights = {"web": 0.5, "books": 0.3, None: 0.2}
    rows = [
        (
            n,
            rng.choice(["web"] * 6 + ["books", None]),
            "x" * rng.choice([0, 9, 80, 700]),
        )
        for n in range(400)
    ]
    sizes = mixing.document_sizes(table(spark, rows, DOCS_SCHEMA))
    segments = (
        mixing.schedule_blocks(sizes, weights, block_size=256)
        .orderBy("slot", "block_offset")
        .collect()
    )

    doc_lengths, block_lengths = Counter(), Counter()
    for segment in segments:
        assert segment.release <= segment.slot < segment.deadline
        assert (segment.doc_offset, segment.block_offset) == (
            doc_lengths[segment.doc_id],
            block_lengths[segment.slot],
        )
        doc_lengths[segment.doc_id] += segment.length
        block_lengths[segment.slot] += segment.length
    assert doc_lengths == {doc_id: len(text) + 1 for doc_id, _, text in rows}
    assert sum(size != 256 for size in block_lengths.values()) <= len(weights)

    source_by_slot = {
        segment.slot: segment.source for segment in segments if segment.in_mix
    }
    block_counts = Counter()
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    for slot, source in source_by_slot.items():
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    assert {segment.source for segment in segments if not segment.in_mix} == {
        "web",
        None,
    }

    setting("spark.sql.shuffle.partitions", 37)
    assert (
        mixing.schedule_blocks(sizes, weights, block_size=256)
        .orderBy("slot", "block_offset")
        .collect()
        == segments
    )


def test_mix_interleaves_whole_documents_and_drops_surplus(spark):
    rows = [(n, source, "abc") for n, source in enumerate("aaaaaabbz")] + [
        (6, "b", "abc"),
        (None, "b", "abc"),
    ]
    docs = table(spark, rows, DOCS_SCHEMA)
    schedule_df = mixing.schedule_blocks(
        mixing.document_sizes(docs), {"a": 1, "b": 1, "z": 0}, block_size=4
    )
    assert [
        row.source for row in mixing.mix_documents(docs, schedule_df).collect()
    ] == list("ababa")
    zero_weight_rows = schedule_df.where("source = 'z'").collect()
    assert [(row.slot, row.length, row.in_mix) for row in zero_weight_rows] == [
        (None, 4, False)
    ]


def test_exhausted_low_weight_source_does_not_end_mix(spark):
    sizes = mixing.document_sizes(
        table(
            spark,
            [(n, "large" if n else "slight", None) for n in range(1001)],
            DOCS_SCHEMA,
        )
    )
    assert mixing.temperature_weights(sizes, 1 / 3) == pytest.approx(
        {"large": 10, "slight": 1}
    )
    assert (
        mixing.schedule_blocks(sizes, {"large": 199, "slight": 1}, block_size=1)
        .where("in_mix")
        .count()
        == 1001
    )
    with pytest.raises(ValueError):
        mixing.schedule_blocks(sizes, {"large": -1})
