import random
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    table,
    random_words,
)
from txwatch.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    report_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM_WORDS = [f"w{number}" for number in range(13)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in indices else word for i, word in enumerate(ITEM_WORDS))
        for indices in substitutions
    ]
    clean_df = drop_contaminated(
        documents(spark, texts),
        table(spark, [(1, " ".join(ITEM_WORDS))], BENCHMARK_SCHEMA),
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        i for i, indices in enumerate(substitutions) if len(indices) == 3
    ]


def test_overlaps_match_brute_force(spark):
    rng = random.Random(14)
    items = [random_words(rng, rng.randint(13, 50)) for _ in range(5)]
    texts = []
    for _ in range(60):
        passage = replace_random_words(
            rng, rng.choice(items)[rng.randrange(8) :], rng.randrange(8)
        )
        texts.append(
            random_words(rng, rng.randrange(9))
            + passage
            + random_words(rng, rng.randrange(9))
        )
    expected = {
        (doc_id, item_id, doc_start + offset, item_start + offset)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for doc_start in range(len(text) - 12)
        for item_start in range(len(item) - 12)
        if sum(
            a != b for a, b in zip(text[doc_start : doc_start + 13], item[item_start:])
        )
        <= 2
        for offset in range(13)
    }
    benchmark = table(
        spark, list(enumerate(map(" ".join, items))) * 2, BENCHMARK_SCHEMA
    )
    overlaps = find_overlaps(
        documents(spark, list(map(" ".join, texts))), benchmark
    ).collect()
    actual = [
        (*row[:2], row.doc_start + offset, row.item_start + offset)
        for row in overlaps
        for offset in range(row.n_words)
    ]
    assert expected and sorted(actual) == sorted(expected)


def test_report_handles_normalization_short_items_and_edge_cases(spark):
    short_item = "one two three four five six seven eight"
    benchmark = table(
        spark,
        [
            (1, " ".join(ITEM_WORDS)),
            (2, short_item),
            (3, "of words"),
            (4, None),
            (None, "x"),
        ],
        BENCHMARK_SCHEMA,
    )
    texts = [
        "filler " * 50_000 + ",\n ".join(ITEM_WORDS).upper() + " - " + short_item,
        f"Count: {short_item}!",
        short_item.replace("eight", "nine"),
        " ".join(ITEM_WORDS[:7]),
        " ".join(ITEM_WORDS[7:]),
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    report = (
        report_contamination(docs, find_overlaps(docs, benchmark))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row) for row in report[:2]] == [
        (0, True, 2, 13, 1),
        (1, True, 1, 8, 2),
    ]
    assert [tuple(row[1:]) for row in report[2:]] == [(False, 0, 0, None)] * (
        3 + len(EDGE_CASE_TEXTS)
    )


def test_dropped_documents_match_reported_overlaps_when_items_share_a_prefix(spark):
    short_item = "one two three four five six seven eight"
    items = [" ".join([*ITEM_WORDS, f"question{i}"]) for i in range(300)] + [short_item]
    texts = [
        " ".join(["see", *ITEM_WORDS]),
        " ".join(ITEM_WORDS[:9]),
        f"Count: {short_item}!",
        short_item.replace("eight", "nine"),
        None,
    ]
    docs = documents(spark, texts)
    benchmark = table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    assert {row.doc_id for row in find_overlaps(docs, benchmark).collect()} == {0, 2}
    assert sorted(
        row.doc_id for row in drop_contaminated(docs, benchmark).collect()
    ) == [1, 3, 4]
