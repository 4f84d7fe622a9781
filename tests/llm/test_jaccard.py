import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    documents,
    table,
    random_words,
)
from txwatch.llm.jaccard import drop_near_duplicates, jaccard_join
from txwatch.llm.partenum import compute_signatures
from txwatch.llm.ragged import Ragged


def brute_force_jaccard_join(texts, shingle_words, threshold):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    sets = [
        {
            tuple(w[i : i + shingle_words])
            for i in range(max(len(w) - shingle_words + 1, bool(w)))
        }
        for w in tokenized
    ]
    components, link_counts = list(range(len(sets))), Counter()
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            link_counts.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in range(len(sets))
    ]


def corpus():
    """Generate near duplicates of varied lengths, a long chain, a large cluster, and unrelated texts sharing a passage."""
    rng, texts = random.Random(3), []
    for size in (1, 3, 4, 6, 9, 14, 22, 30, 43, 62, 95, 140, 210):
        original = random_words(rng, size)
        for _ in range(14):
            texts.append(
                replace_random_words(rng, original, rng.randrange(3))
                + random_words(rng, rng.randrange(1 + size // 5))
            )
    chain_words = random_words(rng, 400)
    cluster_words = random_words(rng, 150)
    shared_passage = random_words(rng, 80)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        replace_random_words(rng, cluster_words, rng.randrange(6)) for _ in range(150)
    ]
    texts += [random_words(rng, rng.randrange(60)) + shared_passage for _ in range(60)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B c\n",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b c",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
@pytest.mark.parametrize(
    "spread", [2**63, 2**40], ids=["even", "crowded into one partition"]
)
def test_similar_sets_share_one_of_their_rarest_signatures(threshold, spread):
    rng, sets = np.random.default_rng(4), []
    for size in [*range(1, 60), 90, 135, 300] * 8:
        union = rng.integers(-spread, spread, size)
        distance = int(size * (1 - threshold))
        offset = rng.integers(distance + 1)
        sets += [np.sort(union[offset:]), np.sort(union[: size - distance + offset])]
    signatures = compute_signatures(
        Ragged.from_lengths(np.concatenate(sets), np.array([len(s) for s in sets])),
        threshold,
    )
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    is_needed = signatures.needed(counts[inverse])
    set_ids = signatures.sets
    for i in range(0, len(sets), 2):
        assert set(signatures.values[is_needed & (set_ids == i)]) & set(
            signatures.values[is_needed & (set_ids == i + 1)]
        )
    assert len(set(zip(inverse.tolist(), (set_ids // 2).tolist()))) == len(
        counts
    ), "unrelated sets share a signature"


@pytest.mark.parametrize(
    "shingle_words, threshold, count_links, block_sets",
    [
        (4, Fraction(17, 20), True, 256),
        (2, Fraction(4, 5), True, 10),
        (5, Fraction(4, 5), False, 10),
    ],
)
def test_jaccard_join_matches_brute_force(
    spark, shingle_words, threshold, count_links, block_sets
):
    texts = corpus()
    joined_df = jaccard_join(
        documents(spark, texts),
        shingle_words,
        float(threshold),
        count_links,
        block_sets,
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(texts, shingle_words, threshold)
    ]
    assert sorted(map(tuple, joined_df.collect())) == expected


def test_jaccard_join_matches_brute_force_on_templated_texts_and_exact_duplicates(
    spark,
):
    rng = random.Random(5)
    template, texts = random_words(rng, 70), []
    for doc_id in range(240):
        field_indices = rng.sample([0, 20, 22, 50], rng.randint(1, 3))
        value = rng.choice([f"own{doc_id}", f"own{doc_id}", f"usual{doc_id % 3}"])
        texts.append(
            " ".join(
                value if i in field_indices else word for i, word in enumerate(template)
            )
        )
    texts += texts[:30]
    joined_df = jaccard_join(documents(spark, texts), 4, 0.85, block_sets=6)
    assert sorted(map(tuple, joined_df.collect())) == brute_force_jaccard_join(
        texts, 4, Fraction(17, 20)
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    rows = [
        (9, "a b c d e", "four fifths of it are in 5"),
        (5, "a b c d", "least of its group"),
        (5, "a b c d", "least of its group"),
        (7, "a b c", "three quarters of 5"),
        (7, "a b", "a lesser text under the same id"),
        (1, "", "no words"),
        (2, None, "no text"),
        (None, "z", "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string, component_id string"),
        shingle_words=1,
    )
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        rows[5],
        rows[6],
        rows[1],
        rows[3],
    ]
