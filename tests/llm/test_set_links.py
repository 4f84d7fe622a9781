import random
from fractions import Fraction
from itertools import count, islice

import pytest

from tests.llm.samples import table
from txwatch.llm import set_links

THRESHOLD = Fraction(4, 5)
SETS_SCHEMA = "doc_id long, copies long, n_shingles long, shingles array<long>, signatures array<long>"


def make_shifted_set(offset: int) -> set[int]:
    return set(range(offset, offset + 100))


def make_near_duplicate_sets(n_sets: int) -> list[set[int]]:
    """Build a cluster of near-duplicate sets, the last of which becomes the cluster centre."""
    return [make_shifted_set(0) | {-1_000 - i} for i in range(n_sets - 1)] + [
        make_shifted_set(0)
    ]


def link_sets_in_one_cell(
    spark, sets: list[set[int]], count_links: bool
) -> dict[int, tuple[int, int]]:
    rows = [
        (doc_id, 1, len(shingles), sorted(shingles), [7])
        for doc_id, shingles in enumerate(sets)
    ]
    linked_df = set_links.link_sets(
        table(spark, rows, SETS_SCHEMA), THRESHOLD, count_links, block_sets=8
    )
    return {row.doc_id: (row.component_id, row.n_links) for row in linked_df.collect()}


def assert_all_links_found(spark, sets: list[set[int]], count_links: bool) -> None:
    adjacency = [
        {
            i
            for i, right in enumerate(sets)
            if len(left & right) >= THRESHOLD * len(left | right)
        }
        for left in sets
    ]
    components = list(range(len(sets)))
    for _ in sets:
        components = [
            min(components[i] for i in neighbours) for neighbours in adjacency
        ]
    expected = {
        doc_id: (components[doc_id], len(neighbours) - 1)
        for doc_id, neighbours in enumerate(adjacency)
        if len(neighbours) > 1
    }

    actual = link_sets_in_one_cell(spark, sets, count_links)
    checked_fields = slice(1 + count_links)
    assert {key: actual[key][checked_fields] for key in actual} == {
        key: expected[key][checked_fields] for key in expected
    }


@pytest.fixture
def compared(monkeypatch) -> set[int]:
    """Record the ids of the sets passed to ``map_tiles`` for comparison."""
    ids = set()
    original_map_tiles = set_links.map_tiles

    def spy_map_tiles(df, *args):
        ids.update(row.doc_id for row in df.select("doc_id").collect())
        return original_map_tiles(df, *args)

    monkeypatch.setattr(set_links, "map_tiles", spy_map_tiles)
    return ids


@pytest.mark.parametrize("count_links", [True, False])
def test_finds_all_links_at_any_distance_from_cluster_centre(spark, count_links):
    sets = [
        make_shifted_set(offset)
        for offset in [*range(1, 41), -11, -22, -33, -70, -75, 500]
    ]
    random.Random(3).shuffle(sets)
    assert_all_links_found(spark, sets + make_near_duplicate_sets(20), count_links)


def test_large_cluster_is_not_compared_with_low_overlap_sets(spark, compared):
    actual = link_sets_in_one_cell(
        spark,
        [
            make_shifted_set(40),
            make_shifted_set(45),
            make_shifted_set(-40),
            *make_near_duplicate_sets(50),
        ],
        count_links=True,
    )
    assert actual == {0: (0, 1), 1: (0, 1)} | dict.fromkeys(range(3, 53), (3, 49))
    assert compared == {0, 1, 2}


@pytest.mark.parametrize("count_links", [True, False])
def test_sets_sharing_a_template_are_compared_once_whether_or_not_linked(
    spark, compared, count_links
):
    unique_elements = count(10_000)
    # Sets with 8 unique elements link directly, with 20 only via the base template, and with 30 not at all.
    templates = [(0, 2), (0, 8), (0, 20), (0, 30), (3, 8), (60, 8), (60, 20), (-60, 20)]
    sets = [
        make_shifted_set(offset) | set(islice(unique_elements, n_unique))
        for offset, n_unique in templates
        for _ in range(25)
    ]
    random.Random(4).shuffle(sets)
    assert_all_links_found(spark, [make_shifted_set(0), *sets], count_links)
    assert len(compared) <= len(templates) + 2
