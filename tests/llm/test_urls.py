import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.samples import table
from txwatch.llm import urls
from txwatch.llm.queries import LISTED_RULES

PAGES = "page_id long, url string"
EXAMPLES = "url string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "http://É.com/fr/a://b\nc": ("É.com", "/fr/a://b\nc", "com/fr/", "allow"),
        "://com/de/": ("com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_listed_rules(
        table(spark, list(enumerate(cases)), PAGES), LISTED_RULES
    )
    assert {row.url: tuple(row[2:]) for row in result_df.collect()} == cases


def brute_force_rules(
    baskets: list[tuple[list[str], str]], min_count: int
) -> dict[tuple, float]:
    """Return the confidence of each non-redundant rule, counting every combination of up to three path segments."""
    counts = Counter()
    for segments, verdict in baskets:
        for size in (1, 2, 3):
            for tokens in combinations(
                sorted(f"path:{segment}" for segment in segments), size
            ):
                counts.update([(tokens, verdict), (tokens, None)])
    confidences = {
        key: n / counts[key[0], None]
        for key, n in counts.items()
        if key[1] and n >= min_count
    }
    return {
        (tokens, verdict): confidence
        for (tokens, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and not any(
            set(t) < set(tokens) and v == verdict and c >= confidence
            for (t, v), c in confidences.items()
        )
    }


def collect_mined_rules(
    spark, baskets: list[tuple[list[str], str]], **options
) -> dict[tuple, float]:
    examples = [
        (f"x:///{'/'.join(segments)}#{i}", verdict)
        for i, (segments, verdict) in enumerate(baskets)
    ]
    rules_df = urls.mine_url_rules(
        table(spark, examples * 2 + [(None, "block"), ("x://a", None)], EXAMPLES),
        **options,
    )
    return {
        (tuple(row.tokens), row.verdict): row.confidence for row in rules_df.collect()
    }


def test_mined_rules_match_brute_force(spark):
    rng, baskets = random.Random(8), []
    for _ in range(300):
        segments = rng.sample("abcdefg", 4)
        baskets.append(
            (
                segments,
                (
                    "block"
                    if {"a", "b"} <= set(segments) or rng.random() < 0.1
                    else "allow"
                ),
            )
        )
    expected = brute_force_rules(baskets, 15)
    assert (("path:a", "path:b"), "block") in expected
    assert collect_mined_rules(spark, baskets, min_support=0.05) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("basket_tokens", [0, 7], ids=["all long", "some long"])
def test_mining_finds_all_rules_with_long_urls_and_co_occurring_tokens(
    spark, basket_tokens
):
    rng, baskets = random.Random(9), []
    for _ in range(400):
        segments = rng.sample("abcdefghijklmn", rng.randint(2, 13))
        verdict = (
            "block"
            if {"a", "b", "c"} <= set(segments) or rng.random() < 0.03
            else "allow"
        )
        baskets.append((segments + ["y", "z"] * ("a" in segments), verdict))
    expected = brute_force_rules(baskets, 20)
    assert (("path:b", "path:c", "path:z"), "block") in expected
    assert collect_mined_rules(
        spark, baskets, min_urls=20, basket_tokens=basket_tokens
    ) == pytest.approx(expected)


def test_long_repeated_path_yields_one_rule_per_segment(spark):
    segments = [f"part{i}" for i in range(5_000)]
    rules = collect_mined_rules(
        spark, [(segments, "block")] * 4 + [(["home"], "allow")] * 2
    )
    assert rules == {((f"path:{segment}",), "block"): 1 for segment in segments}


def test_blocks_token_combination_but_allows_individual_tokens(spark):
    shared_path = "/".join(f"part{n}" for n in range(40))
    patterns = [
        ("free", "pills", "block"),
        ("free", "maps", "allow"),
        ("clinic", "pills", "allow"),
    ]
    examples = [
        (f"http://{a}.example.net/{b}/{shared_path}/{n}", verdict)
        for a, b, verdict in patterns
        for n in range(9)
    ]
    rules_df = urls.mine_url_rules(table(spark, examples, EXAMPLES), min_urls=4)
    pages = [
        (1, "https://FREE.example.com/new/pills"),
        (1, "https://FREE.example.com/new/pills"),
        (2, "https://free.example.com/"),
        (3, "https://free.example.org/pills"),
        (4, None),
        (None, "https://free.example.com/" + "x/" * 20_000 + "pills"),
    ]
    classified_df = urls.judge_urls(table(spark, pages, PAGES), rules_df, LISTED_RULES)
    assert Counter(
        (row.page_id, row.rule, row.verdict, row.mined_rule)
        for row in classified_df.collect()
    ) == {
        (1, None, "block", "host:free path:pills"): 2,
        (2, None, "allow", None): 1,
        (3, "org/", "allow", None): 1,
        (4, None, "allow", None): 1,
        (None, None, "block", "host:free path:pills"): 1,
    }
