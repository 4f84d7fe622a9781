"""URL classification by a short list of host and path rules, falling back to association rules mined from labelled URLs.

Uses only built-in expressions, joins and Spark's FP-growth. No Python runs on the executors.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm.association import match_rules, mine_rules
from txwatch.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, and longest matching ``rule`` with its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. If no rule matches, rule and
    verdict are null. Ties between rules of equal length go to the first one listed.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    lower_host = F.translate(
        _url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed = pages.select(
        "page_id", "url", lower_host.alias("host"), _url_part(2).alias("path")
    )
    return parsed.withColumn("winner", longest_match).select(
        *parsed.columns, "winner.*"
    )


def mine_url_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 3,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine association rules from labelled ``examples`` (``url``, ``verdict``), ignoring rows with a null.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and ``key``, the rule's least frequent token.

    A rule has up to ``max_tokens`` tokens and must hold for at least a ``min_support`` fraction of the distinct
    examples, and for at least ``min_urls`` of them. It is pruned if its confidence is below ``min_confidence``,
    or if a rule with a proper subset of its tokens is at least as confident.

    No example is truncated. URLs with more than ``basket_tokens`` frequent tokens are mined without FP-growth,
    with the same result (see ``association``).
    """
    examples = materialize(examples.select("url", "verdict").dropna().distinct())
    total = examples.count()
    example_tokens = examples.select(
        F.col("url").alias("example"),
        "verdict",
        F.explode(_url_tokens()).alias("token"),
    )
    min_count = max(math.ceil(min_support * total), min_urls, 1)
    rules = mine_rules(
        example_tokens, min_count, min_confidence, max_tokens, basket_tokens
    )
    return rules.select(
        "tokens",
        "verdict",
        "confidence",
        (F.col("right") / total).alias("support"),
        "key",
    )


def judge_urls(
    pages: DataFrame, mined_rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify each row's URL as allowed or blocked, preserving duplicate rows.

    Listed rules take precedence. Otherwise the highest-confidence mined rule whose tokens are all in the URL
    applies; ties go to higher support and then to blocking. Unmatched URLs, including nulls, are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``. The last
    two are null unless a mined rule determined the verdict.
    """
    parsed = apply_listed_rules(pages, listed_rules)
    unmatched = parsed.where(F.col("rule").isNull()).select("url").distinct()
    best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
        "mined"
    )
    matches = (
        match_rules(unmatched.select("url", _url_tokens().alias("held")), mined_rules)
        .groupBy("url")
        .agg(best_rule)
    )
    return parsed.join(materialize(matches), "url", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_QUERY, group)


def _url_tokens() -> Column:
    """Return the distinct alphanumeric tokens in ``url``, each prefixed with its URL component, e.g. ``host:shop``."""

    def tokenize_component(group: int, prefix: str) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_url_part(group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )
