"""Class association rule mining (Liu, Hsu and Ma, 1998): find token itemsets that predict a class label.

Frequent itemsets are mined with Spark's FP-growth. It has no maximum itemset size, and a repeated long basket
produces exponentially many itemsets, so long baskets are mined with Apriori instead. A globally frequent itemset
must be locally frequent in at least one of the two groups (Savasere, Omiecinski and Navathe, 1995), so candidates
from both are recounted over all baskets. No rules are missed, and no Python runs on the executors.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.workspace import materialize


def mine_rules(
    df: DataFrame,
    min_count: int,
    min_confidence: float,
    max_tokens: int,
    max_short_size: int,
) -> DataFrame:
    """Mine rules of up to ``max_tokens`` ``tokens`` whose ``verdict`` is correct for at least ``min_count`` examples.

    ``df`` has one (``example``, ``verdict``, ``token``) row per distinct token in an example. Each rule includes
    its ``confidence``, its support count (``right``) and its rarest token (``key``). A rule is pruned if it is
    below ``min_confidence``, or if a rule with a proper subset of its tokens has at least the same confidence.
    Baskets with more than ``max_short_size`` tokens are mined with Apriori, which does not affect the result.
    """
    frequent_tokens = _find_frequent_tokens(df, min_count)
    baskets = df.join(frequent_tokens.where("token = item"), "token").groupBy(
        "example", "verdict"
    )
    baskets = materialize(
        baskets.agg(F.sort_array(F.collect_list("token")).alias("held")).drop("example")
    )
    candidates = _key_by_rarest_token(
        _find_candidate_itemsets(baskets, min_count, max_tokens, max_short_size),
        frequent_tokens,
    )
    confident_rules = (
        match_rules(baskets.groupBy("held", "verdict").count(), candidates)
        .groupBy("tokens", "key", "verdict")
        .agg(F.sum("count").alias("right"))
        .withColumn(
            "confidence",
            F.col("right") / F.sum("right").over(Window.partitionBy("tokens")),
        )
        .where((F.col("right") >= min_count) & (F.col("confidence") >= min_confidence))
    )
    rules = _drop_redundant_rules(materialize(confident_rules)).drop("key")
    return _key_by_rarest_token(
        _expand_equivalent_tokens(rules, frequent_tokens, max_tokens), frequent_tokens
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``held`` array, using ``key`` as the join key."""
    exploded_df = df.withColumn("key", F.explode("held"))
    return exploded_df.join(rules, "key").where(
        F.size(F.array_except("tokens", "held")) == 0
    )


def _find_frequent_tokens(df: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent ``token`` and its count (``uses``). Tokens with the same example set share an ``item``."""
    fingerprint = F.bit_xor(F.xxhash64("example", "verdict"))
    token_counts = df.groupBy("token").agg(
        F.count("*").alias("uses"), fingerprint.alias("holders")
    )
    item = F.min("token").over(Window.partitionBy("uses", "holders"))
    return materialize(
        token_counts.where(F.col("uses") >= min_count).select(
            "token", "uses", item.alias("item")
        )
    )


def _find_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int, max_short_size: int
) -> DataFrame:
    """Return a superset of the itemsets (``tokens``) found in at least ``min_count`` baskets of one class."""
    is_short = F.size("held") <= max_short_size
    n_short, n_long = baskets.agg(F.count_if(is_short), F.count_if(~is_short)).first()
    # An itemset below both thresholds occurs in fewer than ``min_count`` baskets overall.
    min_count_long = min(n_long, min_count // 2) + 1
    min_count_short = min_count - min_count_long + 1
    candidate_dfs = [baskets.limit(0).selectExpr("held AS tokens")]
    if n_short >= min_count_short:
        candidate_dfs.append(
            _mine_with_fp_growth(
                baskets.where(is_short), (min_count_short - 0.5) / n_short, max_tokens
            )
        )
    if n_long >= min_count_long:
        candidate_dfs.extend(
            _mine_with_apriori(baskets.where(~is_short), min_count_long, max_tokens)
        )
    return reduce(lambda acc, df: acc.union(df), candidate_dfs).distinct()


def _mine_with_fp_growth(
    baskets: DataFrame, min_support: float, max_tokens: int
) -> DataFrame:
    """Mine rule antecedents with the class label as an extra item. Prefixes keep tokens and labels from colliding."""
    tokens = F.transform("held", lambda token: F.concat(F.lit("t"), token))
    items = baskets.select(
        F.array_append(tokens, F.concat(F.lit("v"), "verdict")).alias("items")
    )
    itemsets = FPGrowth(minSupport=min_support).fit(items).freqItemsets
    antecedent = F.transform(
        F.filter("items", lambda x: x.startswith("t")), lambda x: F.substr(x, F.lit(2))
    )
    is_rule = (F.size(antecedent) < F.size("items")) & F.size(antecedent).between(
        1, max_tokens
    )
    return itemsets.where(is_rule).select(F.sort_array(antecedent).alias("tokens"))


def _mine_with_apriori(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, extending only frequent itemsets to the next size."""
    candidates = (
        baskets.groupBy("held", "verdict")
        .count()
        .withColumn("tokens", F.slice("held", 1, 0))
    )
    for _ in range(max_tokens):
        candidates = candidates.select(
            "*", F.posexplode("held").alias("place", "token")
        ).selectExpr(
            "slice(held, place + 2, size(held)) AS held",
            "verdict",
            "count",
            "array_append(tokens, token) AS tokens",
        )
        support_counts = candidates.groupBy("tokens", "verdict").agg(
            F.sum("count").alias("total")
        )
        frequent_itemsets = materialize(
            support_counts.where(F.col("total") >= min_count)
        )
        candidates = candidates.join(
            frequent_itemsets, ["tokens", "verdict"], "left_semi"
        )
        yield frequent_itemsets.select("tokens")


def _key_by_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    by_rule = (
        rules.withColumn("token", F.explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy(*rules.columns)
    )
    return materialize(
        by_rule.agg(F.min(F.struct("uses", "token"))["token"].alias("key"))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = rules.selectExpr(
        "tokens AS held", "verdict AS own_verdict", "confidence AS own_confidence"
    )
    redundant_rules = match_rules(supersets, rules).where(
        "size(tokens) < size(held) AND verdict = own_verdict AND confidence >= own_confidence"
    )
    redundant_rules = redundant_rules.selectExpr(
        "held AS tokens", "own_verdict AS verdict"
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand each rule into one row per combination of the equivalent tokens that its items represent."""
    expanded_df = rules.withColumn("chosen", F.slice("tokens", 1, 0))
    for position in range(max_tokens):
        expanded_df = expanded_df.withColumn("item", F.get("tokens", position)).join(
            frequent_tokens, "item", "left"
        )
        expanded_df = expanded_df.select(
            *rules.columns, F.array_append("chosen", F.col("token")).alias("chosen")
        )
    return expanded_df.withColumn(
        "tokens", F.sort_array(F.array_compact("chosen"))
    ).drop("chosen")
