"""Backtesting against investigators' verdicts, to tune the rules and their limits."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.config import RuleLimits
from txwatch.functions.money import is_valid_amount
from txwatch.functions.outcomes import ConfusionMatrix, count_where
from txwatch.functions.stats import alias_columns, expand_by_case, quantile_estimates
from txwatch.operators.history_rules import ALL_RULES
from txwatch.operators.rules import type_limit

SINGLE_PAYMENT_FLAGS = (
    "velocity_flag",
    "high_amount_flag",
    "card_testing_flag",
    "geo_flag",
)

# Maps each rule's reported name to its flag column.
RULE_FLAGS = {
    **{flag: flag for flag in SINGLE_PAYMENT_FLAGS},
    **{rule.name: rule.flag for rule in ALL_RULES},
}


def rule_performance(
    payments: DataFrame, flags: Mapping[str, str] = RULE_FLAGS
) -> DataFrame:
    """Compute each rule's precision and recall on labelled payments, and count the frauds that only it detects."""
    flag_counts = payments.groupBy("label", *flags.values()).count()
    fired = F.array(*flags.values())[F.col("position")]
    single_rule_fired = sum(F.col(flag).cast("int") for flag in flags.values()) == 1
    confusion_matrix = ConfusionMatrix(fired)
    metrics = {
        "fired_count": count_where(fired),
        **confusion_matrix.counts(),
        "sole_catches": count_where(fired & single_rule_fired & (F.col("label") == 1)),
        **confusion_matrix.rates(),
    }
    return (
        expand_by_case(flag_counts, position=range(len(flags)), rule_name=flags)
        .groupBy("rule_name")
        .agg(*alias_columns(metrics))
    )


def sweep_amount_limits(
    payments: DataFrame,
    limit_pcts: Sequence[int] = (50, 75, 100, 150, 200),
    limits: RuleLimits = RuleLimits(),
) -> DataFrame:
    """Backtest each transaction type's amount limit at the given percentages of its current value."""
    exceeded_pcts = (
        F.when(F.col("amount") > F.col("limit") * pct / 100, pct) for pct in limit_pcts
    )
    histogram = (
        payments.withColumn("limit", type_limit(limits))
        .where(F.col("limit").isNotNull())
        .groupBy(
            F.col("transaction_type").alias("kind"),
            "label",
            F.greatest(F.lit(-1), *exceeded_pcts).alias("exceeded"),
        )
        .count()
    )
    case_types, case_pcts = zip(*product(limits.type_limits, limit_pcts))
    fired = F.col("exceeded") >= F.col("limit_pct")
    matches_type = F.col("kind") == F.col("transaction_type")
    metrics = {
        "amount_limit": (type_limit(limits) * F.col("limit_pct") / 100).cast("bigint"),
        "fired_count": count_where(fired & matches_type),
        **ConfusionMatrix(fired, among=matches_type).counts(),
    }
    cases = expand_by_case(histogram, transaction_type=case_types, limit_pct=case_pcts)
    return cases.groupBy("transaction_type", "limit_pct").agg(*alias_columns(metrics))


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate amount quantiles by transaction type and currency, for recalibrating the limits."""
    return (
        payments.where(is_valid_amount(F.col("amount")))
        .groupBy("transaction_type", "currency")
        .agg(
            F.count("*").alias("txn_count"),
            *quantile_estimates(F.col("amount"), "amount")
        )
    )
