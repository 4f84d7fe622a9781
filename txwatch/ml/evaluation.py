"""Model evaluation against investigators' verdicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import DecisionBands
from txwatch.functions.aggregates import SUM
from txwatch.functions.outcomes import ConfusionMatrix, count_where
from txwatch.functions.stats import null_as_false, alias_columns, expand_by_case
from txwatch.ml.models import Model
from txwatch.ml.registry import CHALLENGER, CHAMPION
from txwatch.operators.running import RunningAggregate, with_running_aggregates
from txwatch.workspace import materialize


def area_under_curve(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    positives = F.col("frauds")
    negatives = F.col("honest")
    counts_by_score = scored.groupBy("fraud_score").agg(
        F.count_if(F.col("label") == 1).cast("double").alias("frauds"),
        F.count_if(F.col("label") == 0).alias("honest"),
    )
    ranked = with_running_aggregates(
        materialize(counts_by_score),
        [],
        ["fraud_score"],
        {"honest_so_far": RunningAggregate(SUM, negatives)},
    )
    u_statistic = F.sum(positives * (F.col("honest_so_far") - negatives / 2))
    return ranked.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]


def in_challenger_arm(fraction: float) -> Column:
    """Check if the account is in the challenger arm, bucketing by its SHA-256's first byte for stable assignment."""
    first_byte = F.conv(F.substring(F.sha2("account_id", 256), 1, 2), 16, 10).cast(
        "int"
    )
    return null_as_false(first_byte < int(fraction * 256))


def compare_arms(
    features: DataFrame,
    champion: Model,
    challenger: Model,
    fraction: float = 0.2,
    bands: DecisionBands = DecisionBands(),
) -> DataFrame:
    """Assign about ``fraction`` of the accounts to the challenger, and report each arm's precision and recall."""
    scored = challenger.score(
        champion.score(features).withColumnRenamed("fraud_score", "champion_score")
    )
    arm_score = F.when(F.col("arm") == CHALLENGER, F.col("fraud_score")).otherwise(
        F.col("champion_score")
    )
    confusion_matrix = ConfusionMatrix(F.col("flagged"))
    metrics = {
        "txn_count": F.sum("count"),
        "flagged_count": count_where(F.col("flagged")),
        "labelled_count": count_where(F.col("label").isNotNull()),
        **confusion_matrix.counts(),
        **confusion_matrix.rates(),
    }
    return (
        scored.withColumn(
            "arm", F.when(in_challenger_arm(fraction), CHALLENGER).otherwise(CHAMPION)
        )
        .groupBy("arm", "label", (arm_score > bands.fraud_above).alias("flagged"))
        .count()
        .groupBy("arm")
        .agg(*alias_columns(metrics))
    )


def threshold_curve(
    scored: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute alert volume, precision and recall at each threshold, for tuning the decision bands."""
    # Round to nine decimals first, so that floating-point noise cannot push a score at a threshold above it.
    score_bucket = F.ceil(F.floor(F.col("fraud_score") * 1e9 + 0.5) / 1e7).alias(
        "reached_pct"
    )
    flagged = F.col("reached_pct") > F.col("threshold_pct")
    confusion_matrix = ConfusionMatrix(flagged)
    metrics = {
        "flagged_count": count_where(flagged),
        **confusion_matrix.counts(),
        "true_negatives": confusion_matrix.true_negatives,
        **confusion_matrix.rates(),
    }
    histogram = scored.groupBy(score_bucket, "label").count()
    return (
        expand_by_case(histogram, threshold_pct=threshold_pcts)
        .groupBy("threshold_pct")
        .agg(*alias_columns(metrics))
    )
