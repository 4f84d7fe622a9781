"""Fraud model training on labelled historical payments."""

import calendar
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.ml.features import FEATURES
from txwatch.ml.labels import latest_labels
from txwatch.ml.models import (
    BoostedTrees,
    LogisticModel,
    Model,
    scaled_terms,
    tree_feature_vector,
)
from txwatch.workspace import materialize


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. Each tree level costs a pass over the data, so defaults use few trees and a large step."""

    trees: int = 10
    depth: int = 4
    step_size: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class TrainingSet:
    """Materialized features and labels, with the total row count and the fraud count."""

    rows: DataFrame
    size: int
    frauds: int

    @classmethod
    def as_of(
        cls, features: DataFrame, verdicts: DataFrame, cutoff: date, months: int = 12
    ) -> "TrainingSet":
        """Build a training set from payments in the ``months`` before ``cutoff``, using only verdicts known by then."""
        rows = materialize(
            features.where(event_time_between(months_before(cutoff, months), cutoff))
            .select("transaction_id", *FEATURES)
            .join(latest_labels(verdicts, known_before=cutoff), "transaction_id")
            .select(*FEATURES, "label")
        )
        return cls(
            rows, *rows.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.frauds < self.size


def months_before(day: date, months: int) -> date:
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def event_time_between(start: date, end: date) -> Column:
    """Check whether a payment's event time is on or after ``start`` and before ``end``."""
    return (F.col("event_time") >= timestamp_literal(start)) & (
        F.col("event_time") < timestamp_literal(end)
    )


def fit_trees(
    training_set: TrainingSet, settings: TreeSettings = TreeSettings()
) -> Model:
    """Fit gradient-boosted trees, falling back to a constant smoothed base rate if either class is missing."""
    if not training_set.has_both_labels:
        return LogisticModel(
            math.log(
                (training_set.frauds + 1)
                / (training_set.size - training_set.frauds + 1)
            ),
            {},
        )
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    return BoostedTrees(
        estimator.fit(
            training_set.rows.select(tree_feature_vector().alias("features"), "label")
        )
    )


def fit_logistic(
    training_set: TrainingSet, l2_penalty: float = 0.0005
) -> LogisticModel | None:
    """Fit an L2-regularized logistic regression, or return None if either class is missing.

    Minimizes mean log loss plus ``l2_penalty`` times the sum of squared weights.
    """
    if not training_set.has_both_labels:
        return None
    terms = scaled_terms()
    vectors = training_set.rows.select(
        array_to_vector(F.array(*terms.values())).alias("features"), "label"
    )
    # Double the penalty because Spark halves its L2 term.
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12, maxIter=1000
    )
    model = estimator.fit(vectors)
    return LogisticModel(
        model.intercept, dict(zip(terms, map(float, model.coefficients)))
    )
