"""The fraud model's features, scores, decisions, training and evaluation."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.time import timestamp_literal
from txwatch.jobs import models
from txwatch.ml import evaluation
from txwatch.ml.decisions import daily_review_queue, with_decisions
from txwatch.ml.features import build_payment_features
from txwatch.ml.labels import category_risks
from txwatch.ml.models import load_starter_model
from txwatch.ml.registry import CHAMPION, load_registered_model
from txwatch.plans.detection import materialize_payments
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake

TRAINING_CUTOFF = date(2025, 2, 1)


def category_risk_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each merchant category's point-in-time fraud rate from the labels known before each day."""
    inputs = Inputs(spark, sf_dir)
    payments = materialize_payments(
        inputs, ["transaction_id", "merchant_category", "transaction_date"]
    )
    return category_risks(payments, inputs.read("fraud_labels"))


def model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the feature table, with six features and a label for each payment."""
    return models.build_features(
        *_read_transactions_and_labels(spark, sf_dir), Lake.fresh(spark)
    )


def model_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every payment with the starter model."""
    return (
        load_starter_model()
        .score(_build_features(spark, sf_dir))
        .select("transaction_id", "fraud_score")
    )


def registered_model_scoring(
    spark: SparkSession,
    sf_dir: str,
    model_name: str = "fraud_classifier",
    alias: str = CHAMPION,
) -> DataFrame:
    """Score every payment with the external model registered under ``alias`` in the ``model_registry`` table."""
    model = load_registered_model(
        Inputs(spark, sf_dir).read("model_registry"), model_name, alias
    )
    return models.write_scores(_build_features(spark, sf_dir), model, Lake.fresh(spark))


def fraud_decision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the decision, score, fired rules and review flag for each payment."""
    return models.write_decisions(
        _build_features(spark, sf_dir), load_starter_model(), Lake.fresh(spark)
    )


def review_queue(spark: SparkSession, sf_dir: str, capacity: int = 5) -> DataFrame:
    """Return each day's highest-priority payments for analyst review."""
    return daily_review_queue(
        with_decisions(_build_features(spark, sf_dir), load_starter_model()), capacity
    )


def champion_challenger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A/B test the starter model against a more sensitive variant, splitting traffic by account."""
    champion = load_starter_model()
    return evaluation.compare_arms(
        _build_features(spark, sf_dir), champion, replace(champion, intercept=-4.0)
    )


def score_threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the starter model's alert volume, precision and recall at each threshold."""
    return evaluation.threshold_curve(
        load_starter_model().score(_build_features(spark, sf_dir))
    )


def model_train(
    spark: SparkSession, sf_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train boosted trees on the year before ``cutoff`` and score the payments on or after it."""
    (transactions, labels), lake = _read_transactions_and_labels(
        spark, sf_dir
    ), Lake.fresh(spark)
    features = models.build_features(transactions, labels, lake)
    model = models.get_model_registry(lake).load(
        models.train_trees(features, labels, cutoff, lake)
    )
    holdout_df = features.where(F.col("event_time") >= timestamp_literal(cutoff))
    return model.score(holdout_df).select("transaction_id", "label", "fraud_score")


def logistic_challenger_fit(
    spark: SparkSession, sf_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on the year before ``cutoff`` and return its weights."""
    transactions, labels = _read_transactions_and_labels(spark, sf_dir)
    return models.train_logistic(
        build_payment_features(transactions, labels), labels, cutoff, Lake.fresh(spark)
    )


def weekly_model_retrain(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2025, 2, 22)
) -> DataFrame:
    """Evaluate the champion and a new challenger on the week starting at ``cutoff`` and report which is selected."""
    (transactions, labels), lake = _read_transactions_and_labels(
        spark, sf_dir
    ), Lake.fresh(spark)
    return models.retrain(
        models.build_features(transactions, labels, lake), labels, cutoff, lake
    ).drop("version")


def _read_transactions_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, sf_dir)
    return inputs.read("transactions"), inputs.read("fraud_labels")


def _build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_payment_features(*_read_transactions_and_labels(spark, sf_dir))
