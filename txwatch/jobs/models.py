"""Fraud model lifecycle: feature engineering, training, weekly champion/challenger evaluation and decisions."""

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.config import DecisionBands
from txwatch.functions.stats import compute_summary_rows
from txwatch.ml.decisions import DECISION_COLUMNS, with_decisions
from txwatch.ml.evaluation import area_under_curve
from txwatch.ml.features import FEATURES, build_payment_features
from txwatch.ml.models import TERMS, Model
from txwatch.ml.registry import CHALLENGER, CHAMPION, ModelRegistry
from txwatch.ml.training import (
    TrainingSet,
    TreeSettings,
    fit_logistic,
    fit_trees,
    event_time_between,
)
from txwatch.session import run_concurrently
from txwatch.sources.lake import Lake
from txwatch.workspace import short_lived

FEATURE_TABLE = "gold/model_features"
SCORES = "gold/fraud_scores"
DECISIONS = "gold/fraud_decisions"
MODELS = "models/fraud"
TRIALS = "models/trials"

WEEK = timedelta(days=7)


def get_model_registry(lake: Lake) -> ModelRegistry:
    return ModelRegistry(lake.spark, lake.path(MODELS))


@short_lived()
def build_features(
    transactions: DataFrame, verdicts: DataFrame, lake: Lake
) -> DataFrame:
    """Write the features and the latest label of every payment."""
    features = build_payment_features(transactions, verdicts)
    return lake.save(
        FEATURE_TABLE,
        features.select("transaction_id", "event_time", *FEATURES, "label"),
    )


@short_lived()
def train_trees(
    features: DataFrame,
    verdicts: DataFrame,
    cutoff: date,
    lake: Lake,
    settings: TreeSettings = TreeSettings(),
) -> str:
    """Train boosted trees on the data available as of ``cutoff`` and return the registered model version."""
    training_set = TrainingSet.as_of(features, verdicts, cutoff)
    metadata = {
        "cutoff": cutoff.isoformat(),
        "train_rows": training_set.size,
        **asdict(settings),
    }
    return get_model_registry(lake).register(
        fit_trees(training_set, settings), metadata
    )


def train_logistic(
    features: DataFrame, verdicts: DataFrame, cutoff: date, lake: Lake
) -> DataFrame:
    """Train and register a logistic regression as an explainable challenger, and return its weights.

    The weights are null unless the training set contains both classes.
    """
    training_set = TrainingSet.as_of(features, verdicts, cutoff)
    weights = dict.fromkeys(("intercept", *TERMS))
    if model := fit_logistic(training_set):
        registry = get_model_registry(lake)
        metadata = {"cutoff": cutoff.isoformat(), "train_rows": training_set.size}
        registry.assign(CHALLENGER, registry.register(model, metadata))
        weights = {"intercept": model.intercept, **model.weights}
    report_rows = (
        {
            "term": F.lit(term),
            "weight": F.lit(weight).cast("double"),
            "train_rows": F.count("*"),
        }
        for term, weight in weights.items()
    )
    return compute_summary_rows(training_set.rows, report_rows)


@dataclass(frozen=True)
class _Trial:
    role: str
    version: str
    auc: float | None


def retrain(
    features: DataFrame,
    verdicts: DataFrame,
    cutoff: date,
    lake: Lake,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train a challenger as of ``cutoff`` and promote it if it beats the champion's AUC on the following week.

    ``features`` is the stored feature table. If there is no champion, one is trained with a cutoff one week
    earlier. The champion is retained on a tie or when AUC is undefined for the test week.
    """
    registry = get_model_registry(lake)
    test_set = features.where(
        event_time_between(cutoff, cutoff + WEEK) & F.col("label").isNotNull()
    )

    def run_trial(role: str, version: str | None, training_cutoff: date) -> _Trial:
        version = version or train_trees(
            features, verdicts, training_cutoff, lake, settings
        )
        return _Trial(
            role, version, area_under_curve(registry.load(version).score(test_set))
        )

    champion_version = registry.version_of(CHAMPION)
    steps = [
        lambda: run_trial(CHAMPION, champion_version, cutoff - WEEK),
        lambda: run_trial(CHALLENGER, None, cutoff),
    ]
    champion, challenger = trials = run_concurrently(lake.spark, steps)
    best_trial = challenger if (challenger.auc or 0) > (champion.auc or 0) else champion

    def build_report_row(trial: _Trial) -> dict[str, Column]:
        metadata = registry.notes(trial.version)
        return {
            "role": F.lit(trial.role),
            "cutoff": F.lit(metadata.get("cutoff")).cast("date"),
            "train_rows": F.lit(metadata.get("train_rows")).cast("bigint"),
            "test_rows": F.count("*"),
            "test_frauds": F.count_if(F.col("label") == 1),
            "auc": F.lit(trial.auc).cast("double"),
            "selected": F.lit(trial is best_trial),
            "version": F.lit(trial.version),
        }

    results = lake.save(
        f"{TRIALS}/{cutoff}",
        compute_summary_rows(test_set, map(build_report_row, trials)),
    )
    registry.assign(CHALLENGER, challenger.version)
    registry.assign(CHAMPION, best_trial.version)
    return results


def score_with_alias(
    features: DataFrame, lake: Lake, alias: str = CHAMPION
) -> DataFrame:
    """Score payments with the model registered under ``alias`` and write the scores."""
    return write_scores(features, get_model_registry(lake).load_alias(alias), lake)


def write_scores(features: DataFrame, model: Model, lake: Lake) -> DataFrame:
    return lake.save(
        SCORES,
        model.score(features).select("transaction_id", "account_id", "fraud_score"),
    )


def write_decisions(
    features: DataFrame,
    model: Model,
    lake: Lake,
    bands: DecisionBands = DecisionBands(),
) -> DataFrame:
    decisions = with_decisions(features, model, bands)
    return lake.save(
        DECISIONS, decisions.select("transaction_id", "account_id", *DECISION_COLUMNS)
    )
