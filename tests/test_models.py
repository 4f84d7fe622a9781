from datetime import UTC, date, datetime

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import column, collect_rows
from tests.records import payment, table, write_inputs
from txwatch.jobs import models
from txwatch.ml.decisions import with_decisions
from txwatch.ml.evaluation import area_under_curve
from txwatch.ml.features import FEATURES
from txwatch.ml.models import TERMS, LogisticModel, scaled_terms, load_starter_model
from txwatch.ml.registry import CHALLENGER, CHAMPION
from txwatch.ml.training import TrainingSet, fit_trees
from txwatch.operators.history_rules import ALL_RULES
from txwatch.plans.modelling import (
    TRAINING_CUTOFF,
    model_train,
    registered_model_scoring,
)
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake


@pytest.fixture(scope="module")
def history(spark, data_dir):
    """Return the feature table and the fraud labels."""
    inputs = Inputs(spark, str(data_dir / "sf0.1"))
    labels_df = inputs.read("fraud_labels")
    return (
        models.build_features(
            inputs.read("transactions"), labels_df, Lake.fresh(spark)
        ),
        labels_df,
    )


def compute_pairwise_auc(rows: list[dict]) -> float:
    positives, negatives = (
        np.array([row["fraud_score"] for row in rows if row["label"] == label])
        for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def test_tree_model_ranks_fraud_above_legitimate_payments_on_holdout(spark, data_dir):
    scored_df = model_train(spark, str(data_dir / "sf0.01"))
    rows = collect_rows(scored_df)
    assert all(0 <= row["fraud_score"] <= 1 for row in rows)
    assert compute_pairwise_auc(rows) >= 0.75
    assert area_under_curve(scored_df) == pytest.approx(compute_pairwise_auc(rows))
    assert area_under_curve(scored_df.where("label = 1")) is None


def test_training_set_has_no_leakage_past_cutoff(spark):
    day_before = datetime(2025, 1, 31, tzinfo=UTC)
    cutoff = datetime(2025, 2, 1, tzinfo=UTC)
    event_times = {
        "too old": day_before.replace(year=2024),
        "oldest": cutoff.replace(year=2024),
        "unjudged": day_before,
        "new": cutoff,
    }
    features_df = spark.createDataFrame(
        list(event_times.items()), ["transaction_id", "event_time"]
    )
    features_df = features_df.withColumns(
        dict.fromkeys(FEATURES, F.lit(None).cast("double"))
    )
    labels = [
        *(
            {"transaction_id": txn_id, "label": 0, "labelled_at": day_before}
            for txn_id in ("too old", "oldest", "new")
        ),
        *(
            {"transaction_id": txn_id, "label": 1, "labelled_at": cutoff}
            for txn_id in event_times
        ),
    ]
    training_set = TrainingSet.as_of(
        features_df, table(spark, labels, "fraud_labels"), cutoff.date()
    )
    assert (training_set.size, training_set.frauds) == (1, 0)
    assert list(
        column(fit_trees(training_set).score(features_df), "fraud_score").values()
    ) == pytest.approx([1 / 3] * 4)


def test_logistic_weights_match_newtons_method(history, lake):
    training_df = TrainingSet.as_of(*history, TRAINING_CUTOFF).rows
    matrix = np.array(
        training_df.select(F.lit(1), *scaled_terms().values(), "label").collect(),
        dtype=float,
    )
    terms, labels = matrix[:, :-1], matrix[:, -1]
    l2_hessian = np.diag([0] + [2 * 0.0005] * len(TERMS))
    weights = np.zeros(len(TERMS) + 1)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-terms @ weights))
        hessian = (terms.T * probabilities * (1 - probabilities)) @ terms / len(
            labels
        ) + l2_hessian
        weights -= np.linalg.solve(
            hessian,
            terms.T @ (probabilities - labels) / len(labels) + l2_hessian @ weights,
        )

    fitted_weights = column(
        models.train_logistic(*history, TRAINING_CUTOFF, lake), "weight", by="term"
    )
    assert fitted_weights == pytest.approx(
        dict(zip(["intercept", *TERMS], weights)), rel=1e-3
    )
    assert (
        models.get_model_registry(lake).load_alias(CHALLENGER).intercept
        == fitted_weights["intercept"]
    )


def test_first_retrain_fits_both_models_and_promotes_higher_auc(history, lake):
    results = {
        row["role"]: row
        for row in collect_rows(models.retrain(*history, date(2025, 2, 22), lake))
    }
    champion = results[CHAMPION]
    challenger = results[CHALLENGER]
    assert (champion["cutoff"], challenger["cutoff"]) == (
        date(2025, 2, 15),
        date(2025, 2, 22),
    )
    assert champion["train_rows"] != challenger["train_rows"]
    assert min(champion["auc"], challenger["auc"]) >= 0.75
    assert (
        challenger["selected"]
        == (challenger["auc"] > champion["auc"])
        != champion["selected"]
    )
    selected = challenger if challenger["selected"] else champion
    assert models.get_model_registry(lake).version_of(CHAMPION) == selected["version"]


def test_retrain_replaces_underperforming_champion(history, lake):
    registry = models.get_model_registry(lake)
    registry.assign(CHAMPION, registry.register(LogisticModel(0.0, {})))
    results_df = models.retrain(*history, date(2025, 2, 22), lake)
    assert column(results_df, "auc", by="role")[CHAMPION] == 0.5
    assert (
        registry.version_of(CHAMPION)
        == column(results_df, "version", by="role")[CHALLENGER]
    )


def test_alias_resolves_to_latest_assignment(lake):
    registry = models.get_model_registry(lake)
    with pytest.raises(LookupError):
        registry.load_alias(CHAMPION)
    for model in (LogisticModel(1.0, {}), load_starter_model()):
        registry.assign(CHAMPION, registry.register(model))
        assert models.get_model_registry(lake).load_alias(CHAMPION) == model


def test_review_thresholds_are_inclusive(spark):
    class PassthroughModel:
        def score(self, features_df):
            return features_df

    scores_df = spark.createDataFrame(
        [(0.39,), (0.4,), (0.7,), (0.71,)], ["fraud_score"]
    )
    decisions_df = with_decisions(
        scores_df.withColumns({rule.flag: F.lit(False) for rule in ALL_RULES}),
        PassthroughModel(),
    )
    actual = {
        row.fraud_score: (row.review_required, row.is_fraud, row.fraud_flags)
        for row in decisions_df.collect()
    }
    assert actual == {
        0.39: (False, False, []),
        0.4: (True, False, []),
        0.7: (True, False, []),
        0.71: (False, True, []),
    }


def test_scoring_uses_champion_alias_from_registry_table(spark, data_dir, tmp_path):
    versions = pq.read_table(
        data_dir / "sf0.001" / "model_registry.parquet"
    ).to_pylist()[:2]
    # A single payment at noon on a new device, so distance, z-score and category risk are missing.
    features = np.array([[1, np.nan, np.nan, np.nan, 12, 1]], np.float32)
    scores = []
    for champion, former_champion in (versions, versions[::-1]):
        registry = [
            champion | {"model_name": "ours", "aliases": ["approved", "champion"]},
            former_champion | {"model_name": "ours", "aliases": ["former_champion"]},
            former_champion | {"model_name": "theirs", "aliases": ["champion"]},
        ]
        input_dir = write_inputs(
            tmp_path / str(len(scores)),
            transactions=[payment("a")],
            model_registry=registry,
        )
        scores.append(
            registered_model_scoring(spark, input_dir, "ours").first().fraud_score
        )
        (expected,) = onnxruntime.InferenceSession(champion["model_file"]).run(
            None, {"features": features}
        )
        assert scores[-1] == pytest.approx(expected.item())
    assert scores[0] != scores[1]
    with pytest.raises(LookupError):
        registered_model_scoring(spark, input_dir, "ours", "challenger")
