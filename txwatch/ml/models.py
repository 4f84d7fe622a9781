"""Three types of fraud model with a common interface, each saved as a directory containing a ``model.json``."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Protocol

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.ml.features import FEATURES
from txwatch.sources.files import Location

DEFINITION_FILE = "model.json"

# Upper bounds for clipping the logistic model's features, and the hour at which night ends.
VELOCITY_CAP = 10
DISTANCE_CAP_KM = 2_000
Z_SCORE_CAP = 10
NIGHT_END_HOUR = 6

TERMS = ("velocity", "distance", "deviation", "category", "night", "device")

# Trees do not accept nulls, so features are clipped to this magnitude and nulls become a sentinel below that range.
_TREE_FEATURE_BOUND = 1e12


class Model(Protocol):
    def score(self, features: DataFrame) -> DataFrame:
        """Add ``fraud_score``, the probability of fraud. The score is non-null even if features are null."""

    def save(self, model_dir: Location) -> None:
        """Save the model to a new directory."""


def scaled_terms() -> dict[str, Column]:
    """Return the logistic model's ``TERMS``: the features scaled to [0, 1], with nulls mapped to 0."""

    def clip_and_scale(name: str, cap: float) -> Column:
        return F.least(F.greatest(F.col(name), F.lit(0)), F.lit(cap)) / cap

    def to_indicator(condition: Column) -> Column:
        return F.when(condition, 1.0).otherwise(0.0)

    return {
        "velocity": clip_and_scale("velocity_count", VELOCITY_CAP),
        "distance": clip_and_scale("distance_km", DISTANCE_CAP_KM),
        "deviation": clip_and_scale("z_score", Z_SCORE_CAP),
        "category": clip_and_scale("category_risk", 1),
        "night": to_indicator(F.col("hour_of_day") < NIGHT_END_HOUR),
        "device": to_indicator(F.col("new_device")),
    }


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression over the ``TERMS``, scored as a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, features: DataFrame) -> DataFrame:
        terms = scaled_terms()
        log_odds = sum(
            (weight * terms[name] for name, weight in self.weights.items()),
            F.lit(float(self.intercept)),
        )
        return features.withColumn("fraud_score", 1 / (1 + F.exp(-log_odds)))

    def save(self, model_dir: Location) -> None:
        definition = {
            "kind": "logistic",
            "intercept": self.intercept,
            "weights": dict(self.weights),
        }
        (model_dir / DEFINITION_FILE).write_json(definition)


def tree_feature_vector() -> Column:
    def clip_and_impute(name: str) -> Column:
        value = F.col(name).cast("double")
        clipped = F.least(
            F.greatest(value, F.lit(-_TREE_FEATURE_BOUND)), F.lit(_TREE_FEATURE_BOUND)
        )
        return F.when(value.isNull(), -2 * _TREE_FEATURE_BOUND).otherwise(clipped)

    return array_to_vector(F.array(*map(clip_and_impute, FEATURES)))


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees from Spark ML, scored in the JVM."""

    trees: GBTClassificationModel

    def score(self, features: DataFrame) -> DataFrame:
        predictions = self.trees.transform(
            features.withColumn("features", tree_feature_vector())
        )
        return predictions.select(
            *features.columns,
            vector_to_array(F.col("probability"))[1].alias("fraud_score"),
        )

    def save(self, model_dir: Location) -> None:
        self.trees.save((model_dir / "trees").path)
        (model_dir / DEFINITION_FILE).write_json({"kind": "boosted_trees"})


@dataclass(frozen=True)
class OnnxModel:
    """An externally trained ONNX model, scored in Arrow batches. Requires ``onnxruntime`` on the executors.

    Its input is a float matrix with one column per feature and nulls encoded as NaN. The last column
    of its last output is the probability of fraud.
    """

    graph: bytes

    def score(self, features: DataFrame) -> DataFrame:
        graph = self.graph

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(
                graph, options, providers=["CPUExecutionProvider"]
            )
            for batch in batches:
                outputs = session.run(
                    None, {session.get_inputs()[0].name: batch.to_numpy("float32")}
                )
                yield pd.Series(
                    outputs[-1].reshape(len(batch), -1)[:, -1], dtype="float64"
                )

        inputs = F.struct(*(F.col(name).cast("float").alias(name) for name in FEATURES))
        return features.withColumn("fraud_score", predict(inputs))

    def save(self, model_dir: Location) -> None:
        (model_dir / "model.onnx").write_bytes(self.graph)
        (model_dir / DEFINITION_FILE).write_json({"kind": "onnx"})


def load_model(model_dir: Location) -> Model:
    definition = (model_dir / DEFINITION_FILE).read_json()
    match definition["kind"]:
        case "logistic":
            return LogisticModel(definition["intercept"], definition["weights"])
        case "boosted_trees":
            return BoostedTrees(GBTClassificationModel.load((model_dir / "trees").path))
        case "onnx":
            return OnnxModel((model_dir / "model.onnx").read_bytes())
        case other:
            raise ValueError(
                f"{model_dir.path} holds a model of unknown kind {other!r}."
            )


def load_starter_model() -> LogisticModel:
    """Load the hand-tuned model bundled with the library, for use until a trained model is available."""
    definition = json.loads(
        resources.files(__package__).joinpath("starter_model.json").read_text()
    )
    return LogisticModel(definition["intercept"], definition["weights"])
