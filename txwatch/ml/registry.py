"""A file-based model registry, with aliases such as "champion" that point to the version in use."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.ml.models import Model, OnnxModel, load_model
from txwatch.sources.files import Location, VersionedValue

CHAMPION = "champion"
CHALLENGER = "challenger"


class ModelRegistry:
    """Stores immutable model versions and each alias's history, so promotions can be audited and rolled back."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)

    def register(self, model: Model, notes: Mapping[str, Any] | None = None) -> str:
        """Save a model with its training and evaluation notes, and return its version."""
        version = uuid.uuid4().hex
        model.save(self._root / "versions" / version)
        (self._root / "versions" / version / "notes.json").write_json(dict(notes or {}))
        return version

    def load(self, version: str) -> Model:
        return load_model(self._root / "versions" / version)

    def notes(self, version: str) -> dict[str, Any]:
        return (self._root / "versions" / version / "notes.json").read_json()

    def assign(self, alias: str, version: str) -> None:
        VersionedValue(self._root / "aliases" / alias).set(version)

    def version_of(self, alias: str) -> str | None:
        return VersionedValue(self._root / "aliases" / alias).get()

    def load_alias(self, alias: str = CHAMPION) -> Model:
        version = self.version_of(alias)
        if version is None:
            raise LookupError(f"No model in {self._root.path} has the alias {alias!r}.")
        return self.load(version)


def load_registered_model(
    registry: DataFrame, model_name: str, alias: str = CHAMPION
) -> OnnxModel:
    """Load the latest version of ``model_name`` with an exact ``alias`` match from an external registry table."""
    matches = registry.where(
        (F.col("model_name") == model_name) & F.array_contains("aliases", alias)
    )
    latest = (
        matches.orderBy(F.desc("registered_at"), F.desc("version_id"))
        .select("model_file")
        .first()
    )
    if latest is None:
        raise LookupError(f"No version of {model_name} has the alias {alias!r}.")
    return OnnxModel(bytes(latest.model_file))
