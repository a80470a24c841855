"""Versioned model registry. The latest version is the active model."""

from pyspark.sql import SparkSession

from riskgate.scoring.encoders import Encoders
from riskgate.scoring.forest import ForestModel, ModelUnavailable
from riskgate.sources.store import TableStore


class ModelRegistry:
    """A directory-backed registry for publishing trained models to running streams."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)
        self._loaded: tuple[int, ForestModel] | None = None

    def promote(self, model: ForestModel) -> int:
        """Atomically commit the trees and encoders as the active model and return its version."""
        with self._store.commit("promotion") as commit:
            commit.replace("forest_trees", model.trees)
            commit.replace("encoder_classes", model.encoders.classes)
        return commit.version

    def current(self) -> tuple[int, ForestModel]:
        """Return the active version and its model, reloading only when the version changes."""
        latest = self._store.latest()
        if not latest.version:
            raise ModelUnavailable(
                f"No model has been promoted in {self._store.root.path}."
            )
        if self._loaded is None or self._loaded[0] != latest.version:
            encoders = Encoders(latest.read("encoder_classes"))
            self._loaded = latest.version, ForestModel(
                latest.read("forest_trees"), encoders
            )
        return self._loaded
