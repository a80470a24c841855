"""The stored random forest and its encoders, with a fallback for when no model is available."""

import logging
import re
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import any_of, null_to_zero
from riskgate.scoring.descent import (
    NODE_ARRAY_COLUMNS,
    BroadcastTraversal,
    JoinTraversal,
)
from riskgate.scoring.encoders import Encoders
from riskgate.sources.files import Folder
from riskgate.sources.tables import read_table, table_path, write_table

# A node takes 88 bytes in memory, so a broadcast forest stays below 200 MB.
MAX_BROADCAST_NODES = 2_000_000

MODEL_TABLES = ("forest_trees", "encoder_classes")

# Matches Spark errors for files that are not valid Parquet or do not match the declared schema.
_INVALID_FILE = re.compile(
    "is not a Parquet file|PARQUET_COLUMN_DATA_TYPE_MISMATCH|can not read class .*FileMetaData"
)

logger = logging.getLogger(__name__)


class ModelUnavailable(RuntimeError):
    """Raised when a model directory is missing, incomplete or invalid."""


class Scorer(Protocol):
    """Interface for models that assign a fraud probability to each transaction."""

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``model_score`` and ``used_fallback``. A row that cannot be scored gets 0."""


class NoModel:
    """Fallback scorer for rules-only screening."""

    def score(self, transactions: DataFrame) -> DataFrame:
        """Assign a score of 0 to every row."""
        return with_fallback(
            transactions.withColumn("model_score", F.lit(None).cast("double"))
        )


class ForestModel:
    """A random forest with any number and depth of trees, using the ``forest_trees`` schema."""

    def __init__(
        self,
        trees: DataFrame,
        encoders: Encoders,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        self.trees, self.encoders = trees, encoders
        self._max_broadcast_nodes = max_broadcast_nodes

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ForestModel":
        """Load the model from a directory.

        Raises ``ModelUnavailable`` if its files are missing or invalid. Other errors may be
        transient, so they propagate unchanged and are never treated as a missing model.
        """
        for table in MODEL_TABLES:
            if not Folder(spark, table_path(model_dir, table)).exists():
                raise ModelUnavailable(
                    f"{table_path(model_dir, table)} does not exist."
                )
        try:
            model = cls(
                read_table(spark, model_dir, "forest_trees"),
                Encoders.load(spark, model_dir),
            )
            is_valid = model._outline.nodes and not model._outline.ragged_trees
        except Exception as error:
            if not _INVALID_FILE.search(str(error)):
                raise
            raise ModelUnavailable(
                f"The model files in {model_dir} are invalid."
            ) from error
        if not is_valid:
            raise ModelUnavailable(
                f"The forest in {model_dir} has no trees, or broken ones."
            )
        return model

    @property
    def base_score(self) -> float:
        """The mean root probability, used as the baseline for feature contributions."""
        return self._outline.base_score

    def save(self, model_dir: str) -> None:
        """Write the trees and encoders to a directory, which must not already contain a model."""
        write_table(self.encoders.classes, model_dir, "encoder_classes")
        write_table(self.trees, model_dir, "forest_trees")

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``model_score`` (the mean leaf probability) and ``used_fallback``."""
        encoded_df = self.encoders.with_features(transactions)
        scored_df = self.with_score(encoded_df, F.col("features"), "model_score")
        return with_fallback(scored_df.drop("features"))

    def with_score(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the score for an array of encoded features, or null if the array is null."""
        return self._descent.with_score(df, features, output_col)

    def explain(self, transactions: DataFrame) -> DataFrame:
        """Add ``effects``: per-feature contributions that sum to the score minus ``base_score``."""
        encoded_df = self.encoders.with_features(transactions)
        return self._descent.with_effects(
            encoded_df, F.col("features"), "effects"
        ).drop("features")

    @cached_property
    def _outline(self) -> Row:
        num_nodes = F.array_size("fraud_prob")
        is_ragged = any_of(
            ~F.array_size(name).eqNullSafe(num_nodes) for name in NODE_ARRAY_COLUMNS
        )
        return self.trees.agg(
            F.sum(num_nodes).alias("nodes"),
            F.count_if(is_ragged | (null_to_zero(num_nodes) == 0)).alias(
                "ragged_trees"
            ),
            F.avg(F.get("fraud_prob", 0)).alias("base_score"),
        ).first()

    @cached_property
    def _descent(self) -> BroadcastTraversal | JoinTraversal:
        can_broadcast = self._outline.nodes <= self._max_broadcast_nodes
        return (BroadcastTraversal if can_broadcast else JoinTraversal)(self.trees)


def with_fallback(scored_df: DataFrame) -> DataFrame:
    """Replace a null ``model_score`` with 0 and flag the row in ``used_fallback``."""
    return scored_df.withColumns(
        {
            "used_fallback": F.isnull("model_score"),
            "model_score": null_to_zero("model_score"),
        }
    )


def load_or_rules_only(spark: SparkSession, model_dir: str) -> Scorer:
    """Load the model. If it is unavailable, log a warning and fall back to scoring every row 0."""
    try:
        return ForestModel.load(spark, model_dir)
    except ModelUnavailable as error:
        logger.warning(
            "%s Going on with rules and labels only; every score is 0.", error
        )
        return NoModel()
