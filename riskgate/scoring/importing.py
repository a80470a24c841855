"""Convert a scikit-learn random forest to the model format used for screening."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskgate.schemas import TABLES
from riskgate.scoring.encoders import CODE_COLUMNS, ENCODED_FEATURES, Encoders
from riskgate.scoring.forest import ForestModel
from riskgate.sources.tables import table_schema


def import_forest(
    spark: SparkSession, classifier, label_encoders: Mapping
) -> ForestModel:
    """Import a fitted ``RandomForestClassifier`` and one ``LabelEncoder`` per categorical feature.

    The classifier's second class must be fraud. Use ``ExternalModel`` to score with other model
    types.
    """
    feature_names = tuple(getattr(classifier, "feature_names_in_", ENCODED_FEATURES))
    if feature_names != ENCODED_FEATURES or classifier.n_features_in_ != len(
        feature_names
    ):
        raise ValueError(
            f"The forest must take exactly the features {ENCODED_FEATURES}."
        )
    trees = [
        (tree_id, *_extract_node_arrays(estimator.tree_))
        for tree_id, estimator in enumerate(classifier.estimators_)
    ]
    classes = [
        (feature, str(value), code)
        for feature in CODE_COLUMNS
        for code, value in enumerate(label_encoders[feature].classes_)
    ]

    def create_df(table_name: str, rows: list[tuple]) -> DataFrame:
        columns = dict(zip(TABLES[table_name], map(list, zip(*rows))))
        return spark.createDataFrame(pa.table(columns), table_schema(table_name))

    return ForestModel(
        create_df("forest_trees", trees),
        Encoders(create_df("encoder_classes", classes)),
    )


def _extract_node_arrays(tree) -> tuple[np.ndarray, ...]:
    class_weights = tree.value[:, 0]
    return (
        tree.children_left,
        tree.children_right,
        np.maximum(tree.feature, -1),
        _to_float64_thresholds(tree.threshold),
        class_weights[:, 1] / class_weights.sum(axis=1),
    )


def _to_float64_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Return the largest float64 values that go left after scikit-learn's cast to float32."""
    nearest = thresholds.astype(np.float32)
    lower = np.where(
        nearest > thresholds, np.nextafter(nearest, np.float32(-np.inf)), nearest
    )
    midpoint = (lower.astype(float) + np.nextafter(lower, np.float32(np.inf))) / 2
    return np.where(
        midpoint.astype(np.float32) == lower, midpoint, np.nextafter(midpoint, -np.inf)
    )
