"""Scoring with a user-supplied Python model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.scoring.descent import to_feature_matrix
from riskgate.scoring.encoders import ENCODED_FEATURES, Encoders
from riskgate.scoring.forest import with_fallback

# Maps a matrix with one row of six encoded features per transaction to fraud probabilities.
Predict = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ExternalModel:
    """Wraps any picklable ``predict``. A failing row scores 0 without affecting other rows."""

    predict: Predict
    encoders: Encoders

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``model_score`` and ``used_fallback``."""
        predict = self.predict

        @F.arrow_udf("double")
        def external_score(batch: pa.Array) -> pa.Array:
            matrix, valid_mask = to_feature_matrix(batch)
            scores = np.full(len(batch), np.nan)
            scores[valid_mask] = _predict_isolating_failures(predict, matrix)
            return pa.array(scores, mask=~np.isfinite(scores))

        encoded_df = self.encoders.with_features(transactions)
        scored_df = encoded_df.withColumn(
            "model_score", external_score.asNondeterministic()("features")
        )
        return with_fallback(scored_df.drop("features"))


def from_classifier(classifier) -> Predict:
    """Adapt a classifier whose ``predict_proba`` maps a pandas DataFrame to class probabilities."""

    def predict(matrix: np.ndarray) -> np.ndarray:
        features_pdf = pd.DataFrame(matrix, columns=ENCODED_FEATURES)
        return np.asarray(classifier.predict_proba(features_pdf))[:, 1]

    return predict


def logistic_scorecard(intercept: float, weights: Sequence[float]) -> Predict:
    """Build a logistic model over the log-transformed amount and the other five features."""

    def predict(matrix: np.ndarray) -> np.ndarray:
        if (matrix[:, 0] <= 0).any():
            raise ValueError("The amount must be positive.")
        terms = [np.log(matrix[:, 0]), *matrix[:, 1:].T]
        logit = intercept + sum(weight * term for weight, term in zip(weights, terms))
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-logit))

    return predict


def _predict_isolating_failures(predict: Predict, matrix: np.ndarray) -> np.ndarray:
    """Score a batch, bisecting on error to isolate the failing rows and return NaN for them."""
    try:
        return np.asarray(predict(matrix.copy()), dtype=float).reshape(len(matrix))
    except MemoryError:
        raise
    except Exception:
        if len(matrix) <= 1:
            return np.full(len(matrix), np.nan)
    halves = np.array_split(matrix, 2)
    return np.concatenate(
        [_predict_isolating_failures(predict, half) for half in halves]
    )
