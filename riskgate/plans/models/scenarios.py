"""Multiclass classification of new cases into the seven fraud types, trained on labelled cases."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.identifiers import valid_device_or_null
from riskgate.functions.numbers import finite, null_to_false, nan_to_null
from riskgate.functions.rules import LOOPBACK_PREFIX, RULE_CODES
from riskgate.functions.times import utc_hour
from riskgate.operators.arrivals import mark_held_out
from riskgate.operators.verdicts import SCORE_THRESHOLD
from riskgate.schemas import COUNTRIES, TRANSACTION_FIELDS
from riskgate.scoring.encoders import ENCODED_FEATURES, Encoders
from riskgate.scoring.training import DEFAULT_FOREST_PARAMS, ForestParams
from riskgate.session import materialize
from riskgate.sources.tables import repartition_small_scan, read_transactions

# Replaces missing values. It is below every real value, so a tree can isolate it with one split.
MISSING_VALUE_SENTINEL = -1e12


def predict_fraud_types(
    transactions: DataFrame,
    threshold: float = SCORE_THRESHOLD,
    forest_params: ForestParams = DEFAULT_FOREST_PARAMS,
) -> DataFrame:
    """Train on frauds with a known type; classify holdout rows that are fraud or score highly."""
    is_fraud = F.col("label_is_fraud")
    fraud_type = F.col("label_fraud_type")
    split_df = mark_held_out(transactions).withColumn(
        "labelled_type", F.when(is_fraud & fraud_type.isin(*RULE_CODES), fraud_type)
    )
    labelled = split_df.where(~F.col("held_out")).dropna(subset="labelled_type")
    # Materialize the small fraud subset so that training passes do not rescan the full history.
    train_df = materialize(labelled.select("labelled_type", *TRANSACTION_FIELDS))
    cases = split_df.where(
        F.col("held_out") & (is_fraud | (finite("input_score") > threshold))
    )
    type_codes = F.lit(list(RULE_CODES))

    if train_df.isEmpty():
        predictions = cases.withColumn("chances", F.lit(None).cast("array<double>"))
    else:
        encoders = Encoders.fit(train_df)
        features = _feature_vector()
        label_index = (F.array_position(type_codes, F.col("labelled_type")) - 1).cast(
            "double"
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(RULE_CODES)}}
        encoded_train_df = encoders.with_codes(repartition_small_scan(train_df)).select(
            features.alias("features"),
            label_index.alias("label", metadata=label_metadata),
        )
        classifier = RandomForestClassifier(**forest_params.params()).fit(
            encoded_train_df
        )
        predictions = classifier.transform(
            encoders.with_codes(cases).withColumn("features", features)
        )
        predictions = predictions.withColumn("chances", vector_to_array("probability"))

    max_probability = F.array_max("chances")
    predicted_type = F.element_at(
        type_codes, F.array_position("chances", max_probability).cast("int")
    )
    return predictions.select(
        "seq",
        "labelled_type",
        predicted_type.alias("suggested_type"),
        max_probability.alias("confidence"),
    )


def fraud_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud types for suspicious transactions in the last two weeks of history.

    Returns one row per labelled fraud or high-scoring transaction, so that alerts without a type
    can be routed to the right team.
    """
    return predict_fraud_types(read_transactions(spark, data_dir))


def _feature_vector() -> Column:
    """Build a vector of the screening forest's features plus four more, as finite doubles."""
    features = [
        *map(F.col, ENCODED_FEATURES),
        utc_hour("event_time"),
        F.array_position(F.lit(list(COUNTRIES)), F.col("country")),
        null_to_false(F.col("ip_address").startswith(LOOPBACK_PREFIX)),
        valid_device_or_null().isNull(),
    ]

    def impute_and_clamp(value: Column) -> Column:
        return F.least(
            F.greatest(nan_to_null(value), F.lit(MISSING_VALUE_SENTINEL)),
            F.lit(-MISSING_VALUE_SENTINEL),
        )

    feature_array = F.array(*(feature.cast("double") for feature in features))
    return array_to_vector(F.transform(feature_array, impute_and_clamp))
