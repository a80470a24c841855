"""A challenger to the screening forest that adds user profile and transaction history features.

The model is a scorecard: each transaction has about twenty bucketed features, and a logistic
regression learns a weight per bucket. Feature hashing fixes the number of weights, so nulls, NaNs
and unseen categories are ordinary buckets and model size does not depend on column cardinality.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.geo import haversine_km, has_valid_coordinates
from riskgate.functions.identifiers import valid_device_or_null
from riskgate.functions.numbers import finite, log_bucket
from riskgate.functions.rules import LOOPBACK_PREFIX
from riskgate.functions.times import SECOND, micros_between, utc_hour
from riskgate.operators.arrivals import mark_held_out
from riskgate.operators.habits import (
    amount_z,
    profile_deviation_flags,
    with_category_list,
)
from riskgate.operators.running import (
    last_before,
    rows_before,
    with_running_aggregates,
    sum_before,
)
from riskgate.operators.skew import skew_join
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.session import materialize, new_scratch_path
from riskgate.sources.tables import (
    repartition_small_scan,
    read_table,
    read_transactions,
)

NUM_WEIGHTS = 2**15
MAX_ITERATIONS = 25
REGION_DEGREES = 5


def train_and_score_challenger(
    transactions: DataFrame, profiles: DataFrame, champion: Scorer, model_dir: str
) -> DataFrame:
    """Train and save the challenger, then score the holdout set with it and the champion."""
    split_df = mark_held_out(transactions)
    features_df = materialize(
        build_features(split_df, profiles, keep=["held_out", "label_is_fraud"])
    )
    train_df = repartition_small_scan(
        features_df.where(~F.col("held_out")).dropna(subset="label_is_fraud")
    )
    holdout_df = features_df.where("held_out")

    if train_count := train_df.count():
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_WEIGHTS
        )
        classifier = LogisticRegression(
            regParam=1 / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            family="binomial",
        )
        label_metadata = {"ml_attr": {"type": "binary"}}
        label = (
            F.col("label_is_fraud")
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        Pipeline(stages=[hashing_tf, classifier]).fit(
            train_df.select("traits", label)
        ).save(model_dir)
        # Reload the model: a freshly fitted one references the session, which may not serialize.
        challenger = PipelineModel.load(model_dir)
        holdout_df = challenger.transform(holdout_df)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(0.0)

    champion_scores = champion.score(split_df.where("held_out")).select(
        "seq", "model_score"
    )
    return holdout_df.join(champion_scores, "seq").select(
        "seq",
        "label_is_fraud",
        F.col("model_score").alias("forest_score"),
        score.alias("challenger_score"),
    )


def build_features(
    transactions: DataFrame, profiles: DataFrame, keep: list[str]
) -> DataFrame:
    """Return ``seq``, the ``keep`` columns and the hashed model inputs (``traits``) for each row.

    Features come from the row itself, the user's profile and the user's rows with a lower ``seq``.
    """
    enriched = skew_join(
        transactions, with_category_list(profiles), ["user_id"], "seq", "left"
    )
    projected = enriched.withColumn("amount_z", amount_z()).select(
        "seq",
        "user_id",
        *keep,
        _hash_features(_transaction_features()).alias("traits"),
        F.log1p(F.abs(finite("amount"))).alias("magnitude"),
        _transaction_context().alias("now"),
    )
    running_aggs = {
        "earlier_rows": rows_before(),
        "earlier_magnitude": sum_before("magnitude"),
        "previous": last_before("now"),
    }
    df = materialize(projected)
    has_user_id = F.isnotnull("user_id")
    history_df = with_running_aggregates(
        df.where(has_user_id), ["user_id"], ["seq"], running_aggs
    )
    columns = ["seq", *keep, "traits"]
    return (
        _with_history_features(history_df)
        .select(*columns)
        .union(df.where(~has_user_id).select(*columns))
    )


def behaviour_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last two weeks of history with a behavioural model and the stored forest.

    Returns one row per holdout record, to assess whether behavioural features justify a new model.
    """
    return train_and_score_challenger(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "stored_profiles"),
        ForestModel.load(spark, data_dir),
        new_scratch_path(spark, "challenger"),
    )


def _transaction_features() -> dict[str, list[Column | str]]:
    return {
        "amount": [log_bucket(F.col("amount"), 10)],
        "amount_for_type": [log_bucket(F.col("amount"), 2), "transaction_type"],
        "purpose": ["transaction_type", "merchant_category"],
        "hour": [utc_hour("event_time")],
        "market": ["country", "currency"],
        "region": [
            F.rint(F.col(name) / REGION_DEGREES) for name in ("latitude", "longitude")
        ],
        "loopback": [F.col("ip_address").startswith(LOOPBACK_PREFIX)],
        "no_device": [valid_device_or_null().isNull()],
        "against_profile": [log_bucket(F.col("amount_z"), 2)],
        **{name: [flag] for name, flag in profile_deviation_flags().items()},
    }


def _with_history_features(df: DataFrame) -> DataFrame:
    """Extend ``traits`` with each row's deviations from the user's history and previous row."""
    current = F.col("now")
    previous = F.col("previous")
    deltas = {
        "against_history": F.col("magnitude")
        - F.try_divide("earlier_magnitude", "earlier_rows"),
        "seconds": micros_between(previous["event_time"], current["event_time"])
        / SECOND,
        "distance_km": haversine_km(previous, current),
    }
    bucket_scales = {"against_history": 4, "seconds": 0.5, "distance_km": 1}
    features = {
        name: [log_bucket(F.col(name), scale)] for name, scale in bucket_scales.items()
    }
    features |= {
        name: [current[name] != previous[name]]
        for name in ("device", "address", "country")
    }
    return df.withColumns(deltas).withColumn(
        "traits", F.concat("traits", _hash_features(features))
    )


def _transaction_context() -> Column:
    return F.struct(
        "event_time",
        F.when(has_valid_coordinates(), F.col("latitude")).alias("latitude"),
        "longitude",
        F.hash("device_fingerprint").alias("device"),
        F.hash("ip_address").alias("address"),
        F.hash("country").alias("country"),
    )


def _hash_features(features: dict[str, list[Column | str]]) -> Column:
    return F.array(*(F.hash(F.lit(name), *values) for name, values in features.items()))
