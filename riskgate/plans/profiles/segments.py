"""Behavioural user segmentation for setting limits by peer group."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

NUM_SEGMENTS = 5
SEGMENT_FEATURES = ("log_count", "mean_log_amount", "transfer_share", "cash_out_share")

# Round features before clustering so floating-point summation error is not treated as variance.
FEATURE_DECIMALS = 10


def build_user_features(transactions: DataFrame) -> DataFrame:
    """Build per-user count, amount and type features from transactions with positive amounts."""

    def type_share(transaction_type: str) -> Column:
        return F.count_if(F.col("transaction_type") == transaction_type) / F.count("*")

    valid_transactions = transactions.where(
        F.isnotnull("user_id") & (finite("amount") > 0)
    )
    return valid_transactions.groupBy("user_id").agg(
        F.log(F.count("*")).alias("log_count"),
        F.avg(F.log("amount")).alias("mean_log_amount"),
        type_share("TRANSFER").alias("transfer_share"),
        type_share("CASH_OUT").alias("cash_out_share"),
    )


def segment_users(
    transactions: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 7
) -> DataFrame:
    """Return each user's features and ``segment``, assigned by k-means on standardised features."""
    user_features = materialize(build_user_features(transactions))
    if user_features.isEmpty():
        return user_features.withColumn("segment", F.lit(0))
    vector = array_to_vector(
        F.array(*(F.round(feature, FEATURE_DECIMALS) for feature in SEGMENT_FEATURES))
    )
    assembled = user_features.withColumn("traits", vector)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=5e-3, predictionCol="segment"
    )
    return (
        kmeans.fit(scaled).transform(scaled).select(*user_features.columns, "segment")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments.

    Returns one row per user with any positive amount. Segments are peer groups for setting limits.
    """
    return segment_users(read_transactions(spark, data_dir))
