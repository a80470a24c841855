"""Fraud signals based on each user's amount history: structuring and outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.money import cents
from riskgate.functions.numbers import all_not_null, finite
from riskgate.functions.rules import STREAM_RULES, Rulebook
from riskgate.functions.times import DAY
from riskgate.operators.ranks import weighted_medians
from riskgate.operators.sessions import as_spans, sessionize
from riskgate.operators.skew import HotKeys, broadcast_or_skew_join
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

EPISODE_GAP = DAY

OUTLIER_MIN_AMOUNTS = 10
OUTLIER_DEVIATIONS = 10


def find_structuring_episodes(
    transactions: DataFrame,
    session_gap: int = EPISODE_GAP,
    rules: Rulebook = STREAM_RULES,
) -> DataFrame:
    """Find user sessions with several amounts just below the reporting limit, after deduplication."""
    lower_bound, reporting_limit = rules.laundering_band
    in_band = (F.col("amount") >= lower_bound) & (F.col("amount") < reporting_limit)
    required_cols = ["seq", "transaction_id", "user_id", "amount", "event_time"]
    candidates = materialize(
        as_spans(transactions.where(in_band).select(required_cols))
    )
    # Deduplicate against all deliveries of each candidate ID, as the first may be outside the band.
    candidate_ids = candidates.select("transaction_id").dropna().distinct()
    deliveries = broadcast_or_skew_join(
        transactions.select(required_cols[:2]), candidate_ids, ["transaction_id"], "seq"
    )
    first_deliveries = (
        deliveries.groupBy("transaction_id")
        .agg(F.min("seq").alias("seq"))
        .select("seq")
    )
    null_id_rows = candidates.where(F.isnull("transaction_id"))
    deduplicated = candidates.join(first_deliveries, "seq").unionByName(null_id_rows)
    measures = {"transactions": F.lit(1), "total_amount": F.col("amount")}
    sessions = sessionize(
        deduplicated.withColumns(measures), session_gap, dict.fromkeys(measures, F.sum)
    )
    return sessions.where(F.col("transactions") > 1)


def find_amount_outliers(
    transactions: DataFrame,
    min_samples: int = OUTLIER_MIN_AMOUNTS,
    mad_threshold: int = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find amounts over ``mad_threshold`` median absolute deviations (MAD) above the user's median.

    The median and MAD are exact: they are computed in cents, and doubles represent halves and
    quarters exactly. Non-skewed users need one shuffle; only hot keys are ranked in slices.
    """
    amounts = transactions.where(all_not_null("user_id", finite("amount"))).select(
        "seq", "user_id", "amount", cents("amount").alias("cents")
    )
    hot_keys = HotKeys.of(amounts, ["user_id"])
    with_stats = _with_medians(amounts.where(~hot_keys.is_hot()), min_samples)
    if hot_keys.slices:
        with_stats = with_stats.unionByName(
            _with_hot_user_medians(amounts, hot_keys, min_samples)
        )

    deviation = F.col("cents") - F.col("centre")
    mad = F.col("spread")
    return with_stats.where((mad > 0) & (deviation > mad_threshold * mad)).select(
        "seq",
        "user_id",
        "amount",
        (F.col("centre") / 100).alias("median_amount"),
        (mad / 100).alias("median_deviation"),
        (deviation / mad).alias("deviations"),
    )


def structuring_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all structuring episodes in the history.

    Returns one row per user session of amounts just below 1,000, which suggests a larger sum was
    split to avoid reporting.
    """
    return find_structuring_episodes(read_transactions(spark, data_dir))


def user_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all amounts in the history that are unusually high for their user.

    Returns one row per outlier, including amounts below every fixed rule limit.
    """
    return find_amount_outliers(read_transactions(spark, data_dir))


def _with_medians(amounts: DataFrame, min_samples: int) -> DataFrame:
    """Add each user's median (``centre``) and MAD (``spread``), dropping users with too few rows."""
    user_window = Window.partitionBy("user_id")
    return (
        amounts.withColumn("total", F.count("*").over(user_window))
        .where(F.col("total") >= min_samples)
        .withColumn("centre", F.median("cents").over(user_window))
        .withColumn("spread", F.median(_absolute_deviation()).over(user_window))
    )


def _with_hot_user_medians(
    amounts: DataFrame, hot_keys: HotKeys, min_samples: int
) -> DataFrame:
    """Add the median and MAD for hot-key users, computed from counts of their distinct amounts."""
    amounts = amounts.where(hot_keys.is_hot())
    counts = materialize(amounts.groupBy("user_id", "cents").count())
    medians = weighted_medians(counts, ["user_id"], ["cents"]).where(
        F.col("total") >= min_samples
    )
    with_median = hot_keys.join(
        counts, medians.select("user_id", F.col("median").alias("centre")), "cents"
    )
    deviations = materialize(with_median.withColumn("distance", _absolute_deviation()))
    user_mads = weighted_medians(
        deviations, ["user_id", "centre"], ["distance", "cents"]
    )
    # Safe to broadcast: one row per hot user, and there are no more hot users than slices.
    return amounts.join(
        F.broadcast(user_mads.withColumnRenamed("median", "spread")), "user_id"
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col("cents") - F.col("centre"))
