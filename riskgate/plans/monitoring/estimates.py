"""Approximate traffic metrics from mergeable sketches, using one pass and minimal shuffling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.functions.times import utc_day
from riskgate.operators.trailing import aggregate_trailing_days, within_days
from riskgate.sources.tables import read_transactions

# A sketch keeps the 2**14 lowest hashes: exact up to that many values, then within about 0.8%.
SKETCH_SIZE_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000


def estimate_active_users(transactions: DataFrame) -> DataFrame:
    """Estimate trailing 1, 7 and 30-day distinct users and 30-day distinct devices per event day.

    Theta sketches depend only on the set of values, so duplicates and row order have no effect.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash first so that empty strings are counted; sketches would otherwise skip them.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), SKETCH_SIZE_BITS
        )

    def estimate_distinct(col_name: str, days: int) -> Column:
        merged_sketch = F.theta_union_agg(within_days(col_name, days), SKETCH_SIZE_BITS)
        return F.theta_sketch_estimate(merged_sketch).alias(f"{col_name}_{days}d")

    daily_sketches = (
        transactions.dropna(subset="event_time")
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("transactions"),
            build_sketch("user_id").alias("users"),
            build_sketch("device_fingerprint").alias("devices"),
        )
    )
    daily_count = F.max(within_days("transactions", 1)).alias("transactions")
    user_counts = (estimate_distinct("users", days) for days in (1, 7, 30))
    return aggregate_trailing_days(
        daily_sketches, 30, daily_count, *user_counts, estimate_distinct("devices", 30)
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate amount quantiles and the maximum per transaction type and currency."""
    group_keys = ("transaction_type", "currency")
    amounts = transactions.select(
        *group_keys, finite("amount").alias("amount")
    ).dropna()
    summaries = amounts.groupBy(*group_keys).agg(
        F.count("*").alias("transactions"),
        F.max("amount").alias("max_amount"),
        F.percentile_approx(
            "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("levels"),
    )
    quantile_cols = {
        name: F.col("levels")[index] for index, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_cols).drop("levels")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users and devices for each day of the transaction history.

    Returns one row per event day, to track the user base without an exact distinct count.
    """
    return estimate_active_users(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles over the transaction history to help set rule thresholds.

    Returns one row per transaction type and currency.
    """
    return estimate_amount_quantiles(read_transactions(spark, data_dir))
