"""Behaviour profiles, built from the transaction history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.money import cent_aggregates, cents, stddev_amount, mean_amount
from riskgate.functions.times import DAY, utc_day
from riskgate.operators.arrivals import arrival_range
from riskgate.operators.selection import top_per_group
from riskgate.session import new_scratch_path
from riskgate.sources.tables import read_transactions, write_table

TOP_CATEGORY_COUNT = 3
REFUND_TYPE = "CASH_OUT"
REFUND_WINDOW = 30 * DAY


def build_profiles(
    transactions: DataFrame, refund_type: str = REFUND_TYPE
) -> DataFrame:
    """Build one profile per user as of the latest arrival, in the ``stored_profiles`` schema."""
    _, as_of = arrival_range(transactions)
    created_at = F.timestamp_micros(F.lit(as_of))
    is_recent = F.unix_micros("event_time").between(as_of - REFUND_WINDOW + 1, as_of)
    user_transactions = transactions.dropna(subset="user_id")
    user_stats = (
        user_transactions.withColumn("cents", cents("amount"))
        .groupBy("user_id")
        .agg(
            *cent_aggregates("cents"),
            F.count("*").alias("total_transactions"),
            F.min("event_time").alias("first_seen"),
            F.count_if((F.col("transaction_type") == refund_type) & is_recent).alias(
                "refunds"
            ),
        )
    )
    categories = F.coalesce("merchant_category", F.array().cast("array<string>"))
    return user_stats.join(
        _most_frequent_values(user_transactions), "user_id", "left"
    ).select(
        "user_id",
        mean_amount().alias("avg_amount"),
        stddev_amount().alias("std_amount"),
        F.get("country", 0).alias("usual_country"),
        F.get("device_fingerprint", 0).alias("usual_device"),
        F.to_json(categories).alias("usual_categories"),
        "total_transactions",
        F.datediff(utc_day(created_at), utc_day("first_seen")).alias(
            "account_age_days"
        ),
        F.col("refunds").alias("refund_count_30d"),
        created_at.alias("created_at"),
    )


def get_top_categories(
    transactions: DataFrame, top_n: int = TOP_CATEGORY_COUNT
) -> DataFrame:
    """Return each user's most frequent merchant categories and their transaction shares."""
    keys = ["user_id", "merchant_category"]
    share = F.col("count") / F.sum("count").over(Window.partitionBy("user_id"))
    category_counts = (
        transactions.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .withColumn("share", share)
    )
    order_by = [F.desc("count"), "merchant_category"]
    top_categories = top_per_group(
        category_counts, ["user_id"], order_by, top_n, "category_rank"
    )
    transaction_count = F.col("count").alias("transactions")
    return top_categories.select(
        "user_id", "category_rank", "merchant_category", transaction_count, "share"
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all user profiles for loading, and return them with comma-separated categories.

    Returns one row per user: the behavioural baseline used to check later transactions.
    """
    profiles = build_profiles(read_transactions(spark, data_dir))
    saved_profiles = write_table(
        profiles, new_scratch_path(spark, "profiles"), "stored_profiles"
    )
    categories = F.from_json("usual_categories", "array<string>")
    return saved_profiles.withColumn("usual_categories", F.array_join(categories, ","))


def user_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's three most frequent merchant categories.

    Returns one row per user and rank; ``share`` indicates the strength of the preference.
    """
    return get_top_categories(read_transactions(spark, data_dir))


def _most_frequent_values(transactions: DataFrame) -> DataFrame:
    """Return each user's top countries, devices and categories; the lowest value breaks ties."""
    attributes = ["country", "device_fingerprint", "merchant_category"]
    unpivoted = transactions.unpivot("user_id", attributes, "trait", "value").dropna(
        subset="value"
    )
    value_counts = unpivoted.groupBy("user_id", "trait", "value").count()
    order_by = [F.desc("count"), "value"]
    top_values = top_per_group(
        value_counts, ["user_id", "trait"], order_by, TOP_CATEGORY_COUNT, "rank"
    )

    def collect_ranked_values(attribute: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("trait") == attribute, F.struct("rank", "value"))
        )
        return F.sort_array(entries)["value"].alias(attribute)

    return top_values.groupBy("user_id").agg(*map(collect_ranked_values, attributes))
