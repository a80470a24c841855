"""Links between users and their devices or IP addresses.

Users are linked through shared identifiers rather than pairwise, so the number of links grows
linearly, not quadratically, with an identifier's user count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.identifiers import valid_ip_or_null, valid_device_or_null
from riskgate.operators.skew import skew_join
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions


def aggregate_identifier_usage(transactions: DataFrame) -> DataFrame:
    """Aggregate usage statistics per user and identifier; ``kind`` is ``device`` or ``ip``."""
    identifier_cols = [
        valid_device_or_null().alias("device"),
        valid_ip_or_null().alias("ip"),
    ]
    return (
        transactions.dropna(subset="user_id")
        .unpivot(
            ["user_id", "event_time", "label_is_fraud"],
            identifier_cols,
            "kind",
            "identifier_text",
        )
        .dropna(subset="identifier_text")
        .groupBy("kind", "identifier_text", "user_id")
        .agg(
            F.count("*").alias("transactions"),
            F.bool_or("label_is_fraud").alias("has_fraud"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def find_shared_identifiers(transactions: DataFrame) -> DataFrame:
    """Return devices and IP addresses that have multiple users, with usage and fraud counts."""
    by_identifier = aggregate_identifier_usage(transactions).groupBy(
        "kind", "identifier_text"
    )
    return by_identifier.agg(
        F.count("*").alias("user_count"),
        F.sum("transactions").alias("transactions"),
        F.count_if("has_fraud").alias("fraud_users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).where(F.col("user_count") > 1)


def build_device_links(transactions: DataFrame) -> DataFrame:
    """Return distinct (user, valid device) pairs as the graph columns ``node`` and ``via``."""
    pairs = transactions.select("user_id", valid_device_or_null()).toDF("node", "via")
    return materialize(pairs.dropna().distinct())


def with_identifier_user_stats(
    links: DataFrame, identifier_cols: list[str]
) -> DataFrame:
    """Add each identifier's user count and minimum user ID. ``links`` must be deduplicated."""
    user_stats = links.groupBy(*identifier_cols).agg(
        F.count("*").alias("sharers"), F.min("user_id").alias("first_user")
    )
    return skew_join(links, user_stats, identifier_cols, "user_id")


def compute_user_fraud_rates(transactions: DataFrame) -> DataFrame:
    """Compute each user's share of fraud-labelled rows (``own_risk``) and ``has_fraud`` flag."""
    fraud_count = F.count_if("label_is_fraud")
    by_user = transactions.dropna(subset="user_id").groupBy("user_id")
    return by_user.agg(
        (fraud_count / F.count("*")).alias("own_risk"),
        (fraud_count > 0).alias("has_fraud"),
    )


def label_components(
    members: DataFrame, transactions: DataFrame, prefix: str
) -> DataFrame:
    """Add the component's ID (minimum user ID), size and ``fraud_users`` count to each member."""
    fraud_flags = compute_user_fraud_rates(transactions).select(
        F.col("user_id").alias("node"), "has_fraud"
    )
    by_component = members.join(fraud_flags, "node").groupBy("component")
    component_stats = by_component.agg(
        F.min("node").alias(f"{prefix}_id"),
        F.count("*").alias(f"{prefix}_size"),
        F.count_if("has_fraud").alias("fraud_users"),
    )
    enriched = skew_join(members, component_stats, ["component"], "node")
    return enriched.drop("component").withColumnRenamed("node", "user_id")


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all devices and IP addresses shared by multiple users in the transaction history.

    Returns one row per identifier with its fraud user count, as candidates for a blocklist.
    """
    return find_shared_identifiers(read_transactions(spark, data_dir))
