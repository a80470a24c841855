"""Aggregate stored alerts by user for investigation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import null_to_zero
from riskgate.functions.times import MINUTE
from riskgate.operators.selection import deduplicate_deliveries, top_per_group
from riskgate.operators.sessions import as_spans, sessionize
from riskgate.sources.feeds import read_alerts
from riskgate.sources.tables import read_table

CASE_GAP = 30 * MINUTE
USERS_PER_COUNTRY = 10


def group_alerts_into_cases(alerts: DataFrame, max_gap: int = CASE_GAP) -> DataFrame:
    """Deduplicate alerts and sessionize them into cases per user, split at gaps over ``max_gap``."""

    def collect_distinct_types(col_name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(col_name)))

    spans = as_spans(
        deduplicate_deliveries(alerts, "alert_id", "push_seq")
    ).withColumns({"alerts": F.lit(1), "types": F.array("fraud_type")})
    aggregations = {
        "alerts": F.sum,
        "types": collect_distinct_types,
        "fraud_score": F.max,
        "amount": F.sum,
    }
    return sessionize(spans, max_gap, aggregations).select(
        "user_id",
        F.col("started_at").alias("opened_at"),
        F.col("ended_at").alias("last_alert_at"),
        "alerts",
        F.array_join(F.sort_array("types"), ",").alias("alert_types"),
        F.col("fraud_score").alias("top_score"),
        null_to_zero("amount").alias("total_amount"),
    )


def rank_alerted_users(
    alerts: DataFrame, profiles: DataFrame, count: int = USERS_PER_COUNTRY
) -> DataFrame:
    """Return the top users by alert count per home country, with their most frequent alert type."""
    by_type = (
        alerts.dropna(subset="user_id")
        .groupBy("user_id", "fraud_type")
        .agg(F.count("*").alias("alerts"), F.sum("amount").alias("amount"))
    )
    type_sort_key = F.when(
        F.isnotnull("fraud_type"), F.struct(-F.col("alerts"), "fraud_type")
    )
    user_totals = by_type.groupBy("user_id").agg(
        F.sum("alerts").alias("alerts"),
        null_to_zero(F.sum("amount")).alias("total_amount"),
        F.min_by("fraud_type", type_sort_key).alias("main_type"),
    )
    home_country = F.coalesce("usual_country", F.lit("UNKNOWN"))
    with_country = user_totals.join(profiles, "user_id", "left").withColumn(
        "home_country", home_country
    )
    top_users = top_per_group(
        with_country,
        ["home_country"],
        [F.desc("alerts"), "user_id"],
        count,
        "user_rank",
    )
    return top_users.select("home_country", "user_rank", *user_totals.columns)


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build investigation cases from the full stored alert feed.

    Returns one row per session of a user's alerts, so one investigator can handle them together.
    """
    fields = (
        "alert_id",
        "user_id",
        "amount",
        "fraud_type",
        "fraud_score",
        "event_time",
    )
    return group_alerts_into_cases(read_alerts(spark, data_dir, *fields))


def most_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten users with the most stored alerts in each home country.

    Returns one row per country and rank, for the team responsible for that country. Users without
    a profile are grouped under ``UNKNOWN``.
    """
    alerts = read_alerts(spark, data_dir, "user_id", "amount", "fraud_type")
    return rank_alerted_users(alerts, read_table(spark, data_dir, "stored_profiles"))
