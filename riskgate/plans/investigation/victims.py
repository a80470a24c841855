"""Fraud victim analysis: detection delay and common points of purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite, null_to_false, null_to_zero
from riskgate.functions.times import DAY, micros_between, week_start
from riskgate.operators.skew import skew_join
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy, sender_score
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions

# Stolen card details are assumed to be used within this window.
MISUSE_WINDOW = 14 * DAY
MIN_VICTIMS = 3


def losses_before_detection(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Aggregate each victim's fraudulent transactions that arrived before the first detected one.

    Blocking the account at that alert would have prevented the rest. If none raised an alert,
    ``detected_at`` is null and all of them count as losses.
    """
    frauds = transactions.where("label_is_fraud").dropna(subset="user_id")
    detected = frauds.where(policy.is_fraud(sender_score()))
    first_detections = detected.groupBy("user_id").agg(
        F.min("seq").alias("first_caught")
    )
    seq = F.col("seq")
    first_detected_seq = F.col("first_caught")
    is_loss = ~null_to_false(seq >= first_detected_seq)
    return (
        skew_join(frauds, first_detections, ["user_id"], "seq", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("frauds"),
            F.min_by("received_at", seq).alias("first_fraud_at"),
            F.min(F.when(seq == first_detected_seq, F.col("received_at"))).alias(
                "detected_at"
            ),
            F.count_if(is_loss).alias("frauds_lost"),
            null_to_zero(F.sum(F.when(is_loss, finite("amount")))).alias("amount_lost"),
        )
    )


def find_suspect_outlets(
    transactions: DataFrame, window: int = MISUSE_WINDOW, min_victims: int = MIN_VICTIMS
) -> DataFrame:
    """Find outlets whose customers were first defrauded within ``window`` of a purchase.

    An outlet is a combination of week, country and merchant category. Only purchases before a
    user's first fraud count. ``lift`` is the outlet's victim rate relative to all outlets in the
    same week; a high value suggests a point of compromise.
    """
    outlet_keys = ["week_start", "country", "merchant_category"]
    valid_df = transactions.dropna(subset=["user_id", "event_time"])
    frauds_by_user = valid_df.where("label_is_fraud").groupBy("user_id")
    victims = frauds_by_user.agg(F.min("event_time").alias("defrauded_at"))
    purchases = valid_df.withColumn("week_start", week_start("event_time")).dropna(
        subset=outlet_keys
    )
    time_to_fraud = micros_between("event_time", "defrauded_at")
    outlet_counts = materialize(
        skew_join(purchases, victims, ["user_id"], "seq", "left")
        .where(~null_to_false(time_to_fraud <= 0))
        .groupBy(*outlet_keys, "user_id")
        .agg(F.bool_or(time_to_fraud <= window).alias("is_victim"))
        .groupBy(*outlet_keys)
        .agg(F.count("*").alias("customers"), F.count_if("is_victim").alias("victims"))
    )
    baseline_rate = F.sum("victims") / F.sum("customers")
    weekly_baselines = outlet_counts.groupBy("week_start").agg(
        baseline_rate.alias("usual")
    )
    lift = F.col("victims") / F.col("customers") / F.col("usual")
    suspect_outlets = outlet_counts.where(F.col("victims") >= min_victims).join(
        weekly_baselines, "week_start"
    )
    return suspect_outlets.withColumn("lift", lift).drop("usual")


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each victim's fraud losses before first detection, across the transaction history.

    Returns one row per victim. This evaluates screening by unprevented losses rather than by row
    counts.
    """
    return losses_before_detection(read_transactions(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where multiple victims made purchases in the two weeks before their first fraud.

    Returns one row per week, country and category, as leads on where card details were stolen.
    """
    return find_suspect_outlets(read_transactions(spark, data_dir))
