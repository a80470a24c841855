"""Checks for upstream sender errors: malformed messages and conflicting duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite, null_to_zero
from riskgate.functions.times import utc_day
from riskgate.operators.skew import broadcast_or_skew_join
from riskgate.operators.verdicts import STREAM_POLICY, Policy, sender_score
from riskgate.schemas import TRANSACTION_FIELDS
from riskgate.sources import messages
from riskgate.sources.tables import read_messages, read_transactions

CONTENT_FIELDS = [name for name in TRANSACTION_FIELDS if name != "transaction_id"]


def count_daily_message_errors(raw_messages: DataFrame) -> DataFrame:
    """Count each arrival day's messages by status, along with missing or incorrect message keys.

    The broker only guarantees ordering within a key, so a message with no key (``keyless``) or a
    key other than its user ID (``misrouted``) can arrive out of order for that user.
    """
    decoded = messages.decode(raw_messages.withColumn("size", F.length("msg_value")))
    status, key = F.col("status"), F.col("msg_key")
    return decoded.groupBy(utc_day("broker_time").alias("arrival_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(status == messages.STATUS_OK).alias("accepted"),
        *(
            F.count_if(status == error).alias(error)
            for error in messages.ERROR_STATUSES
        ),
        F.count_if(key.isNull()).alias("keyless"),
        F.count_if(key != F.col("user_id").cast("binary")).alias("misrouted"),
        null_to_zero(F.sum("size")).alias("total_bytes"),
    )


def find_conflicting_deliveries(
    transactions: DataFrame, policy: Policy = STREAM_POLICY
) -> DataFrame:
    """Find conflicting deliveries, reporting the changed fields and whether the verdict changed.

    Detection shuffles only IDs and content hashes. Full rows are compared just for the few
    transactions that conflict.
    """
    with_id = transactions.dropna(subset="transaction_id")
    content_hash = F.xxhash64(*CONTENT_FIELDS, *map(F.isnull, CONTENT_FIELDS))
    conflict_flags = with_id.groupBy("transaction_id").agg(
        _has_multiple_values(content_hash).alias("varies")
    )
    conflicting_ids = conflict_flags.where("varies").drop("varies")
    changed_fields = (
        F.when(_has_multiple_values(F.col(name)), name) for name in CONTENT_FIELDS
    )
    return (
        broadcast_or_skew_join(with_id, conflicting_ids, ["transaction_id"], "seq")
        .withColumn("is_fraud", policy.is_fraud(sender_score()))
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.min(finite("amount")).alias("lowest_amount"),
            F.max(finite("amount")).alias("highest_amount"),
            _has_multiple_values(F.col("is_fraud")).alias("verdict_changed"),
        )
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted, malformed and incorrectly keyed message counts for the stored topic.

    Returns one row per arrival day, to help detect when a sender starts failing.
    """
    return count_daily_message_errors(read_messages(spark, data_dir))


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical transactions that were redelivered with different content.

    Returns one row per transaction ID. A changed verdict means the screening result depends on
    which delivery is used.
    """
    return find_conflicting_deliveries(read_transactions(spark, data_dir))


def _has_multiple_values(column: Column) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    non_null_count = F.count(column)
    return (non_null_count > 0) & (
        (non_null_count < F.count("*")) | (F.min(column) != F.max(column))
    )
