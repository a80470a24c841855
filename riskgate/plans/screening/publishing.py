"""Publishing scored transactions to the topic consumed by the stream path."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.verdicts import round_score
from riskgate.scoring.forest import Scorer, load_or_rules_only
from riskgate.session import new_scratch_path
from riskgate.sources import messages
from riskgate.sources.tables import read_transactions
from riskgate.sources.topics import FolderTopic, open_topic

logger = logging.getLogger(__name__)


def publish_transactions(
    transactions: DataFrame,
    destination: str,
    model_dir: str,
    ledger_dir: str | None = None,
) -> int:
    """Publish one message per row, in arrival order per user, and return the message count.

    The destination is a directory or a broker topic. A directory always skips rows already
    published; a broker topic needs ``ledger_dir`` to do so. If no model is available, warn and
    score every row 0.
    """
    scorer = load_or_rules_only(transactions.sparkSession, model_dir)
    topic = open_topic(destination, ledger_dir)
    published_count = topic.publish(transactions, lambda df: to_messages(df, scorer))
    logger.info("Published %d messages to %s.", published_count, destination)
    return published_count


def to_messages(transactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Encode transactions as messages that include the sender's labels and the model score."""
    fraud_cols = {
        "is_fraud": F.col("label_is_fraud"),
        "fraud_type": F.col("label_fraud_type"),
        "fraud_score": round_score("model_score"),
    }
    return messages.encode(scorer.score(transactions).withColumns(fraud_cols)).select(
        F.col("seq").alias("msg_offset"),
        "msg_key",
        "msg_value",
        F.col("received_at").alias("broker_time"),
    )


def publish_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all transactions to a directory and read the messages back.

    Returns one row per message in the stream path's input format, with selected payload fields.
    """
    destination = new_scratch_path(spark, "topic")
    publish_transactions(
        read_transactions(spark, data_dir), destination, model_dir=data_dir
    )
    published = (
        FolderTopic(destination)
        .read(spark)
        .select(
            F.col("msg_offset").alias("seq"),
            F.col("msg_key").cast("string"),
            F.col("msg_value").cast("string"),
        )
    )
    payload_schema = (
        "transaction_id string, amount double, timestamp string, "
        "is_fraud boolean, fraud_type string, fraud_score double"
    )
    parsed = published.withColumn("fields", F.from_json("msg_value", payload_schema))
    return parsed.select(*published.columns, "fields.*").withColumnRenamed(
        "timestamp", "wire_time"
    )
