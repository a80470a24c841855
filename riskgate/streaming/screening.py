"""Streaming path: decode the topic, apply rules and model, and write history, feeds and totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.verdicts import (
    SCORE_THRESHOLD,
    STREAM_POLICY,
    StreamPolicy,
    apply_policy,
    build_alerts,
    sender_score,
)
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.session import new_scratch_path
from riskgate.sources import messages
from riskgate.sources.replay import stream_table
from riskgate.sources.screening_tables import (
    FEEDS_BY_NUMBER,
    FEEDS_BY_TIME,
    FeedConfig,
    write_screening_results,
    to_stream_records,
)
from riskgate.sources.serving import FolderServingStore, ServingStore, make_publisher
from riskgate.sources.store import Commit, Snapshot
from riskgate.sources.tables import table_path
from riskgate.sources.topics import KafkaTopic, Topic, open_topic
from riskgate.streaming.runner import StreamJob, cached, run_in_scratch


def screen_topic(
    spark: SparkSession,
    topic: str,
    output_dir: str,
    model_dir: str,
    threshold: float = SCORE_THRESHOLD,
    serving: ServingStore | None = None,
    feeds: FeedConfig | None = None,
    every: str | None = None,
) -> Snapshot:
    """Screen a Kafka or directory-backed topic into a store, resuming from the store's checkpoint.

    Unlike the direct path, this fails fast if the model is missing: ``ModelUnavailable`` is raised
    before anything is read or written.
    """
    model = ForestModel.load(spark, model_dir)
    source = open_topic(topic)
    feeds = feeds or get_feed_config(source)
    job = screen_messages(
        source.stream(spark), model, StreamPolicy(threshold), feeds, serving
    )
    return job.run(output_dir, every)


def get_feed_config(source: Topic) -> FeedConfig:
    """Return the feed config that matches the topic's arrival order."""
    return FEEDS_BY_TIME if isinstance(source, KafkaTopic) else FEEDS_BY_NUMBER


def screen_messages(
    stream: DataFrame,
    scorer: Scorer,
    policy: StreamPolicy = STREAM_POLICY,
    feeds: FeedConfig = FEEDS_BY_NUMBER,
    serving: ServingStore | None = None,
) -> StreamJob:
    """Build a screening job for the given message stream and scorer.

    The job writes the screening tables and ``quarantine``, and publishes each batch to ``serving``.
    """

    def to_records(accepted_df: DataFrame) -> DataFrame:
        return to_stream_records(scorer.score(accepted_df), policy)

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        screen_batch(commit, batch, to_records, policy, feeds)

    decoded_df = messages.decode(stream)
    return StreamJob(
        "screening", decoded_df, write_batch, on_commit=make_publisher(feeds, serving)
    )


def screen_batch(
    commit: Commit,
    decoded_df: DataFrame,
    to_records: Callable[[DataFrame], DataFrame],
    policy: StreamPolicy,
    feeds: FeedConfig,
) -> None:
    """Screen valid messages and quarantine the rest, caching the batch to decode it only once."""
    with cached(decoded_df):
        records = to_records(messages.accepted(decoded_df))
        write_screening_results(
            commit, records, policy, feeds, rejected=messages.rejected(decoded_df)
        )


def alert_on_scored(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> StreamJob:
    """Build a job that appends to ``alerts`` from a stream of pre-scored transactions."""
    alerts = build_alerts(
        apply_policy(transactions, policy, sender_score()), policy, ["seq"]
    )
    return StreamJob(
        "alerts", alerts, lambda commit, batch: commit.append("alerts", batch)
    )


def stream_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with the stored forest, and return the scored transactions.

    One row per accepted message, with its matched rules, score and fraud flag. Each batch also
    writes alerts, recent feeds, totals and quarantined messages.
    """
    topic = table_path(data_dir, "topic_messages")
    snapshot = screen_topic(
        spark, topic, new_scratch_path(spark, "screening"), model_dir=data_dir
    )
    return snapshot.read("screened").select(
        F.col("arrival_no").alias("msg_offset"),
        "transaction_id",
        "user_id",
        "amount",
        "currency",
        "country",
        "transaction_type",
        "merchant_category",
        "matched_rules",
        F.col("model_score").alias("fraud_score"),
        "is_fraud",
        "event_time",
    )


def serving_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic into a serving directory, and return the entries of its two capped lists.

    One row per entry: the latest 200 transactions and 500 alerts, serialized as JSON for a
    dashboard.
    """
    serving = FolderServingStore(spark, new_scratch_path(spark, "serving"))
    topic = table_path(data_dir, "topic_messages")
    output_dir = new_scratch_path(spark, "screening")
    screen_topic(spark, topic, output_dir, model_dir=data_dir, serving=serving)
    entries = serving.entries().drop("source_path", "transaction_id")
    return entries.withColumnRenamed("arrival_no", "msg_offset")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions with sender-provided scores, and return the resulting alerts.

    One row per alert. Intended for senders that score their own transactions.
    """
    job = alert_on_scored(stream_table(spark, data_dir, "bank_transactions"))
    return run_in_scratch(spark, job).read("alerts")
