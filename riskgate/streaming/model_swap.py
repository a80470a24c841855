"""Hot-swap the model used by a running screening stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.arrivals import received_between
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy
from riskgate.scoring.forest import ForestModel
from riskgate.scoring.registry import ModelRegistry
from riskgate.scoring.training import train_forest
from riskgate.session import new_scratch_path
from riskgate.sources import messages
from riskgate.sources.replay import Inbox
from riskgate.sources.screening_tables import (
    FEEDS_BY_NUMBER,
    FeedConfig,
    to_stream_records,
)
from riskgate.sources.serving import ServingStore, make_publisher
from riskgate.sources.store import Commit, Snapshot, TableStore
from riskgate.sources.tables import read_table, read_transactions
from riskgate.streaming.runner import StreamJob, running_streams, wait_until_idle
from riskgate.streaming.screening import screen_batch


def screen_with_registry(
    stream: DataFrame,
    registry: ModelRegistry,
    policy: StreamPolicy = STREAM_POLICY,
    feeds: FeedConfig = FEEDS_BY_NUMBER,
    serving: ServingStore | None = None,
) -> StreamJob:
    """Build a screening job that scores each batch with the model active when the batch starts.

    Every history row records that model's ``model_version``. The registry must not be empty.
    """
    registry.current()

    def to_records(accepted_df: DataFrame) -> DataFrame:
        version, model = registry.current()
        records = to_stream_records(model.score(accepted_df), policy)
        return records.withColumn("model_version", F.lit(version))

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        screen_batch(commit, batch, to_records, policy, feeds)

    decoded_df = messages.decode(stream)
    return StreamJob(
        "screening", decoded_df, write_batch, on_commit=make_publisher(feeds, serving)
    )


def replay_with_swap(
    topic: DataFrame,
    history: DataFrame,
    model: ForestModel,
    swap_offset: int | None = None,
) -> Snapshot:
    """Replay a stored topic through screening, promoting a retrained forest mid-stream.

    Messages up to ``swap_offset`` (default: the midpoint of the offset range) are scored by
    ``model``. The new model is trained on the transactions received as of the last such message.
    """
    spark = topic.sparkSession
    offset = F.col("msg_offset")
    if swap_offset is None:
        swap_offset = (
            sum(bound or 0 for bound in topic.agg(F.min(offset), F.max(offset)).first())
            // 2
        )
    before_df = topic.where(offset <= swap_offset)
    after_df = topic.where(offset > swap_offset)
    (cutoff,) = before_df.agg(F.unix_micros(F.max("broker_time"))).first()
    train_df = (
        history.limit(0)
        if cutoff is None
        else history.where(received_between(None, cutoff + 1))
    )

    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    registry.promote(model)
    inbox = Inbox(spark, "topic_messages")
    store = TableStore(spark, new_scratch_path(spark, "swap"))
    with running_streams([screen_with_registry(inbox.stream(), registry)], store) as (
        query,
    ):
        inbox.deliver(before_df)
        retrained_model = train_forest(train_df)
        wait_until_idle(query)
        registry.promote(retrained_model)
        inbox.deliver(after_df)
        wait_until_idle(query)
    return store.latest()


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with the stored forest (version 1), then with a retrained one (version 2).

    One row per accepted message. The swap happens at the midpoint of the topic's offset range.
    """
    topic = read_table(spark, data_dir, "topic_messages")
    history = read_transactions(spark, data_dir)
    screened_df = replay_with_swap(
        topic, history, ForestModel.load(spark, data_dir)
    ).read("screened")
    return screened_df.select(
        F.col("arrival_no").alias("msg_offset"),
        "transaction_id",
        "model_version",
        "matched_rules",
        F.col("model_score").alias("fraud_score"),
        "is_fraud",
    )
