"""The direct path: screening of typed transactions, where the sender's label overrides rules."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import parse_iso_time, utc_day
from riskgate.operators.arrivals import split_into_loads
from riskgate.operators.counters import read_totals
from riskgate.operators.verdicts import (
    DIRECT_POLICY,
    MODEL_ALERT,
    NO_ALERT,
    SCORE_THRESHOLD,
    DirectPolicy,
    apply_policy,
    build_alerts,
    sender_score,
)
from riskgate.schemas import LIVE_FIELDS
from riskgate.scoring.forest import Scorer, load_or_rules_only
from riskgate.session import new_scratch_path
from riskgate.sources.replay import Inbox, stream_files
from riskgate.sources.screening_tables import (
    FEEDS_BY_NUMBER,
    FeedConfig,
    to_direct_records,
    write_screening_results,
)
from riskgate.sources.serving import (
    ALERT_LIST,
    FolderServingStore,
    ServingStore,
    make_publisher,
)
from riskgate.sources.store import Commit, Snapshot, TableStore
from riskgate.sources.tables import read_transactions, table_path
from riskgate.streaming.runner import StreamJob, running_streams, wait_until_idle


def screen_table(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model_dir: str,
    threshold: float = SCORE_THRESHOLD,
    serving: ServingStore | None = None,
    feeds: FeedConfig = FEEDS_BY_NUMBER,
    trigger_interval: str | None = None,
) -> Snapshot:
    """Screen each file of a transaction table exactly once, regardless of its ``seq`` values.

    Each run processes the files added since the last run, and keeps polling if ``trigger_interval``
    is set. If no model is available, warn and score every row 0.
    """
    stream = stream_files(spark, input_path, "bank_transactions", spread=True)
    scorer = load_or_rules_only(spark, model_dir)
    policy = DirectPolicy(threshold)
    return screen_transactions(stream, scorer, policy, feeds, serving).run(
        output_dir, trigger_interval
    )


def screen_transactions(
    stream: DataFrame,
    scorer: Scorer,
    policy: DirectPolicy = DIRECT_POLICY,
    feeds: FeedConfig = FEEDS_BY_NUMBER,
    serving: ServingStore | None = None,
) -> StreamJob:
    """Build the streaming job that writes the screening tables and publishes each micro-batch."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        write_screening_results(
            commit, to_direct_records(scorer.score(batch), policy), policy, feeds
        )

    return StreamJob(
        "direct-screening",
        stream,
        write_batch,
        on_commit=make_publisher(feeds, serving),
    )


def build_alerts_from_scored(
    transactions: DataFrame, policy: DirectPolicy = DIRECT_POLICY
) -> DataFrame:
    """Build direct-path alerts for transactions already scored by the sender."""
    verdicts = apply_policy(
        transactions.withColumn("arrival_no", F.col("seq")), policy, sender_score()
    )
    return build_alerts(
        verdicts, policy, ["seq"], started_micros=time.time_ns() // 1000
    )


def summarize_daily_outcomes(screened: DataFrame) -> DataFrame:
    """Compute the row count and maximum score per arrival day and alert type (or ``NONE``)."""
    alert_type = F.coalesce("fraud_type", F.lit(MODEL_ALERT))
    return screened.groupBy(
        utc_day("arrived_at").alias("arrival_day"),
        F.when(F.col("is_fraud"), alert_type).otherwise(NO_ALERT).alias("outcome"),
    ).agg(F.count("*").alias("transactions"), F.max("fraud_score").alias("top_score"))


def direct_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all transactions with the saved forest model and return the live records written.

    Returns one row per delivery, with its verdict. Alerts, recent feeds and totals are written in
    the same commit.
    """
    input_path = table_path(data_dir, "bank_transactions")
    snapshot = screen_table(
        spark, input_path, new_scratch_path(spark, "direct"), model_dir=data_dir
    )
    return snapshot.read("screened").select(
        F.col("arrival_no").alias("seq"), *LIVE_FIELDS
    )


def direct_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the direct path on two batches delivered out of order and return the served entries.

    Returns one row per entry of the two published lists, with the list total and last update time.
    """
    work_dir = new_scratch_path(spark, "direct-service")
    inbox = Inbox(spark, "bank_transactions")
    serving = FolderServingStore(spark, f"{work_dir}/serving")
    job = screen_transactions(
        inbox.stream(), load_or_rules_only(spark, data_dir), serving=serving
    )
    with running_streams([job], TableStore(spark, f"{work_dir}/screening")) as (query,):
        for batch in reversed(
            split_into_loads(read_transactions(spark, data_dir), "seq", 2)
        ):
            inbox.deliver(batch)
            wait_until_idle(query)

    totals = read_totals(serving.dashboard_inputs(spark).counters).first()
    list_total = F.when(F.col("list_name") == ALERT_LIST, totals.total_frauds)
    return serving.entries().select(
        "list_name",
        "list_index",
        F.col("arrival_no").alias("seq"),
        "transaction_id",
        "fraud_type",
        "fraud_score",
        "is_fraud",
        "payload",
        list_total.otherwise(totals.total_transactions)
        .cast("long")
        .alias("list_total"),
        parse_iso_time(F.lit(totals.last_update)).alias("last_update"),
    )


def rules_only_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen with no model in the model directory and summarize the daily outcomes.

    Returns one row per arrival day and outcome, showing what the service still detects while the
    model is unavailable.
    """
    input_path = table_path(data_dir, "bank_transactions")
    work_dir = new_scratch_path(spark, "rules-only")
    snapshot = screen_table(
        spark, input_path, f"{work_dir}/output", model_dir=f"{work_dir}/no-model"
    )
    return summarize_daily_outcomes(snapshot.read("screened"))


def direct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build direct-path alerts for the full history using the sender's score.

    Returns one row per alert. Intended for senders that score their own transactions.
    """
    return build_alerts_from_scored(read_transactions(spark, data_dir))
