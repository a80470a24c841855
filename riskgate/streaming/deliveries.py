"""Deduplication and late-data handling. Both jobs require batches in ``seq`` order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import null_to_false
from riskgate.functions.times import MINUTE, SECOND, micros_between
from riskgate.operators.running import max_before, with_running_aggregates
from riskgate.sources.replay import build_ordered_streams
from riskgate.sources.store import Commit
from riskgate.streaming.runner import (
    StreamJob,
    cached,
    require_order,
    run_parts_sequentially,
)

ALLOWED_LATENESS = 10 * MINUTE


def deduplicate(transactions: DataFrame) -> StreamJob:
    """Build a job that appends the first delivery of each transaction to ``passed``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch. Instead, the state holds
    only the minimum ``seq`` per ID and never expires. Each batch contains its input rows plus the
    state for their IDs, and a row is kept if its ``seq`` matches that minimum.
    """
    first_seqs = (
        transactions.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(F.min("seq").alias("first_seq"))
        .select("first_seq")
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        with cached(batch):
            require_order(commit, batch, "seq")
            min_seqs = batch.select(F.col("first_seq").alias("seq")).dropna()
            df = batch.where(F.isnull("first_seq")).drop("first_seq")
            null_id_df = df.where(F.isnull("transaction_id"))
            commit.append(
                "passed", df.join(min_seqs, "seq", "left_semi").unionByName(null_id_df)
            )

    stream = transactions.unionByName(first_seqs, allowMissingColumns=True)
    return StreamJob(
        "deduplicate", stream, write_batch, output_mode="update", large_state=True
    )


def set_aside_late(
    transactions: DataFrame, allowed: int = ALLOWED_LATENESS
) -> StreamJob:
    """Build a job that routes each row to ``late`` or ``on_time``.

    A row is late if it is more than ``allowed`` microseconds behind stream time, the maximum event
    time of earlier rows. Unlike a watermark, stream time advances per row rather than per batch.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        prev_micros = commit.last_step("stream_time")
        prev_time = F.timestamp_micros(F.lit(prev_micros).cast("long"))
        df = with_running_aggregates(
            batch, [], ["seq"], {"stream_time": max_before("event_time")}
        )
        df = df.withColumn("stream_time", F.greatest("stream_time", prev_time))
        lag = micros_between("event_time", "stream_time")
        with cached(df):
            late_df = df.where(lag > allowed).withColumn("seconds_behind", lag / SECOND)
            commit.append("late", late_df)
            commit.append(
                "on_time", df.where(~null_to_false(lag > allowed)).drop("stream_time")
            )
            (new_micros,) = df.agg(
                F.unix_micros(F.greatest(F.max("event_time"), prev_time))
            ).first()
        if new_micros is not None:
            commit.mark("stream_time", new_micros)

    return StreamJob("late-arrivals", transactions, write_batch, ordered_by="seq")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed transactions with duplicate deliveries removed.

    One row per transaction ID, plus all null-ID rows, so totals and alerts are not double-counted.
    """
    streams = build_ordered_streams(spark, data_dir, "bank_transactions", "seq")
    deduped_df = run_parts_sequentially(deduplicate, streams).read("passed")
    return deduped_df.select(
        "seq", "transaction_id", "user_id", "amount", "currency", "event_time"
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that arrived more than ten minutes behind the stream's event time.

    One row per late delivery, so that finalized reports can be corrected.
    """
    streams = build_ordered_streams(spark, data_dir, "bank_transactions", "seq")
    late_df = run_parts_sequentially(set_aside_late, streams).read("late")
    return late_df.select(
        "seq", "transaction_id", "event_time", "stream_time", "seconds_behind"
    )
