"""Fault injection: crash screening between two writes, restart it, and reconcile the outputs."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import utc_day
from riskgate.scoring.forest import ForestModel
from riskgate.session import new_scratch_path
from riskgate.sources.replay import build_ordered_streams
from riskgate.sources.store import Commit, Snapshot, TableStore
from riskgate.streaming.runner import StreamJob
from riskgate.streaming.screening import screen_messages


class PlannedCrash(RuntimeError):
    """Raised deliberately to test crash recovery."""


class _CrashingCommit:
    """A commit proxy that raises on an append to the given table."""

    def __init__(self, commit: Commit, table: str):
        self._commit, self._table = commit, table

    def append(self, table: str, df: DataFrame) -> DataFrame:
        if table == self._table:
            raise PlannedCrash(f"Stopping before {table} is written.")
        return self._commit.append(table, df)

    def __getattr__(self, name: str):
        return getattr(self._commit, name)


def run_until_crash(
    job: StreamJob, store: TableStore, batch_no: int, before_table: str
) -> bool:
    """Run a job and inject a failure in the given batch. Return False if the stream ends first."""

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        should_crash = batch_no == 0 or commit.has_applied(job.name, batch_no - 1)
        job.write_batch(
            _CrashingCommit(commit, before_table) if should_crash else commit, batch
        )

    try:
        replace(job, write_batch=write_batch).start(store).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedCrash.__name__ not in str(exc):
            raise
        return True
    return False


def reconcile_message_counts(snapshot: Snapshot) -> DataFrame:
    """Count the rejected, scored and alerted messages per arrival day.

    There are no duplicates if ``rejected`` and ``scored`` sum to ``distinct_offsets``.
    """

    def read_offsets(
        table: str, offset_col: str = "arrival_no", time_col: str = "arrived_at"
    ) -> DataFrame:
        df = snapshot.read(table).select(utc_day(time_col), offset_col, F.lit(table))
        return df.toDF("arrival_day", "offset", "table")

    offsets = read_offsets("quarantine", "msg_offset", "broker_time")
    offsets = offsets.union(read_offsets("screened")).union(read_offsets("alerts"))
    table = F.col("table")
    return offsets.groupBy("arrival_day").agg(
        F.count_if(table == "quarantine").alias("rejected"),
        F.count_if(table == "screened").alias("scored"),
        F.count_if(table == "alerts").alias("alerts"),
        F.count_distinct(F.when(table != "alerts", F.col("offset"))).alias(
            "distinct_offsets"
        ),
    )


def stream_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the second batch between its history and alert writes, then restart and reconcile.

    One row per arrival day, with counts showing that recovery neither lost nor duplicated messages.
    """
    model = ForestModel.load(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "drill"))
    streams = build_ordered_streams(
        spark, data_dir, "topic_messages", "msg_offset", min_batches=3
    )
    for index, stream in enumerate(streams):
        job = screen_messages(stream, model)
        if index == 1:
            run_until_crash(job, store, batch_no=1, before_table="alerts")
        job.catch_up(store)
    # Restart once more before reconciling. With no new messages, this must be a no-op.
    return reconcile_message_counts(job.catch_up(store))
