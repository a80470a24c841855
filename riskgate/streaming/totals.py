"""Streaming aggregations: running totals, hourly alert rates and frequent IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.identifiers import valid_ip_or_null
from riskgate.functions.numbers import null_to_zero, percent
from riskgate.functions.times import hour_start
from riskgate.operators.counters import increment_totals
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy, sender_score
from riskgate.sources.replay import stream_table
from riskgate.sources.store import Commit, Snapshot
from riskgate.sources.tables import read_table
from riskgate.streaming.runner import StreamJob, run_in_scratch

# With this many counters, each IP address is undercounted by less than 0.1% of all rows.
MAX_IP_COUNTERS = 1_000


def carry_totals(
    transactions: DataFrame,
    stored_counters: DataFrame,
    policy: StreamPolicy = STREAM_POLICY,
) -> StreamJob:
    """Build a job that overwrites ``totals`` with stored plus streamed counts after each batch."""
    running_totals = transactions.agg(
        F.count("*").alias("total_transactions"),
        F.count_if(policy.is_fraud(sender_score())).alias("total_frauds"),
        F.max("received_at").alias("last_update"),
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        fraud_rate = percent("total_frauds", "total_transactions").alias(
            "fraud_rate_pct"
        )
        totals = increment_totals(stored_counters, batch_df)
        commit.replace(
            "totals",
            totals.select(
                "total_transactions", "total_frauds", fraud_rate, "last_update"
            ),
        )

    return StreamJob("totals", running_totals, write_batch, output_mode="complete")


def count_by_hour(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> StreamJob:
    """Build a job that upserts updated hourly aggregates into ``hours``.

    There is no watermark, so arbitrarily late rows update their hour. State is one row per hour.
    """
    hourly_counts = (
        transactions.dropna(subset="event_time")
        .groupBy(hour_start("event_time").alias("hour_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(policy.is_fraud(sender_score())).alias("alerts"),
        )
        .withColumn("alert_rate_pct", percent("alerts", "transactions"))
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert("hours", batch_df, ["hour_start"])

    return StreamJob("hourly-rate", hourly_counts, write_batch, output_mode="update")


def track_frequent_ips(
    transactions: DataFrame, counters: int = MAX_IP_COUNTERS
) -> StreamJob:
    """Build a job that maintains a Misra-Gries summary of valid IPs and their exact row count.

    Each batch's exact counts are merged into the summary, then the count ranked ``counters + 1``
    is subtracted from every counter. This bounds each address's undercount by
    ``total_rows / (counters + 1)`` regardless of batching (Agarwal et al., "Mergeable Summaries").
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        summary = commit.read("addresses", batch_df.schema).unionByName(batch_df)
        merged = summary.groupBy("ip_address").agg(F.sum("rows").alias("rows"))
        top_ips = merged.orderBy(F.desc("rows"), "ip_address").limit(counters + 1)
        decrement = top_ips.agg(
            F.when(F.count("*") > counters, F.min("rows")).otherwise(0)
        )
        decremented = top_ips.withColumn("rows", F.col("rows") - decrement.scalar())
        commit.replace("addresses", decremented.where(F.col("rows") > 0))

        row_counts = commit.read("seen", "rows bigint").unionByName(
            batch_df.select("rows")
        )
        commit.replace(
            "seen", row_counts.agg(null_to_zero(F.sum("rows")).alias("rows"))
        )

    addresses = transactions.select(
        valid_ip_or_null().alias("ip_address"), F.lit(1).cast("long").alias("rows")
    )
    return StreamJob("frequent-addresses", addresses.dropna(), write_batch)


def frequent_addresses(
    snapshot: Snapshot, share: float = 0.005, counters: int = MAX_IP_COUNTERS
) -> DataFrame:
    """Return every IP address that accounts for at least ``share`` of the rows.

    Addresses up to ``1 / (counters + 1)`` below that share may also be included.
    """
    estimates = snapshot.read("addresses").select(
        "ip_address",
        F.col("rows").alias("estimated_rows"),
        snapshot.read("seen").scalar().alias("total_rows"),
    )
    min_share = share - 1 / (counters + 1)
    return estimates.where(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def stream_running_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored totals incremented by the streamed transactions.

    One row, overwritten after every batch, for the dashboard's headline metrics.
    """
    transactions = stream_table(spark, data_dir, "bank_transactions")
    job = carry_totals(transactions, read_table(spark, data_dir, "stored_counters"))
    return run_in_scratch(spark, job).read("totals")


def stream_hourly_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's transaction count, alert count and alert rate per UTC hour.

    One row per hour of event time, updated whenever a late transaction arrives.
    """
    job = count_by_hour(stream_table(spark, data_dir, "bank_transactions"))
    return run_in_scratch(spark, job).read("hours")


def stream_frequent_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that account for at least 0.5% of the stream.

    One row per address. Used to detect bots and proxies with a fixed-size summary.
    """
    job = track_frequent_ips(stream_table(spark, data_dir, "bank_transactions"))
    return frequent_addresses(run_in_scratch(spark, job))
