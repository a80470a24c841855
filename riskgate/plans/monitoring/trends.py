"""Alert volumes and rates over the full transaction history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.literals import count_at_most
from riskgate.functions.numbers import finite, null_to_zero, percent
from riskgate.functions.times import DAY, hour_start, time_bucket, utc_day, utc_hour
from riskgate.operators.running import with_running_aggregates, sum_before
from riskgate.operators.trailing import aggregate_trailing_days, within_days
from riskgate.operators.verdicts import (
    STREAM_POLICY,
    Policy,
    apply_policy,
    build_alerts,
    sender_score,
)
from riskgate.plans.monitoring.panels import type_breakdown
from riskgate.sources.feeds import read_alerts
from riskgate.sources.tables import literal_rows, read_table, read_transactions

WEEK_DAYS = 7
SPIKE_MIN_ALERTS = 3
SPIKE_FACTOR = 3

# Maximum number of reset timestamps to inline as literals; above this, fall back to a sort.
MAX_INLINE_RESETS = 10_000


def with_verdict(transactions: DataFrame, policy: Policy = STREAM_POLICY) -> DataFrame:
    """Add the policy verdict, based on the rules and the sender-provided score."""
    return apply_policy(transactions, policy, sender_score())


def compute_totals_per_run(
    verdicts: DataFrame, resets: DataFrame, max_inline: int = MAX_INLINE_RESETS
) -> DataFrame:
    """Aggregate totals for each interval between counter resets; run 0 precedes the first reset."""
    reset_events = resets.distinct().select(
        F.unix_micros("reset_at").alias("at"), F.col("reset_at").alias("started_at")
    )
    arrival_events = verdicts.select(
        F.unix_micros("received_at").alias("at"), "seq", "received_at", "is_fraud"
    )
    events = reset_events.unionByName(arrival_events, allowMissingColumns=True)

    reset_times = sorted(
        row.at for row in reset_events.select("at").take(max_inline + 1)
    )
    if len(reset_times) <= max_inline:
        events = events.withColumn(
            "run_no", count_at_most(reset_times, "bigint", F.col("at"))
        )
    else:
        is_reset = F.isnotnull("started_at").cast("int")
        keyed_events = events.withColumns(
            {"is_arrival": 1 - is_reset, "seq": null_to_zero("seq")}
        )
        events = with_running_aggregates(
            keyed_events,
            [],
            ["at", "is_arrival", "seq"],
            {"past": sum_before(is_reset)},
        )
        events = events.withColumn("run_no", (F.col("past") + is_reset).cast("int"))

    first_run = literal_rows(verdicts.sparkSession, F.lit(0).alias("run_no"))
    transaction_count = F.count("received_at")
    fraud_count = F.count_if("is_fraud")
    by_run = first_run.unionByName(events, allowMissingColumns=True).groupBy("run_no")
    return by_run.agg(
        F.max("started_at").alias("started_at"),
        transaction_count.alias("total_transactions"),
        fraud_count.alias("total_frauds"),
        percent(fraud_count, transaction_count).alias("fraud_rate_pct"),
        F.max("received_at").alias("last_update"),
    ).withColumn(
        "is_current", F.col("run_no") == reset_events.agg(F.count("*")).scalar()
    )


def compute_daily_kpis(verdicts: DataFrame) -> DataFrame:
    """Compute KPIs for each event day, including the trailing seven-day alert rate."""
    is_alert = F.col("is_fraud")
    daily = (
        verdicts.dropna(subset="event_time")
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_alert).alias("alerts"),
            F.count_distinct(F.when(is_alert, F.col("user_id"))).alias("alerted_users"),
            percent(F.count_if(is_alert), F.count("*")).alias("alert_rate_pct"),
            null_to_zero(F.avg(F.when(is_alert, finite("input_score")))).alias(
                "mean_alert_score"
            ),
        )
    )
    daily_metrics = [
        F.max(within_days(name, 1)).alias(name)
        for name in daily.drop("event_day").columns
    ]
    weekly_sums = (
        F.sum(within_days(name, WEEK_DAYS)) for name in ("alerts", "transactions")
    )
    return aggregate_trailing_days(
        daily, WEEK_DAYS, *daily_metrics, percent(*weekly_sums).alias("week_rate_pct")
    )


def build_rate_cube(verdicts: DataFrame) -> DataFrame:
    """Build a cube of alert rate and alerted amount by country, transaction type and category.

    Rows are pre-aggregated at the finest grain, so the cube's 8x expansion applies only to groups.
    """
    dimensions = ("country", "transaction_type", "merchant_category")
    pre_aggregated = verdicts.groupBy(*dimensions).agg(
        F.count("*").alias("transactions"),
        F.count_if("is_fraud").alias("alerts"),
        F.sum(F.when(F.col("is_fraud"), finite("amount"))).alias("alerted_amount"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("transactions").alias("transactions"),
        F.sum("alerts").alias("alerts"),
        percent(F.sum("alerts"), F.sum("transactions")).alias("alert_rate_pct"),
        null_to_zero(F.sum("alerted_amount")).alias("alerted_amount"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def detect_hourly_spikes(alerts: DataFrame) -> DataFrame:
    """Count hourly alerts by type and flag spikes against the same hour of the prior seven days."""
    hourly = (
        alerts.dropna(subset=["fraud_type", "event_time"])
        .groupBy("fraud_type", hour_start("event_time").alias("hour_start"))
        .agg(F.count("*").alias("alerts"))
    )
    prior_week_window = (
        Window.partitionBy("fraud_type", utc_hour("hour_start"))
        .orderBy(time_bucket("hour_start", DAY))
        .rangeBetween(-WEEK_DAYS, -1)
    )
    count = F.col("alerts")
    prior_count = F.col("prior_alerts")
    return hourly.withColumn(
        "prior_alerts", null_to_zero(F.sum(count).over(prior_week_window))
    ).withColumns(
        {
            "baseline": prior_count / WEEK_DAYS,
            "is_spike": (count >= SPIKE_MIN_ALERTS)
            & (count * WEEK_DAYS > prior_count * SPIKE_FACTOR),
        }
    )


def alert_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all transactions using the rules and sender score, and count alerts by type.

    Returns one row per alert type with its display name and share, as a breakdown of the
    investigation workload.
    """
    verdicts = with_verdict(read_transactions(spark, data_dir))
    alerts = build_alerts(verdicts, STREAM_POLICY, keep=[])
    return type_breakdown(alerts, read_table(spark, data_dir, "fraud_types"))


def counters_between_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the counter totals for each interval between recorded resets.

    Returns one row per interval, since each reset clears the previous totals.
    """
    verdicts = with_verdict(read_transactions(spark, data_dir))
    return compute_totals_per_run(
        verdicts, read_table(spark, data_dir, "counter_resets")
    )


def daily_alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily alert KPIs over the transaction history.

    Returns one row per event day, with a trailing weekly rate to smooth day-of-week effects.
    """
    return compute_daily_kpis(with_verdict(read_transactions(spark, data_dir)))


def alert_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical alert rates by country, transaction type and merchant category.

    Returns one row per group and subtotal, for drilling down into alert sources. ``rolled_up``
    distinguishes subtotals from null dimension values.
    """
    return build_rate_cube(with_verdict(read_transactions(spark, data_dir)))


def alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly alerts in the stored feed and flag unusually high volumes.

    Returns one row per alert type and hour. A spike suggests an attack or a faulty sender.
    """
    return detect_hourly_spikes(
        read_alerts(spark, data_dir, "fraud_type", "event_time")
    )
