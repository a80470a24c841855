"""One-off and continuous refreshes of the monitoring dashboard, and alert exports."""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.display import formatted
from riskgate.functions.numbers import null_to_zero, percent
from riskgate.operators.counters import read_totals
from riskgate.plans.monitoring import panels
from riskgate.plans.monitoring.panels import DEFAULT_FILTER, AlertFilter
from riskgate.session import run_concurrently, new_scratch_path
from riskgate.sources.alert_csv import read_alerts_csv, write_alerts_csv
from riskgate.sources.feeds import parse_alerts
from riskgate.sources.serving import DashboardInputs, ServingStore
from riskgate.sources.store import Snapshot, TableStore
from riskgate.sources.tables import read_table


@dataclass(frozen=True)
class StoredFeeds:
    """Dashboard source that reads the counter and feed tables from a directory."""

    data_dir: str

    def dashboard_inputs(self, spark: SparkSession) -> DashboardInputs:
        """Read the current counter, alert feed and live feed tables."""
        table_names = ("stored_counters", "alert_feed", "live_feed")
        return DashboardInputs(
            *(read_table(spark, self.data_dir, name) for name in table_names)
        )


def refresh(
    counters: DataFrame,
    alert_feed: DataFrame,
    live_feed: DataFrame,
    type_names: DataFrame,
    store: TableStore,
    alert_filter: AlertFilter = DEFAULT_FILTER,
) -> Snapshot:
    """Publish all dashboard tables in one commit and write the alert CSV to ``downloads``.

    Each feed is scanned once. The headline metrics and charts cover all alerts read, regardless
    of the filter.
    """
    with store.commit("refresh") as commit:

        def write(**tables: DataFrame) -> list[DataFrame]:
            write_tasks = (
                partial(commit.replace, name, df) for name, df in tables.items()
            )
            return run_concurrently(store.spark, write_tasks)

        alerts, live_records = write(
            alerts_read=panels.recent_alerts(alert_feed),
            live_read=panels.get_recent_live_records(live_feed),
        )
        # Both DataFrames have a row limit, so coalesce to one partition to avoid a shuffle.
        metrics = headline(
            counters, alerts.coalesce(1), live_records.coalesce(1), alert_filter
        )
        write(
            headline=metrics.withColumn("cards", cards()),
            type_breakdown=panels.type_breakdown(alerts, type_names),
            score_histogram=panels.score_histogram(alerts),
            alert_table=panels.alert_table(alerts, alert_filter),
            live_table=panels.live_table(live_records),
        )
        write_alerts_csv(
            alerts.where(alert_filter.matches()), store.root.path_of("downloads")
        )
    return store.latest()


def watch_dashboard(
    source: ServingStore | StoredFeeds,
    type_names: DataFrame,
    store: TableStore,
    alert_filter: AlertFilter = DEFAULT_FILTER,
    pause_seconds: float = 2.0,
) -> Iterator[Snapshot]:
    """Poll the source indefinitely, refreshing the dashboard and yielding each snapshot."""
    while True:
        yield refresh(
            *source.dashboard_inputs(store.spark), type_names, store, alert_filter
        )
        time.sleep(pause_seconds)


def headline(
    counters: DataFrame,
    alerts: DataFrame,
    live_records: DataFrame,
    alert_filter: AlertFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Compute the headline metrics as exactly one row, even when the inputs are empty."""
    totals = read_totals(counters)
    live_metrics = live_records.agg(F.count("*").alias("live_read"))
    alert_metrics = alerts.agg(
        F.count("*").alias("alerts_read"),
        null_to_zero(F.avg("fraud_score")).alias("mean_alert_score"),
        F.count_if(alert_filter.matches()).alias("alerts_matching"),
    )
    # Union the single-row aggregates (disjoint columns); a join or subquery would run extra jobs.
    metric_dfs = [totals, live_metrics, alert_metrics]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns)).select(
        *totals.columns,
        percent("total_frauds", "total_transactions").alias("fraud_rate_pct"),
        "alerts_read",
        "live_read",
        "mean_alert_score",
        "alerts_matching",
    )


def cards() -> Column:
    """Format the four headline metrics as a struct of display strings."""
    return F.struct(
        F.format_number("total_transactions", 0).alias("transactions"),
        F.format_number("total_frauds", 0).alias("frauds"),
        F.concat(formatted("fraud_rate_pct", ".2f"), F.lit("%")).alias("fraud_rate"),
        formatted("mean_alert_score", ".3f").alias("mean_alert_score"),
    )


def export_alerts(
    alert_feed: DataFrame, export_dir: str, alert_filter: AlertFilter = DEFAULT_FILTER
) -> str:
    """Export all stored alerts matching the filter to CSV and return the new directory path."""
    return write_alerts_csv(
        parse_alerts(alert_feed).where(alert_filter.matches()), export_dir
    )


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the stored counters and feeds, and return its headline metrics.

    The result is a single row with the totals and the metrics for the most recent feed records.
    The charts, tables and CSV download are written alongside it.
    """
    inputs = *StoredFeeds(data_dir).dashboard_inputs(spark), read_table(
        spark, data_dir, "fraud_types"
    )
    snapshot = refresh(*inputs, TableStore(spark, new_scratch_path(spark, "dashboard")))
    return snapshot.read("headline").drop("cards")


def alert_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored alerts matching the default filter and read the CSV files back.

    Returns one row per exported alert, exactly as investigators will see it.
    """
    alert_feed = read_table(spark, data_dir, "alert_feed")
    return read_alerts_csv(
        spark, export_alerts(alert_feed, new_scratch_path(spark, "exports"))
    )
