"""Output tables written by both screening paths.

=================  ==========================================================================
``screened``       every live record, with its matched rules and unrounded ``model_score``
``alerts``         one record per flagged transaction
``recent_live``    the latest live records
``recent_alerts``  the latest alerts
``counters``       the running totals, using the ``stored_counters`` schema
``quarantine``     the stream path's rejected messages, with their status and raw bytes
=================  ==========================================================================
"""

import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from riskgate.functions.numbers import nan_to_null
from riskgate.operators import counters
from riskgate.operators.verdicts import (
    DirectPolicy,
    Policy,
    StreamPolicy,
    apply_policy,
    build_alerts,
)
from riskgate.schemas import LIVE_FIELDS, STREAM_LIVE_FIELDS
from riskgate.session import run_concurrently
from riskgate.sources.store import Commit
from riskgate.sources.tables import table_schema

ARRIVAL_COLUMNS = ["source_path", "arrival_no", "arrived_at"]


@dataclass(frozen=True)
class FeedConfig:
    """Size limits and sort columns for the live and alert feeds."""

    live_size: int = 200
    alert_size: int = 500
    order: tuple[str, ...] = ("arrival_no",)

    def newest_first(self) -> list[Column]:
        """Return the sort expressions that order a feed from newest to oldest."""
        return [F.desc(name) for name in self.order]


# Arrival numbers only order a single source. Across paths or broker partitions, sort by time.
FEEDS_BY_NUMBER = FeedConfig()
FEEDS_BY_TIME = FeedConfig(order=("arrived_at", "source_path", "arrival_no"))


def to_stream_records(scored_df: DataFrame, policy: StreamPolicy) -> DataFrame:
    """Convert scored topic messages to history rows with null coordinates, IP and device."""
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in LIVE_FIELDS.items()
        if name not in STREAM_LIVE_FIELDS
    }
    df = scored_df.withColumn("latency_ms", F.lit(0.0))
    return _to_history_rows(df, policy, "msg_offset", "broker_time").withColumns(
        null_cols
    )


def to_direct_records(scored_df: DataFrame, policy: DirectPolicy) -> DataFrame:
    """Convert scored direct-path transactions to history rows, replacing NaN with null."""
    double_cols = {
        c: nan_to_null(c) for c, dtype in LIVE_FIELDS.items() if dtype == "double"
    }
    return _to_history_rows(scored_df, policy, "seq", "received_at").withColumns(
        double_cols
    )


def write_screening_results(
    commit: Commit,
    records_df: DataFrame,
    policy: Policy,
    feeds: FeedConfig,
    rejected: DataFrame | None = None,
) -> None:
    """Append history rows and update the alerts, feeds and totals to match.

    The rows are computed once and counted during the write. Alerts and feeds are derived from the
    stored rows, so they stay consistent with them across retries.
    """
    started_micros = time.time_ns() // 1000
    counted_df, batch_counts = commit.once(
        "tally", partial(counters.with_tally, records_df)
    )
    screened = commit.append("screened", counted_df)

    def update_feed(table: str, new_df: DataFrame, max_rows: int) -> None:
        feed_df = commit.read(table, new_df.schema).unionByName(
            new_df, allowMissingColumns=True
        )
        commit.replace(table, feed_df.orderBy(*feeds.newest_first()).limit(max_rows))

    def write_alerts_and_feeds() -> None:
        source_cols = [*ARRIVAL_COLUMNS, "transaction_id"]
        alerts = commit.append(
            "alerts", build_alerts(screened, policy, source_cols, started_micros)
        )
        live_df, flagged_df = commit.once(
            "cut-off", partial(_feed_candidates, screened, alerts, feeds)
        )
        update_live_feed = partial(update_feed, "recent_live", live_df, feeds.live_size)
        update_alert_feed = partial(
            update_feed, "recent_alerts", flagged_df, feeds.alert_size
        )
        run_concurrently(commit.spark, [update_live_feed, update_alert_feed])

    def write_totals() -> None:
        stored_df = commit.read("counters", table_schema("stored_counters"))
        commit.replace("counters", counters.advance(stored_df, batch_counts))

    def write_quarantine() -> None:
        if rejected is not None:
            commit.append("quarantine", rejected)

    run_concurrently(
        commit.spark, [write_alerts_and_feeds, write_totals, write_quarantine]
    )


def _feed_candidates(
    screened: DataFrame, alerts: DataFrame, feeds: FeedConfig
) -> tuple[DataFrame, DataFrame]:
    """Filter a batch's records and alerts to feed candidates, so scans can skip older rows.

    Every alert is also a screened record. If the latest alerts alone can fill the live feed, their
    cutoff applies to both feeds, which avoids an extra pass over the screened records.
    """
    sort_col = feeds.order[0]
    is_recent, alert_count = _build_top_n_filter(alerts, sort_col, feeds.alert_size)
    flagged_df = alerts.where(is_recent)
    if alert_count < feeds.live_size:
        is_recent, _ = _build_top_n_filter(screened, sort_col, feeds.live_size)
    return screened.where(is_recent), flagged_df


def _build_top_n_filter(df: DataFrame, sort_col: str, n: int) -> tuple[Column, int]:
    """Return a predicate for a column's top ``n`` values and the number found (at most ``n``)."""
    # Collect timestamps as epoch microseconds to avoid time zone conversion.
    is_timestamp = isinstance(df.schema[sort_col].dataType, TimestampType)
    value = F.unix_micros(sort_col) if is_timestamp else F.col(sort_col)
    top_n_df = df.select(sort_col).orderBy(F.desc(sort_col)).limit(n)
    min_value, count = top_n_df.agg(F.min(value), F.count(value)).first()
    cutoff = (
        F.timestamp_micros(F.lit(min_value).cast("long"))
        if is_timestamp
        else F.lit(min_value)
    )
    return F.col(sort_col) >= cutoff, count


def _to_history_rows(
    scored_df: DataFrame, policy: Policy, seq_col: str, time_col: str
) -> DataFrame:
    return apply_policy(scored_df, policy, F.col("model_score")).select(
        F.lit(policy.path).alias("source_path"),
        F.col(seq_col).alias("arrival_no"),
        F.col(time_col).alias("arrived_at"),
        *LIVE_FIELDS,
        policy.rules.all_matches().alias("matched_rules"),
        "model_score",
    )
