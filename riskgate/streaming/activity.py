"""Streaming detection of per-user bursts, sessions, amount spikes and account drains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.moments import merge_moments, aggregate_moments, sample_stddev
from riskgate.functions.numbers import finite, null_to_false, null_to_zero
from riskgate.functions.rules import STREAM_RULES, Rulebook
from riskgate.functions.times import HOUR, MINUTE, SECOND, micros_between, time_bucket
from riskgate.operators.running import moments_before, with_running_aggregates
from riskgate.operators.sessions import as_spans, sessionize
from riskgate.operators.skew import skew_join
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy, sender_score
from riskgate.sources.replay import build_ordered_streams, stream_table
from riskgate.sources.store import Commit, Snapshot
from riskgate.sources.tables import empty_frame
from riskgate.streaming.runner import (
    StreamJob,
    cached,
    run_in_scratch,
    run_parts_sequentially,
)

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_SIZE = 3
MAX_CLOCK_SKEW = HOUR

SESSION_GAP = 30 * MINUTE
SESSION_MEASURES = {"transactions": F.sum, "alerts": F.sum}

BASELINE_SCHEMA = "user_id string, baseline struct<n: long, mean: double, m2: double>"
SPIKE_MIN_HISTORY = 5
SPIKE_DEVIATIONS = 3

DRAIN_WINDOW = HOUR
DRAIN_SALTS = 8


def detect_bursts(transactions: DataFrame, size: int = BURST_SIZE) -> StreamJob:
    """Build a job that upserts ``bursts``: per-user sliding windows with at least ``size`` rows.

    Only rows whose event time is within an hour of their arrival are counted. Batches may arrive in
    any order, so a watermark cannot be used. Each batch appends partial aggregates to ``tallies``
    and re-aggregates the affected windows, filtering on their time range to enable file skipping.
    """
    is_within_skew = (
        F.abs(micros_between("event_time", "received_at")) <= MAX_CLOCK_SKEW
    )
    valid_df = transactions.where(is_within_skew & F.isnotnull("user_id"))
    window = F.window("event_time", BURST_WINDOW, BURST_SLIDE)["start"].alias(
        "window_start"
    )
    keys = ["user_id", "window_start"]
    start = F.col("window_start")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        is_first_batch = not commit.has_table("tallies")
        totals_df = batch.groupBy(keys).agg(
            F.count("*").alias("transactions"),
            null_to_zero(F.sum("amount")).alias("total_amount"),
        )
        totals_df = commit.append("tallies", totals_df)
        if not is_first_batch:
            bounds = totals_df.agg(
                F.unix_micros(F.min(start)), F.unix_micros(F.max(start))
            ).first()
            lower, upper = (
                F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds
            )
            partials_df = commit.read("tallies").where(start.between(lower, upper))
            sums = (
                F.sum(name).alias(name) for name in ("transactions", "total_amount")
            )
            totals_df = (
                partials_df.join(totals_df, keys, "left_semi").groupBy(keys).agg(*sums)
            )
        commit.upsert("bursts", totals_df.where(F.col("transactions") >= size), keys)

    amount = finite("amount").alias("amount")
    return StreamJob("bursts", valid_df.select("user_id", window, amount), write_batch)


def track_sessions(
    transactions: DataFrame,
    gap: int = SESSION_GAP,
    policy: StreamPolicy = STREAM_POLICY,
) -> StreamJob:
    """Build a job that maintains user sessions. Read them with ``get_current_sessions``.

    An arbitrarily late row may extend or merge stored sessions, so a watermark cannot be used. Each
    batch is merged with the stored sessions it could affect, and only changed sessions are written.
    Sessions are keyed by end time so that reads can skip the files of older sessions.
    """
    measures = {
        "transactions": F.lit(1).cast("long"),
        "alerts": policy.is_fraud(sender_score()).cast("long"),
    }
    spans = as_spans(transactions).withColumns(measures)
    spans = spans.select("user_id", "started_at", "ended_at", *measures)
    keys = ["user_id", "ended_at"]

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        if not commit.has_table("sessions"):
            sessions = sessionize(batch, gap, SESSION_MEASURES)
            commit.upsert(
                "sessions", sessions.withColumn("absorbed", F.lit(False)), keys
            )
            return
        stored_df = _filter_mergeable_sessions(get_current_sessions(commit), batch, gap)
        merged_df = sessionize(stored_df.unionByName(batch), gap, SESSION_MEASURES)
        stored_counts = stored_df.select(
            *keys, F.col("transactions").alias("stored_transactions")
        )
        changed_df = merged_df.join(stored_counts, keys, "full").where(
            ~F.col("transactions").eqNullSafe(F.col("stored_transactions"))
        )
        is_superseded = F.isnull("transactions").alias("absorbed")
        commit.upsert(
            "sessions", changed_df.select(*merged_df.columns, is_superseded), keys
        )

    return StreamJob("sessions", spans, write_batch)


def get_current_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the sessions that have not been merged into a longer session."""
    return snapshot.read("sessions").where(~F.col("absorbed")).drop("absorbed")


def learn_baselines(transactions: DataFrame) -> StreamJob:
    """Build a job that compares each amount with the user's history and appends to ``compared``.

    Per-user statistics are stored in the ``baselines`` table rather than in keyed state, so that a
    hot key can be processed by many tasks. Batches must arrive in ``seq`` order.
    """
    amounts = transactions.select(
        "seq", "user_id", finite("amount").alias("amount")
    ).dropna()

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        batch_stats = batch.groupBy("user_id").agg(
            aggregate_moments(F.col("amount")).alias("added")
        )
        with cached(batch), cached(batch_stats), cached(
            _read_user_baselines(commit, batch_stats)
        ) as baselines:
            df = with_running_aggregates(
                batch, ["user_id"], ["seq"], {"in_batch": moments_before("amount")}
            )
            df = skew_join(df, baselines, ["user_id"], "seq", "left", shaped_like=batch)
            prior = merge_moments(F.col("baseline"), F.col("in_batch"))
            commit.append(
                "compared", _compare_with_prior(df.withColumn("prior", prior))
            )

            merged = merge_moments(F.col("baseline"), F.col("added")).alias("baseline")
            updated_df = batch_stats.join(baselines, "user_id", "left").select(
                "user_id", merged
            )
            commit.upsert("baselines", updated_df, ["user_id"])

    return StreamJob("baselines", amounts, write_batch, ordered_by="seq")


def match_drains(
    transactions: DataFrame,
    within: int = DRAIN_WINDOW,
    rules: Rulebook = STREAM_RULES,
    salts: int = DRAIN_SALTS,
) -> StreamJob:
    """Build a job that appends suspicious transfer and follow-up cash-out pairs to ``drains``.

    Either side may arrive first and arbitrarily late, so the stream-stream join keeps all
    suspicious rows in state. A time bucket in the join key limits comparisons to rows close in
    time. Salting splits hot keys further: each transfer gets one salt, and each cash-out is
    replicated to every salt. The state depends on ``salts``, so it must not change across restarts.
    """

    def build_join_side(prefix: str, rule: str) -> DataFrame:
        flagged_df = transactions.where(rules.condition(rule))
        return flagged_df.dropna(subset=["user_id", "event_time"]).select(
            "user_id",
            time_bucket("event_time", within).alias("bucket"),
            *(
                F.col(name).alias(f"{prefix}_{name}")
                for name in ("seq", "amount", "event_time")
            ),
        )

    bucket = F.col("bucket")
    transfers = build_join_side("transfer", "F7").withColumn(
        "bucket", F.explode(F.array(bucket, bucket + 1))
    )
    transfers = transfers.withColumn(
        "salt", F.pmod(F.hash("transfer_seq"), F.lit(salts))
    )
    cash_outs = build_join_side("cash_out", "F5").withColumn(
        "salt", F.explode(F.lit(list(range(salts))))
    )
    gap = micros_between("transfer_event_time", "cash_out_event_time")
    pairs = (
        transfers.join(cash_outs, ["user_id", "bucket", "salt"])
        .where(gap.between(0, within))
        .select(
            "transfer_seq",
            "cash_out_seq",
            "user_id",
            "transfer_amount",
            "cash_out_amount",
            (gap / SECOND).alias("gap_seconds"),
        )
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        commit.append("drains", batch)

    return StreamJob("drains", pairs, write_batch, large_state=True)


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a user made at least three transactions.

    One row per user and window, emitted without waiting for the window to close.
    """
    columns = ["seq", "user_id", "amount", "event_time", "received_at"]
    streams = build_ordered_streams(
        spark, data_dir, "bank_transactions", "seq", columns
    )
    return run_parts_sequentially(detect_bursts, streams).read("bursts")


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their transaction and alert counts.

    One row per session (transactions at most 30 minutes apart), to give context for alerts.
    """
    job = track_sessions(stream_table(spark, data_dir, "bank_transactions"))
    return get_current_sessions(run_in_scratch(spark, job))


def stream_running_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each streamed amount with the user's prior count, mean and standard deviation.

    One row per delivery with a user and an amount. Detects spikes for users who have no stored
    profile.
    """
    streams = build_ordered_streams(
        spark, data_dir, "bank_transactions", "seq", ["seq", "user_id", "amount"]
    )
    return run_parts_sequentially(learn_baselines, streams).read("compared")


def stream_transfer_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large transfers followed within an hour by a large cash-out from the same user.

    One row per pair. This pattern indicates that an account is being drained.
    """
    job = match_drains(stream_table(spark, data_dir, "bank_transactions"))
    return run_in_scratch(spark, job).read("drains")


def _read_user_baselines(snapshot: Snapshot, users: DataFrame) -> DataFrame:
    if not snapshot.has_table("baselines"):
        return empty_frame(snapshot.spark, BASELINE_SCHEMA)
    return snapshot.read_keys("baselines", users.select("user_id"))


def _filter_mergeable_sessions(
    sessions: DataFrame, spans: DataFrame, gap: int
) -> DataFrame:
    """Return the sessions that end no more than ``gap`` before the user's earliest new span."""
    cutoff = F.timestamp_micros(F.unix_micros(F.min("started_at")) - gap)
    cutoffs = spans.groupBy(F.col("user_id").alias("active_user")).agg(
        cutoff.alias("horizon")
    )
    is_same_user = F.col("user_id") == F.col("active_user")
    ended_at = F.col("ended_at")
    (min_cutoff,) = spans.agg(F.unix_micros(cutoff)).first()
    recent_df = sessions.where(
        ended_at >= F.timestamp_micros(F.lit(min_cutoff).cast("long"))
    )
    return recent_df.join(
        cutoffs, is_same_user & (ended_at >= F.col("horizon")), "left_semi"
    )


def _compare_with_prior(df: DataFrame) -> DataFrame:
    count = null_to_zero("prior.n")
    mean = F.col("prior.mean")
    stddev = sample_stddev(F.col("prior"))
    has_baseline = (count >= SPIKE_MIN_HISTORY) & (stddev > 0)
    exceeds_threshold = F.col("amount") - mean > SPIKE_DEVIATIONS * stddev
    return df.select(
        "seq",
        count.alias("prior_count"),
        mean.alias("prior_mean"),
        stddev.alias("prior_std"),
        null_to_false(has_baseline & exceeds_threshold).alias("is_spike"),
    )
