"""Tests for streaming jobs over two micro-batches, checked against hand-computed values."""

import math

import pytest

from riskgate.sources.replay import stream_files
from riskgate.streaming import activity, profiles, totals
from tests.compare import collect_sorted_tuples
from tests.rows import NOON, at, counters, deliver, create_df, profile, transaction


@pytest.fixture
def stream_of(spark, tmp_path):
    def make_stream(fields: str, rows: list[tuple], **defaults):
        row_overrides = (defaults | dict(zip(fields.split(), row)) for row in rows)
        records = [
            transaction(seq, **overrides) for seq, overrides in enumerate(row_overrides)
        ]
        for batch in (records[: len(records) // 2], records[len(records) // 2 :]):
            deliver(tmp_path / "inbox", batch)
        return stream_files(
            spark, str(tmp_path / "inbox"), "bank_transactions", files_per_batch=1
        )

    return make_stream


def test_burst_window_includes_start_and_excludes_end(stream_of, store):
    event_times = [
        NOON,
        at(minutes=10),
        at(microseconds=-1),
        at(minutes=10, microseconds=-1),
        NOON,
    ]
    stream = stream_of(
        "event_time amount",
        [*zip(event_times, [1, 2, 4, 8, math.nan])],
        received_at=at(hours=1),
    )
    bursts_df = activity.detect_bursts(stream).catch_up(store).read("bursts")
    assert collect_sorted_tuples(bursts_df) == [("ann", NOON, 3, 9)]


def test_late_row_merges_two_sessions_at_exact_30_minute_gap(stream_of, store):
    rows = [
        (NOON, 950),
        (at(hours=1), 1),
        (at(minutes=90, microseconds=1), 1),
        (at(minutes=30), 1),
    ]
    snapshot = activity.track_sessions(stream_of("event_time amount", rows)).catch_up(
        store
    )
    sessions = collect_sorted_tuples(
        activity.get_current_sessions(snapshot), "ended_at", "transactions", "alerts"
    )
    assert sessions == [(at(hours=1), 3, 1), (at(minutes=90, microseconds=1), 1, 0)]


def test_spike_requires_over_three_stddevs_and_five_prior_amounts(stream_of, store):
    baseline_amounts = [8, 12, 10, 8, 12]
    amounts_by_user = {
        "at": [*baseline_amounts, 16],
        "over": [*baseline_amounts, 16.01],
        "new": [*baseline_amounts[1:], 99],
        "flat": [5] * 5 + [9],
    }
    rows = [
        (user, amount)
        for user, amounts in amounts_by_user.items()
        for amount in [math.nan, *amounts]
    ]
    job = activity.learn_baselines(stream_of("user_id amount", rows))
    compared_df = job.catch_up(store).read("compared")
    assert collect_sorted_tuples(compared_df.where("is_spike")) == [
        (13, 5, 10, 2, True)
    ]


def test_drain_requires_cash_out_within_one_hour_and_both_amounts_over_threshold(
    stream_of, store
):
    event_times = [at(microseconds=-1), NOON, at(hours=1), at(hours=1, microseconds=1)]
    rows = [("CASH_OUT", 2_000.01, event_time) for event_time in event_times] + [
        ("CASH_OUT", 2_000, NOON)
    ]
    rows += [("TRANSFER", amount, NOON) for amount in (3_000.01, 3_000, math.nan)]
    job = activity.match_drains(stream_of("transaction_type amount event_time", rows))
    drains_df = job.catch_up(store).read("drains")
    assert collect_sorted_tuples(
        drains_df, "transfer_seq", "cash_out_seq", "gap_seconds"
    ) == [(5, 1, 0), (5, 2, 3_600)]


def test_finding_requires_two_profile_deviations_and_ignores_missing_values(
    spark, stream_of, store
):
    rows = [
        ("ann", 130, "MA"),
        ("ann", 130.01, "MA"),
        ("ann", math.nan, "MA"),
        ("ann", 999, None),
    ]
    stored_df = create_df(spark, [profile("ann")], "stored_profiles")
    job = profiles.find_deviations(
        stream_of("user_id amount country", [*rows, ("bob", 999, "MA")]), stored_df
    )
    deviations_df = job.catch_up(store).read("deviations")
    assert collect_sorted_tuples(deviations_df) == [
        (1, "ann", True, True, False, False, 2)
    ]


def test_profile_upsert_keeps_latest_by_created_at_then_update_seq(
    spark, tmp_path, store
):
    for batch in (
        [(2, NOON, "MA")],
        [(1, NOON, "US"), (3, at(days=-1), "DE"), (4, None, "IT")],
    ):
        updates = [
            profile("ann", created_at=created_at, usual_country=country)
            | {"update_seq": seq}
            for seq, created_at, country in batch
        ]
        deliver(tmp_path / "inbox", updates, "profile_updates")
    stream = stream_files(
        spark, str(tmp_path / "inbox"), "profile_updates", files_per_batch=1
    )
    stored_df = create_df(spark, [profile("ann"), profile("bob")], "stored_profiles")
    current_df = (
        profiles.keep_profiles_current(stream, stored_df)
        .catch_up(store)
        .read("profiles")
    )
    assert collect_sorted_tuples(current_df, "user_id", "usual_country") == [
        ("ann", "MA"),
        ("bob", "FR"),
    ]


def test_late_row_updates_hourly_aggregate(stream_of, store):
    rows = [
        (NOON, 0.7),
        (at(hours=1), math.nan),
        (at(hours=1, microseconds=-1), 0.71),
        (None, 1),
    ]
    job = totals.count_by_hour(stream_of("event_time input_score", rows))
    hourly_df = job.catch_up(store).read("hours")
    assert collect_sorted_tuples(hourly_df) == [
        (NOON, 2, 1, 50),
        (at(hours=1), 1, 0, 0),
    ]


def test_running_totals_start_from_stored_counters(spark, stream_of, store):
    stored_df = create_df(
        spark, counters(total_transactions="6", total_frauds="many"), "stored_counters"
    )
    job = totals.carry_totals(
        stream_of("received_at amount", [(at(days=1), 950), (NOON, 1)]), stored_df
    )
    assert collect_sorted_tuples(job.catch_up(store).read("totals")) == [
        (8, 1, 12.5, at(days=1))
    ]
