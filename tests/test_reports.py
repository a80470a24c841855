"""Tests for operational and investigation reports, using hand-computed expected values."""

import math
from datetime import date

import pytest

from riskgate.plans.ingest import quality, senders
from riskgate.plans.investigation import cases, queues, victims
from riskgate.plans.monitoring import panels, trends
from riskgate.schemas import ALERT_FIELDS
from riskgate.sources.feeds import parse_alerts
from tests.compare import collect_sorted_tuples
from tests.rows import NOON, as_json, at, create_df, history, make_message, profile


def alerts(spark, fields: str, rows: list[tuple]):
    records = ({"user_id": "ann", **dict(zip(fields.split(), row))} for row in rows)
    items = [
        {"push_seq": seq, "item": as_json(record, ALERT_FIELDS)}
        for seq, record in enumerate(records)
    ]
    return parse_alerts(create_df(spark, items, "alert_feed"))


@pytest.mark.parametrize("max_inline", [10, 0])
def test_transaction_received_at_reset_time_counts_in_new_run(spark, max_inline):
    rows = [(at(microseconds=-1), 950), (NOON, 950), (at(hours=1), 1)]
    verdicts_df = trends.with_verdict(history(spark, "received_at amount", rows))
    resets_df = create_df(
        spark,
        [{"reset_at": time} for time in (NOON, NOON, at(days=1))],
        "counter_resets",
    )
    assert collect_sorted_tuples(
        trends.compute_totals_per_run(verdicts_df, resets_df, max_inline)
    ) == [
        (0, None, 1, 1, 100, at(microseconds=-1), False),
        (1, NOON, 2, 1, 50, at(hours=1), False),
        (2, at(days=1), 0, 0, 0, None, True),
    ]


def test_weekly_rate_covers_seven_calendar_days(spark):
    rows = [
        (NOON, 0.8),
        (NOON, 0.9),
        (at(days=6), 0.7),
        (at(days=7), math.nan),
        (None, 1),
    ]
    kpis_df = trends.compute_daily_kpis(
        trends.with_verdict(history(spark, "event_time input_score", rows))
    )
    assert collect_sorted_tuples(kpis_df) == [
        (date(2024, 3, 10), 2, 2, 1, 100, 0.85, 100),
        (date(2024, 3, 16), 1, 0, 0, 0, 0, 66.666667),
        (date(2024, 3, 17), 1, 0, 0, 0, 0, 0),
    ]


def test_cube_distinguishes_null_values_from_subtotals(spark):
    rows = [(None, 950, 0), ("FR", math.nan, 1), ("FR", 1, 0), ("FR", 1, 0)]
    cube_df = trends.build_rate_cube(
        trends.with_verdict(history(spark, "country amount input_score", rows))
    )
    by_country_df = cube_df.where("rolled_up IN (3, 7)").drop(
        "transaction_type", "merchant_category"
    )
    assert collect_sorted_tuples(by_country_df) == [
        (3, None, 1, 1, 100, 950),
        (3, "FR", 3, 1, 33.333333, 0),
        (7, None, 4, 2, 50, 950),
    ]


def test_spike_requires_three_alerts_and_over_triple_prior_week_baseline(spark):
    counts = {0: 7, 7: 3, 8: 3, 30: 2}
    rows = [("F1", at(days=day)) for day, count in counts.items() for _ in range(count)]
    spikes_df = trends.detect_hourly_spikes(
        alerts(spark, "fraud_type event_time", rows)
    )
    actual = collect_sorted_tuples(spikes_df, "hour_start", "prior_alerts", "is_spike")
    assert [row[1:] for row in actual] == [(0, True), (7, False), (3, True), (0, False)]


def test_type_distribution_ranks_by_recent_alerts_then_name(spark):
    alerts_df = alerts(
        spark, "fraud_type", [("F1",), ("F1",), ("F3",), ("F2",), (None,)]
    )
    fraud_types_df = create_df(spark, [], "fraud_types")
    distribution_df = panels.compare_type_distributions(
        alerts_df, alerts_df.where("push_seq > 1"), fraud_types_df
    )
    actual = collect_sorted_tuples(
        distribution_df, "fraud_type", "share", "recent_share", "recent_rank"
    )
    assert actual == [("F1", 0.5, 0, 3), ("F2", 0.25, 0.5, 1), ("F3", 0.25, 0.5, 2)]


def test_cases_allow_30_minute_gaps_and_deduplicate_alerts(spark):
    rows = [
        ("a", "F7", 5, NOON),
        ("a", "F1", 9, at(minutes=45)),
        (None, "F2", math.nan, at(minutes=30)),
        (None, None, None, at(minutes=60, microseconds=1)),
    ]
    cases_df = cases.group_alerts_into_cases(
        alerts(spark, "alert_id fraud_type amount event_time", rows)
    )
    assert collect_sorted_tuples(cases_df, "alerts", "alert_types", "total_amount") == [
        (1, "", 0),
        (2, "F2,F7", 5),
    ]


def test_user_rank_and_top_fraud_type_break_ties_by_name(spark):
    rows = [
        ("bob", "F2"),
        ("bob", "F1"),
        ("cat", "F3"),
        ("cat", "F3"),
        ("ann", None),
        (None, "F1"),
    ]
    profiles_df = create_df(spark, [profile("bob"), profile("cat")], "stored_profiles")
    ranked_df = cases.rank_alerted_users(
        alerts(spark, "user_id fraud_type", rows), profiles_df, count=1
    )
    assert collect_sorted_tuples(ranked_df) == [
        ("FR", 1, "bob", 2, 0, "F1"),
        ("UNKNOWN", 1, "ann", 1, 0, None),
    ]


def test_queue_orders_by_rules_then_score_then_arrival_with_one_alert_per_user(spark):
    rows = [
        ("ann", 1, 0.9),
        ("bob", 1, 0.8),
        ("cat", 1, 0.8),
        ("ann", 950, math.nan),
        (None, 950, 1),
    ]
    queue_df = queues.select_priority_alerts(
        history(spark, "user_id amount input_score", rows), length=2
    )
    assert collect_sorted_tuples(queue_df.drop("arrival_day")) == [
        (1, 3, "ann", 1, 0),
        (2, 1, "bob", 0, 0.8),
    ]


def test_losses_include_only_frauds_before_first_alert(spark):
    rows = [
        ("ann", 10),
        ("ann", math.nan),
        ("ann", 950),
        ("ann", 20),
        ("bob", 30),
        (None, 40),
    ]
    losses_df = victims.losses_before_detection(
        history(spark, "user_id amount", rows, label_is_fraud=True)
    )
    assert collect_sorted_tuples(losses_df) == [
        ("ann", 4, at(seconds=1), at(seconds=3), 2, 10),
        ("bob", 1, at(seconds=5), None, 1, 30),
    ]


def test_suspect_outlets_count_victims_defrauded_within_two_weeks_after_purchase(spark):
    fraud_times = {"a": at(days=14), "b": at(days=14, microseconds=1), "c": NOON}
    rows = [(user, "FR", NOON, False) for user in "abc"] + [("d", "MA", NOON, False)]
    rows += [(user, "US", time, True) for user, time in fraud_times.items()]
    transactions_df = history(spark, "user_id country event_time label_is_fraud", rows)
    actual = collect_sorted_tuples(
        victims.find_suspect_outlets(transactions_df, min_victims=1)
    )
    assert actual == [(date(2024, 3, 4), "FR", "home", 2, 1, 1.5)]


def test_missing_values_are_not_counted_as_suspect(spark, model):
    rows = [
        ("t", 0.01, 90, NOON),
        ("t", 0, -90.1, at(microseconds=1)),
        ("", math.nan, None, None),
    ]
    transactions_df = history(
        spark, "transaction_id amount latitude event_time", rows, received_at=NOON
    )
    report_df = quality.compute_field_quality(
        transactions_df, model.encoders, create_df(spark, [], "stored_profiles")
    )
    actual = {
        name: counts
        for name, *counts in collect_sorted_tuples(
            report_df, "field_name", "missing", "suspect"
        )
    }
    assert all(
        actual[name] == [1, 1]
        for name in ("transaction_id", "amount", "latitude", "event_time")
    )
    assert (actual["user_id"], actual["country"]) == ([0, 3], [0, 0])


def test_percentiles_use_nearest_rank_method(spark):
    rows = [(latency,) for latency in [*range(1, 22), math.nan, None]]
    delays_df = quality.compute_delay_percentiles(
        history(spark, "latency_ms", rows)
    ).drop("arrival_day")
    assert collect_sorted_tuples(delays_df) == [
        ("arrival_lag", 23, *[1_000] * 4),
        ("latency", 21, 11, 20, 21, 21),
    ]


def test_messages_are_counted_by_payload_and_key_error(spark):
    # These malformed messages are synthetic test data.
    payloads = [
        b"",
        b"{",
        b"{}",
        b'{"amount":""}',
        b'{"transaction_id":1,"user_id":"b"}',
    ]
    messages = [
        make_message(*indexed_payload) for indexed_payload in enumerate(payloads)
    ]
    messages[0]["msg_key"] = None
    errors_df = senders.count_daily_message_errors(
        create_df(spark, messages, "topic_messages")
    )
    assert collect_sorted_tuples(errors_df) == [
        (NOON.date(), 5, *[1] * 7, sum(map(len, payloads)))
    ]


def test_redelivery_conflicts_when_value_changes_or_becomes_null(spark):
    rows = [
        ("a", 10, "FR"),
        ("a", 950, None),
        *[("b", math.nan, None)] * 2,
        (None, 1),
        (None, 2),
    ]
    deliveries_df = history(
        spark, "transaction_id amount country", rows, event_time=NOON
    )
    conflicts_df = senders.find_conflicting_deliveries(deliveries_df)
    assert collect_sorted_tuples(conflicts_df) == [
        ("a", 2, "amount,country", 10, 950, True)
    ]
