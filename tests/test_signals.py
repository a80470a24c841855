"""Tests for fraud signals in transaction history, checked against hand-computed values."""

import math

import pytest

from riskgate.plans.networks.links import find_shared_identifiers
from riskgate.plans.networks.places import find_hotspots
from riskgate.plans.signals.amounts import (
    find_amount_outliers,
    find_structuring_episodes,
)
from riskgate.plans.signals.takeover import (
    detect_impossible_travel,
    detect_new_devices,
    detect_reactivations,
)
from riskgate.plans.signals.velocity import velocities
from tests.compare import column, collect_sorted_tuples
from tests.rows import NOON, at, history


def test_velocity_windows_exclude_their_start_and_include_ties(spark):
    rows = [
        (NOON, 1, "FR"),
        (at(hours=1, microseconds=-1), 2, "MA"),
        (at(hours=1), math.nan, None),
        (at(hours=1), 8, "MA"),
        (at(hours=24), 16, "MA"),
        (None, 32, "US"),
    ]
    actual = collect_sorted_tuples(
        velocities(history(spark, "event_time amount country", rows)).drop("user_id")
    )
    assert actual == [
        (0, 1, 1, 1, 1),
        (1, 2, 2, 3, 2),
        (2, 3, 4, 11, 2),
        (3, 3, 4, 11, 2),
        (4, 1, 4, 26, 1),
    ]


def test_structuring_episode_spans_one_day_gaps_and_ignores_duplicates(spark):
    rows = [
        ("a", 900, NOON),
        (None, 999.99, at(days=1)),
        ("b", 950, at(days=2, microseconds=1)),
        ("b", 950, at(days=2, seconds=1)),
        ("c", 1_000, NOON),
        ("c", 950, NOON),
        ("d", 899.99, NOON),
        ("e", math.nan, NOON),
    ]
    actual = collect_sorted_tuples(
        find_structuring_episodes(
            history(spark, "transaction_id amount event_time", rows)
        )
    )
    assert actual == [("ann", NOON, at(days=1), 2, 1_899.99)]


def test_outlier_requires_over_ten_deviations_and_at_least_ten_amounts(spark):
    baseline_amounts = [9, 9, 9, 10, 10, 10, 11]
    rows = [("ann", amount) for amount in [*baseline_amounts, 11, 20, 20.01]]
    rows += [("bob", amount) for amount in [*baseline_amounts, 11, 500, math.nan, None]]
    rows += [("cat", amount) for amount in [5] * 9 + [500]]
    actual = collect_sorted_tuples(
        find_amount_outliers(history(spark, "user_id amount", rows))
    )
    assert actual == [(9, "ann", 20.01, 10, 1, 10.01)]


def test_impossible_travel_must_exceed_distance_and_speed_thresholds(spark):
    # A degree of latitude is 111.2 km, which takes 444.8 seconds at 900 km/h.
    points = [
        (40, 0),
        (41, 444),
        (42, 889),
        (42.89, 889),
        (999, 890),
        (math.nan, 890),
        (43.8, 889),
    ]
    transactions_df = history(
        spark, "latitude event_time", [(lat, at(seconds=secs)) for lat, secs in points]
    )
    travel_df = detect_impossible_travel(transactions_df)
    assert collect_sorted_tuples(
        travel_df, "previous_seq", "seq", "elapsed_seconds"
    ) == [(0, 1, 444), (3, 6, 0)]
    assert column(travel_df, "distance_km") == pytest.approx([101.2, 111.2], abs=0.05)


def test_new_device_flags_only_first_use_of_additional_valid_device(spark):
    rows = [
        ("a", "FR"),
        ("Unknown_Device", "US"),
        ("b", "FR"),
        ("b", "MA"),
        ("c", "US"),
        ("d", None),
    ]
    transactions_df = history(
        spark, "device_fingerprint country", rows, event_time=NOON
    )
    actual = collect_sorted_tuples(
        detect_new_devices(transactions_df), "seq", "known_devices", "new_country"
    )
    assert actual == [(2, 1, False), (4, 2, True), (5, 3, False)]


def test_account_is_dormant_after_exactly_two_weeks(spark):
    rows = [(NOON, 5), (NOON, 7), (at(days=14), 90), (at(days=14), math.nan), (None, 1)]
    rows += [(at(days=28, microseconds=-1), 1)]
    actual = collect_sorted_tuples(
        detect_reactivations(history(spark, "event_time amount", rows))
    )
    assert actual == [("ann", NOON, at(days=14), 2, 90, 12)]


def test_shared_identifier_requires_two_non_null_users(spark):
    rows = [
        ("ann", "pc", True),
        ("ann", "pc", True),
        ("bob", "pc", None),
        (None, "tab", True),
    ]
    rows += [
        ("cat", "tab", False),
        ("cat", "Unknown_Device", True),
        ("dan", "Unknown_Device", True),
    ]
    transactions_df = history(
        spark, "user_id device_fingerprint label_is_fraud", rows, ip_address=""
    )
    assert collect_sorted_tuples(find_shared_identifiers(transactions_df)) == [
        ("device", "pc", 2, 3, 1, NOON, at(seconds=2))
    ]


def test_hotspot_cells_require_two_frauds_and_over_twice_overall_fraud_rate(spark):
    # Nine of 36 labelled rows are fraud, so the cell at 20 degrees has exactly twice the overall rate.
    fraud_coords = [
        (-0.1, 1),
        (-0.5, 1.4),
        (0, 1.5),
        (0.49, 1.99),
        (1, 1),
        (1, 1),
        (9, 9),
        (20, 20),
        (20, 20),
    ]
    rows = (
        [(*coords, True) for coords in fraud_coords]
        + [(20, 20, False)] * 2
        + [(50, 5, False)] * 25
    )
    rows += [(9, 9, None), (999, 9, True), (math.nan, 9, True)]
    actual = collect_sorted_tuples(
        find_hotspots(history(spark, "latitude longitude label_is_fraud", rows))
    )
    assert actual == [(-1, 2, 2, 4, 4), (2, 2, 1, 2, 2)]
