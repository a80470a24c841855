"""Tests for profiles and profile versioning, using hand-computed expected values."""

import math

from riskgate.operators.habits import profile_versions
from riskgate.plans.profiles.building import build_profiles, get_top_categories
from riskgate.plans.profiles.loading import merge_amount_stats
from riskgate.plans.profiles.versions import (
    compare_with_profile_as_of,
    build_validity_periods,
)
from tests.compare import collect_sorted_tuples
from tests.rows import NOON, at, create_df, history, profile


def create_profile_versions(spark, *updates: tuple):
    """Build profile versions for user "ann" from a stored profile and (day, country) updates."""
    update_rows = [
        profile("ann", created_at=day and at(days=day), usual_country=country)
        | {"update_seq": seq}
        for seq, (day, country) in enumerate(updates)
    ]
    stored_df = create_df(spark, [profile("ann")], "stored_profiles")
    return profile_versions(stored_df, create_df(spark, update_rows, "profile_updates"))


def test_profiles_use_mode_and_break_ties_by_lowest_value(spark):
    rows = [
        ("ann", "US", "tab"),
        ("ann", "MA", "tab"),
        ("ann", None, "pc"),
        ("ann", None, None),
    ]
    rows += [("bob", None, None), (None, "DE", "pc")]
    profiles_df = build_profiles(
        history(spark, "user_id country device_fingerprint", rows)
    )
    actual = collect_sorted_tuples(
        profiles_df, "user_id", "usual_country", "usual_device", "total_transactions"
    )
    assert actual == [("ann", "MA", "tab", 4), ("bob", None, None, 1)]


def test_refund_window_excludes_start_and_includes_end(spark):
    times = [at(days=-30), at(days=-30, microseconds=1), NOON, at(microseconds=1), None]
    rows = [*zip(["CASH_OUT"] * 5, times, [10, 20, math.nan, None, math.inf])]
    rows += [
        ("PAYMENT", NOON, 30),
        ("PAYMENT", at(days=-40, hours=-12, microseconds=-1), 40),
    ]
    transactions_df = history(
        spark, "transaction_type event_time amount", rows, received_at=NOON
    )
    columns = (
        "refund_count_30d",
        "account_age_days",
        "avg_amount",
        "std_amount",
        "created_at",
    )
    assert collect_sorted_tuples(build_profiles(transactions_df), *columns) == [
        (2, 41, 25.0, 12.91, NOON)
    ]


def test_top_categories_rank_by_count_then_name_and_exclude_nulls_from_share(spark):
    rows = [(name,) for name in ["z", "z", "c", "b", "a", None]]
    assert collect_sorted_tuples(
        get_top_categories(history(spark, "merchant_category", rows))
    ) == [
        ("ann", 1, "z", 2, 0.4),
        ("ann", 2, "a", 1, 0.2),
        ("ann", 3, "b", 1, 0.2),
    ]


def test_merge_accepts_null_stored_stddev_only_for_single_transaction(spark):
    counts = {"ann": 1, "bob": 2}
    stored = [
        profile(user, total_transactions=n, std_amount=None)
        for user, n in counts.items()
    ]
    transactions_df = history(spark, "user_id amount", [("ann", 102), ("bob", 102)])
    merged_df = merge_amount_stats(
        create_df(spark, stored, "stored_profiles"), transactions_df
    )
    actual = collect_sorted_tuples(
        merged_df, "user_id", "total_transactions", "avg_amount", "std_amount"
    )
    assert actual == [("ann", 2, 101, 1.414214), ("bob", 1, 102, 0)]


def test_versions_skip_undated_superseded_and_unchanged_updates(spark):
    updates = [(3, "FR"), (1, "US"), (1, "MA"), (2, "MA"), (None, "DE")]
    columns = ("version_no", "valid_from", "valid_to", "usual_country")
    assert collect_sorted_tuples(
        build_validity_periods(create_profile_versions(spark, *updates)), *columns
    ) == [
        (1, at(days=-30), at(days=1), "FR"),
        (2, at(days=1), at(days=3), "MA"),
        (3, at(days=3), None, "FR"),
    ]


def test_as_of_join_matches_profile_from_creation_time_inclusive(spark):
    times = [at(days=-31), at(days=1, microseconds=-1), at(days=1), None]
    transactions_df = history(
        spark, "event_time amount", [*zip(times, [1, 125, math.nan, 1])]
    )
    assert collect_sorted_tuples(
        compare_with_profile_as_of(
            transactions_df, create_profile_versions(spark, (1, "MA"))
        )
    ) == [
        (0, None, None, None, None),
        (1, at(days=-30), 2.5, False, False),
        (2, at(days=1), None, True, False),
        (3, None, None, None, None),
    ]
