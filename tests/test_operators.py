"""Tests that skew-handling operators match brute-force results and distribute hot keys."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskgate.functions.money import cent_aggregates, cents, stddev_amount, mean_amount
from riskgate.operators import running as folds
from riskgate.operators.ranks import (
    weighted_medians,
    compute_ranking_metrics,
    select_by_rank,
)
from riskgate.operators.running import with_running_aggregates
from riskgate.operators.skew import HotKeys, skew_join, broadcast_or_skew_join
from riskgate.session import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS, default_settings
from tests.compare import collect_by_key, collect_rows
from tests.rows import create_df_from_tuples

SCHEMA = "key string, seq long, value double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Skewed rows: about half share one key, and a long consecutive range has null values."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + [f"key-{i}" for i in range(30)]
    return [
        (
            rng.choice(keys),
            seq,
            None if 300 < seq < 600 else float(rng.randint(-20, 20)),
        )
        for seq in range(1_200)
    ]


@pytest.fixture(scope="module")
def unadapted(spark):
    """A session with AQE disabled, so shuffles keep their partitions as on a large cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(MIN_SLICE_ROWS, 1)
    return session


def largest_task_share(df) -> float:
    rows_with_task = collect_rows(df.withColumn("task", F.spark_partition_id()))
    rows_per_task = Counter(row["task"] for row in rows_with_task)
    return max(rows_per_task.values()) / rows_per_task.total()


def test_running_aggregates_match_brute_force(cramped, rows):
    aggregates = {
        "rank": folds.rows_before(),
        "before": folds.sum_before("value"),
        "after": folds.sum_after("value"),
        "overall": folds.sum_overall("value"),
        "greatest": folds.max_before("value"),
        "last": folds.last_before("value"),
        "next": folds.next_value("seq"),
        "moments": folds.moments_before("value"),
    }
    result = collect_by_key(
        with_running_aggregates(
            create_df_from_tuples(cramped, rows, SCHEMA), ["key"], ["seq"], aggregates
        )
    )
    for key, seq, current_value in rows:
        preceding_values = [row[2] for row in rows[:seq] if row[0] == key]
        following_rows = [row for row in rows[seq + 1 :] if row[0] == key]
        non_null = [value for value in preceding_values if value is not None]
        actual = result[seq]
        assert (actual["rank"], actual["before"]) == (
            len(preceding_values),
            sum(non_null),
        )
        assert actual["after"] == sum(row[2] or 0 for row in following_rows)
        assert (
            actual["overall"]
            == actual["before"] + (current_value or 0) + actual["after"]
        )
        assert actual["greatest"] == max(non_null, default=None)
        assert actual["last"] == (non_null[-1] if non_null else None)
        assert actual["next"] == (following_rows[0][1] if following_rows else None)
        if non_null:
            m2 = statistics.pvariance(non_null) * len(non_null)
            expected = {
                "n": len(non_null),
                "mean": statistics.fmean(non_null),
                "m2": m2,
            }
            assert actual["moments"] == pytest.approx(expected)
        else:
            assert actual["moments"] is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_distribute_hot_key_across_tasks(unadapted, rows, keys):
    df = create_df_from_tuples(unadapted, rows, SCHEMA)
    assert (
        largest_task_share(
            with_running_aggregates(df, keys, ["seq"], {"rank": folds.rows_before()})
        )
        < 0.15
    )


def test_skew_join_distributes_hot_key_and_preserves_rows(unadapted, rows):
    facts_df = create_df_from_tuples(unadapted, [*rows, (None, -1, 0.0)], SCHEMA)
    lookup_df = create_df_from_tuples(
        unadapted, [("hot", 1), ("key-3", 2)], "key string, found int"
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], "seq", "left")
    expected = {seq: {"hot": 1, "key-3": 2}.get(key) for key, seq, _ in rows} | {
        -1: None
    }
    assert {
        seq: row["found"] for seq, row in collect_by_key(joined_df).items()
    } == expected
    assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    unadapted, rows, capsys, limit, is_broadcast
):
    facts_df = create_df_from_tuples(unadapted, rows, SCHEMA).repartition(32)
    lookup_df = create_df_from_tuples(
        unadapted, [("hot", 1), ("key-3", 2)], "key string, found int"
    )
    with default_settings(unadapted, {MAX_BROADCAST_ROWS: str(limit)}):
        joined_df = broadcast_or_skew_join(facts_df, lookup_df, ["key"], "seq", "left")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == len(rows) and largest_task_share(joined_df) < 0.15


def test_no_hot_keys_when_data_fits_in_one_slice(spark, rows):
    assert not HotKeys.of(create_df_from_tuples(spark, rows, SCHEMA), ["key"]).slices


def test_select_by_rank_matches_full_sort(cramped, rows):
    non_null = [row for row in rows if row[2] is not None]
    df = create_df_from_tuples(cramped, non_null, SCHEMA)
    selected_df = select_by_rank(
        df, [], ["value", "seq"], lambda first_rank, _, total: first_rank * 3 <= total
    )
    lowest_third = sorted(non_null, key=lambda row: (row[2], row[1]))[
        : len(non_null) // 3
    ]
    expected = {row[1]: rank for rank, row in enumerate(lowest_third, start=1)}
    assert {
        seq: row["rank"] for seq, row in collect_by_key(selected_df).items()
    } == expected


def test_weighted_medians_are_exact(cramped, rows):
    counts_df = (
        create_df_from_tuples(cramped, rows, SCHEMA)
        .dropna()
        .groupBy("key", "value")
        .count()
    )
    for key, row in collect_by_key(
        weighted_medians(counts_df, ["key"], ["value"]), "key"
    ).items():
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        assert (row["median"], row["total"]) == (statistics.median(values), len(values))


def test_ranking_metrics_match_brute_force(cramped, rows):
    scored = [(value, seq % 7 < value) for _, seq, value in rows if value is not None]
    df = create_df_from_tuples(cramped, scored, "score double, label_is_fraud boolean")
    (metrics,) = collect_rows(compute_ranking_metrics(df, []))
    positives = [score for score, is_fraud in scored if is_fraud]
    negatives = [score for score, is_fraud in scored if not is_fraud]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ]
    precisions = [
        statistics.fmean(is_fraud for score, is_fraud in scored if score >= threshold)
        for threshold in positives
    ]
    assert metrics["roc_auc"] == pytest.approx(statistics.fmean(concordance))
    assert metrics["average_precision"] == pytest.approx(statistics.fmean(precisions))


def test_statistics_round_exact_half_cents_away_from_zero(spark):
    cases = {
        "up": ([1.00, 1.01], 1.01, 0.01),
        "down": ([-1.00, -1.01], -1.01, 0.01),
        "half-cent deviation": ([8.10, 8.10, 8.10, 8.11], 8.10, 0.01),
        "single": ([0.145, None, float("nan")], 0.14, None),
        "beyond decimals": ([2.0**100, 2.0**100], 2.0**100, 0.0),
    }
    amounts = [
        (name, amount) for name, (values, _, _) in cases.items() for amount in values
    ]
    df = create_df_from_tuples(spark, amounts, "name string, amount double")
    sums_df = (
        df.withColumn("cents", cents("amount"))
        .groupBy("name")
        .agg(*cent_aggregates("cents"))
    )
    for name, *actual in sums_df.select(
        "name", mean_amount(), stddev_amount()
    ).collect():
        assert tuple(actual) == cases[name][1:], name
