"""Tests for rule and score evaluation and tuning, using hand-computed expected values."""

import math
from datetime import date

import pytest

from riskgate.plans.models.evaluation import compute_decile_lift, compute_weekly_drift
from riskgate.plans.models.scores import audit_fallbacks
from riskgate.plans.rules import grading, tuning
from riskgate.plans.rules.matching import count_rule_overlaps
from tests.compare import collect_sorted_tuples
from tests.rows import NOON, at, create_df, history, make_message


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (True, "F2", "TRANSFER", 6_000, 0.1),
        (True, "", "TRANSFER", 3_000, 0.7),
        (True, None, "PAYMENT", 10, 0.71),
        (False, None, "TRANSFER", 3_300, math.nan),
        (False, None, "PAYMENT", math.nan, 0.29),
        (None, None, "TRANSFER", 4_000, None),
    ]
    return history(
        spark,
        "label_is_fraud label_fraud_type transaction_type amount input_score",
        rows,
    )


def test_detectors_are_evaluated_on_labelled_rows(labelled):
    metrics = {
        name: values
        for name, *values in collect_sorted_tuples(grading.evaluate_detectors(labelled))
    }
    assert metrics["F1"] == [0, 0, 0, 0, None, 0]
    assert metrics["F2"] == [1, 1, 0, 0, 1, 0.333333]
    assert metrics["F7"] == [2, 1, 1, 0, 0.5, 0.333333]
    assert metrics["SCORE"] == [1, 1, 1, 1, 1, 0.333333]
    assert metrics["ANY"] == [3, 2, 2, 1, 0.666667, 0.666667]


def test_confusion_matrix_compares_labelled_and_predicted_types(labelled):
    assert collect_sorted_tuples(grading.build_type_confusion_matrix(labelled)) == [
        ("F2", "F2", 1, 1),
        ("GENUINE", "F7", 1, 0.5),
        ("GENUINE", "NONE", 1, 0.5),
        ("UNLABELLED", "F7", 1, 1),
        ("UNTYPED", "ML_DETECTED", 1, 0.5),
        ("UNTYPED", "NONE", 1, 0.5),
    ]


def test_rule_overlap_is_jaccard_similarity(labelled):
    overlaps = {
        row[:2]: row[2:] for row in collect_sorted_tuples(count_rule_overlaps(labelled))
    }
    assert (overlaps["F2", "F7"], overlaps["F1", "F3"]) == (
        (1, 3, 1, 0.333333),
        (0, 0, 0, None),
    )


def test_threshold_sweep_does_not_flag_score_equal_to_threshold(labelled):
    sweep_rows = collect_sorted_tuples(
        tuning.sweep_thresholds(labelled).where("threshold_pct IN (28, 29, 70, 71)")
    )
    assert [row[:5] for row in sweep_rows] == [
        (28, 3, 2, 5, 3),
        (29, 2, 2, 4, 3),
        (70, 1, 1, 3, 2),
        (71, 0, 0, 2, 1),
    ]


def test_min_cost_ties_resolve_to_highest_threshold(labelled):
    assert collect_sorted_tuples(
        tuning.find_min_cost_thresholds(labelled, review_cost=10)
    ) == [
        ("PAYMENT", "EUR", 100, 0, 10, 10),
        ("TRANSFER", "EUR", 69, 3, 0, 30),
    ]


def test_limit_backtest_does_not_flag_amount_equal_to_limit(labelled):
    backtest_df = tuning.backtest_limits(labelled).where(
        "rule_code = 'F7' AND limit_pct IN (90, 100, 110)"
    )
    assert collect_sorted_tuples(backtest_df.drop("rule_code")) == [
        (90, 2_700, 5, 3, 1, 1),
        (100, 3_000, 4, 2, 0, 0),
        (110, 3_300, 3, 2, -1, 0),
    ]


def test_pattern_mining_requires_min_fraud_count_and_precision(spark):
    counts = {
        ("MA", True): 3,
        ("MA", False): 3,
        ("US", True): 3,
        ("US", False): 4,
        ("DE", True): 2,
    }
    rows = [row for row, count in counts.items() for _ in range(count)] + [("MA", None)]
    null_fields = dict.fromkeys(
        ["amount", "currency", "merchant_category", "transaction_type"]
    )
    actual = collect_sorted_tuples(
        tuning.mine_patterns(
            history(spark, "country label_is_fraud", rows, **null_fields)
        )
    )
    assert actual == [("country=MA", 1, 6, 3, 0.5, 0.375)]


def test_stream_path_is_evaluated_against_message_labels(spark, model):
    def make_labelled_message(offset: int, label: str, **overrides) -> dict:
        payload = make_message(offset, **overrides)["msg_value"]
        return make_message(
            offset, payload[:-1] + b', "is_fraud": ' + label.encode() + b"}"
        )

    high_score_fields = {"amount": 600, "transaction_type": "TRANSFER"}
    messages = [
        make_labelled_message(0, "true", **high_score_fields),
        make_labelled_message(1, "true"),
        make_labelled_message(2, "false", amount=950),
    ]
    messages += [
        make_labelled_message(3, '"true"'),
        make_labelled_message(4, "1"),
        make_labelled_message(5, "true", transaction_id=None),
    ]
    metrics_df = grading.evaluate_stream_path(
        create_df(spark, messages, "topic_messages"), model
    )
    assert collect_sorted_tuples(metrics_df) == [(NOON.date(), 3, 2, 2, 1, 1, 0.5, 0.5)]


def test_decile_lift_breaks_score_ties_by_arrival_order(spark):
    rows = (
        [(0.9, i in (0, 1, 2)) for i in range(4)] + [(0.1, False)] * 15 + [(0.0, True)]
    )
    rows += [(math.nan, True), (1.0, None)]
    deciles_df = compute_decile_lift(history(spark, "input_score label_is_fraud", rows))
    actual = collect_sorted_tuples(
        deciles_df, "decile", "transactions", "lift", "captured"
    )
    assert actual[:3] + actual[-1:] == [
        (1, 2, 5, 0.5),
        (2, 2, 2.5, 0.75),
        (3, 2, 0, 0.75),
        (10, 2, 2.5, 1),
    ]


def test_drift_uses_first_fourteen_days_as_baseline(spark):
    rows = [("EUR", NOON), ("EUR", at(days=14, microseconds=-1)), ("USD", at(days=14))]
    drift_df = compute_weekly_drift(history(spark, "currency received_at", rows)).where(
        "feature = 'currency'"
    )
    # Smoothed proportions: baseline 3/4 and 1/4, earlier week 2/3 and 1/3, later week 1/2 each.
    assert collect_sorted_tuples(drift_df.drop("feature")) == [
        (date(2024, 3, 4), 1, round(math.log(1.5) / 12, 6)),
        (date(2024, 3, 18), 2, round(math.log(3) / 4, 6)),
    ]


def test_fallback_audit_counts_each_zero_score_reason(spark, model):
    rows = [
        (math.nan, "eur", True),
        (math.inf, "EUR", False),
        (1, None, None),
        (1, "EUR", True),
    ]
    audit_df = audit_fallbacks(
        history(spark, "amount currency label_is_fraud", rows), model.encoders
    )
    assert collect_sorted_tuples(audit_df) == [
        ("amount", "missing", "", 2, 1, at(seconds=1), at(seconds=2)),
        ("currency", "missing", "", 1, 0, at(seconds=3), at(seconds=3)),
        ("currency", "unseen", "eur", 1, 1, at(seconds=1), at(seconds=1)),
    ]
