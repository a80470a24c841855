"""Boundary tests for every rule limit and the score threshold, under stream and direct policies."""

import math
from dataclasses import replace

import pytest

from riskgate.functions.rules import STREAM_RULES
from riskgate.operators.verdicts import (
    DIRECT_POLICY,
    STREAM_POLICY,
    StreamPolicy,
    outcome,
    sender_score,
)
from tests.compare import collect_by_key, column
from tests.rows import at, create_df, transaction

TRANSFER = {"transaction_type": "TRANSFER"}
CASH_OUT = {"transaction_type": "CASH_OUT"}
MODEL, NONE = "ML_DETECTED", "NONE"

# Each case is (overrides to the default payment, matched rules, stream outcome, direct outcome).
CASES = [
    ({}, "", NONE, NONE),
    ({"amount": 10_000}, "", NONE, NONE),
    ({"amount": 10_000.01}, "F1", "F1", "F1"),
    ({"event_time": at(hours=-10, microseconds=-1)}, "", NONE, NONE),
    ({"event_time": at(hours=-10)}, "F1", "F1", "F1"),
    ({"event_time": at(hours=-6, microseconds=-1)}, "F1", "F1", "F1"),
    ({"event_time": at(hours=-6)}, "", NONE, NONE),
    ({"event_time": at(days=-30_000, hours=-9)}, "F1", "F1", "F1"),
    (TRANSFER | {"amount": 3_000}, "", NONE, NONE),
    (TRANSFER | {"amount": 3_000.01}, "F7", "F7", "F7"),
    (TRANSFER | {"amount": 5_000}, "F7", "F7", "F7"),
    (TRANSFER | {"amount": 5_000.01}, "F2,F7", "F2", "F2"),
    (
        TRANSFER | {"amount": 12_000, "ip_address": "127.0.0.1"},
        "F1,F2,F3,F7",
        "F1",
        "F1",
    ),
    ({"ip_address": "127.9.9.9"}, "F3", "F3", "F3"),
    ({"ip_address": "10.127.0.1"}, "", NONE, NONE),
    ({"device_fingerprint": None, "ip_address": None}, "F3", "F3", NONE),
    ({"device_fingerprint": "Unknown_Device"}, "", NONE, "F3"),
    ({"merchant_category": "travel"}, "F4", "F4", "F4"),
    (TRANSFER | {"merchant_category": "travel"}, "", NONE, NONE),
    (CASH_OUT | {"amount": 2_000}, "", NONE, NONE),
    (CASH_OUT | {"amount": 2_000.01}, "F5", "F5", "F5"),
    ({"amount": 899.99}, "", NONE, NONE),
    ({"amount": 900}, "F6", "F6", "F6"),
    ({"amount": 999.99}, "F6", "F6", "F6"),
    ({"amount": 1_000}, "", NONE, NONE),
    ({"input_score": 0.6999}, "", NONE, NONE),
    ({"input_score": 0.69996}, "", NONE, MODEL),
    ({"input_score": 0.7}, "", NONE, MODEL),
    ({"input_score": 0.70001}, "", MODEL, MODEL),
    ({"input_score": 0.9, "amount": 950}, "F6", "F6", "F6"),
    (
        {"label_is_fraud": True, "label_fraud_type": "F1", "amount": 950},
        "F6",
        "F6",
        "F1",
    ),
    (
        {"label_is_fraud": False, "label_fraud_type": "F1", "amount": 950},
        "F6",
        "F6",
        NONE,
    ),
    ({"label_is_fraud": None, "label_fraud_type": "", "amount": 950}, "F6", "F6", "F6"),
    ({"label_is_fraud": True}, "", NONE, MODEL),
    (TRANSFER | {"amount": math.nan, "input_score": math.nan}, "", NONE, NONE),
    ({"amount": None, "event_time": at(hours=-9)}, "F1", "F1", "F1"),
]


@pytest.fixture(scope="module")
def judged(spark):
    df = create_df(
        spark, [transaction(seq, **case[0]) for seq, case in enumerate(CASES)]
    )
    stream, direct = (
        outcome(policy, sender_score()) for policy in (STREAM_POLICY, DIRECT_POLICY)
    )
    verdicts_df = df.select("seq", STREAM_RULES.all_matches(), stream, direct)
    return collect_by_key(verdicts_df.toDF("seq", "rules", "stream", "direct"))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_boundary(judged, number):
    row = judged[number]
    assert (row["rules"], row["stream"], row["direct"]) == CASES[number][1:]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"enabled": ("F7", "F2")}, "F7"),
        ({"wire_limit": 7_000}, "F7"),
        ({"enabled": ()}, MODEL),
    ],
)
def test_rule_limits_order_and_threshold_are_configurable(spark, changes, expected):
    policy = StreamPolicy(threshold=0.05, rules=replace(STREAM_RULES, **changes))
    df = create_df(spark, [transaction(1, amount=6_000, **TRANSFER)])
    assert column(df.withColumn("type", outcome(policy, sender_score())), "type") == [
        expected
    ]
