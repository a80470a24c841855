"""Synthetic tables with ties, boundary values, malformed text and a hot user (40% of rows)."""

import math
import random

from riskgate.schemas import ALERT_FIELDS, LIVE_FIELDS, STREAM_LIVE_FIELDS
from tests.rows import (
    MODEL_TABLES,
    as_json,
    at,
    counters,
    make_message,
    profile,
    transaction,
)

NAN, INF = math.nan, math.inf

EDGE_CASE_USERS = ["", " hot", "Hot", "é", "😀", None]
USERS = ["hot"] * 20 + [f"user-{number}" for number in range(24)] + EDGE_CASE_USERS
EDGE_CASE_SCORES = [0, 0.07, 0.69995, 0.69996, 0.7, 0.70001, 1, 1.5, -1, NAN, INF, None]

COLUMN_CHOICES = {
    "currency": ["EUR"] * 6 + ["MAD", "USD", "eur", "€", "", None],
    "transaction_type": ["PAYMENT", "TRANSFER", "CASH_OUT"] * 4 + [" PAYMENT", None],
    "merchant_category": ["home", "travel", "food_dining"] * 4
    + ["Travel", "a,b", "", None],
    "country": ["FR"] * 6 + ["MA", "US", "fr", "", 'ZZ, "n/a"', "FR\n", None],
    "ip_address": ["10.0.0.1", "10.0.0.2"] * 8
    + ["127.0.0.1", "10.127.0.1", "::1", "", None],
    "latitude": [45.0, 45.2, 45.6, 46.1, 30.0, -0.3, 0.0, 90.0] * 2
    + [999.0, NAN, INF, None],
    "longitude": [2.0, 2.6, 3.1, 0.0, -180.0, 179.9] * 3 + [-999.0, NAN, None],
    "label_fraud_type": [None] * 12 + ["", "F1", "F2", "F7", "F9"],
    "input_score": [0.1] * 9 + EDGE_CASE_SCORES,
    "latency_ms": [50.0, 50.0, 120.5, 0.0, -3.0, 299.9, NAN, INF, None],
}

BOUNDARY_AMOUNTS = [
    500,
    899.99,
    900,
    950,
    999.99,
    1000,
    2000,
    2000.01,
    3000,
    3000.01,
    5000.01,
    10_000,
]
EDGE_CASE_AMOUNTS = [
    10_000.01,
    0.0,
    -950.0,
    0.01,
    0.02,
    2_480_000.75,
    NAN,
    INF,
    -INF,
    None,
]
EDGE_CASE_DEVICES = [None, "", "Unknown_Device", "UNKNOWN_DEVICE"]
MALFORMED_JSON = [
    "",
    "ok",
    "7",
    "[]",
    "null",
    '{"amount": 1',
    '{"user_id": "hot"} and more',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    transactions = generate_edge_case_transactions(rng, 900)
    rng.shuffle(transactions)
    users = sorted(set(USERS) - {None})
    updates = [
        _random_profile(rng, rng.choice(USERS)) | {"update_seq": n - 9}
        for n in range(150)
    ]
    return MODEL_TABLES | {
        "bank_transactions": transactions,
        "topic_messages": [
            _random_message(rng, row)
            for row in generate_edge_case_transactions(rng, 700)
        ],
        "alert_feed": [
            _random_feed_item(rng, row, ALERT_FIELDS)
            for row in generate_edge_case_transactions(rng, 400)
        ],
        "live_feed": [
            _random_feed_item(rng, row, rng.choice([LIVE_FIELDS, STREAM_LIVE_FIELDS]))
            for row in generate_edge_case_transactions(rng, 120)
        ],
        "stored_profiles": [
            _random_profile(rng, user) for user in [*users[2:-5], "idle"]
        ],
        "profile_updates": updates + updates[:20],
        "fraud_types": [{"fraud_type": "F1", "type_name": "Card misuse"}],
        "stored_counters": counters(
            total_transactions="12", total_frauds="1.5", note="kept"
        ),
        "counter_resets": [{"reset_at": at(days=days)} for days in (-99, 0, 0, 3, 99)],
    }


def generate_edge_case_transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate transactions in ``seq`` order. Arrival times may be out of order."""
    return [_random_transaction(rng, 3 * i - 30) for i in range(count)]


def _random_timestamp(rng: random.Random):
    """Pick a timestamp from a coarse grid so gaps often fall on or just off a window boundary."""
    return at(
        days=rng.choice([0, 0, 1, 1, 2, 7, 8, 14, 15, 31, 32]),
        minutes=rng.choice([0, 5, 10, 30, 60, 90, 690, 720, 750, 840, 1080]),
        microseconds=rng.choice([0, 0, 0, -1, 1]),
    )


def _random_transaction(rng: random.Random, seq: int) -> dict:
    user_idx = rng.randrange(len(USERS))
    timestamp = _random_timestamp(rng)
    typical_amount = round(rng.uniform(5, 90), 2)
    values = {name: rng.choice(options) for name, options in COLUMN_CHOICES.items()}
    fraud_prob = (
        (0.9 if values["latitude"] in (45.6, 46.1) else 0.1)
        if user_idx % 11 == 0
        else 0
    )
    return transaction(
        seq,
        transaction_id=rng.choice(
            [f"t-{seq}"] * 9 + ["copy", f"t-{seq - 300}", "", None]
        ),
        user_id=USERS[user_idx],
        amount=rng.choice([typical_amount] * 24 + BOUNDARY_AMOUNTS + EDGE_CASE_AMOUNTS),
        event_time=rng.choice([timestamp] * 12 + [_random_timestamp(rng), None]),
        device_fingerprint=rng.choice(
            [f"d-{user_idx}", f"d-{user_idx + 1}"] * 8 + EDGE_CASE_DEVICES
        ),
        label_is_fraud=rng.choice([rng.random() < fraud_prob] * 9 + [None]),
        received_at=timestamp,
        **values,
    )


def _replace_infinities(row: dict) -> dict:
    return {
        name: None if value in (INF, -INF) else value for name, value in row.items()
    }


def _random_message(rng: random.Random, row: dict) -> dict:
    bad_fields = [{}] * 20 + [
        {"amount": "12.5"},
        {"latitude": {"deg": 1}},
        {"event_time": "pending"},
    ]
    format_variants = [{}] * 8 + [
        {"event_time": "2024-03-10T03:30:00+02:00"},
        {"user_id": 42},
    ]
    body = (
        _replace_infinities(row) | rng.choice(format_variants) | rng.choice(bad_fields)
    )
    text = as_json(body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
    malformed_payloads = [b"\xff\xfe{}", *(text.encode() for text in MALFORMED_JSON)]
    payload = rng.choice([text.encode()] * 80 + malformed_payloads)
    return make_message(row["seq"], payload, received_at=row["received_at"])


def _random_feed_item(rng: random.Random, row: dict, fields) -> dict:
    timestamp = row["event_time"]
    record = _replace_infinities(row | {"fraud_score": row["input_score"]}) | {
        "alert_id": row["transaction_id"],
        "event_time": str(
            timestamp and timestamp.replace(tzinfo=None).isoformat(rng.choice("T "))
        ),
        "is_fraud": rng.choice([True, False, "true", None]),
        "fraud_type": rng.choice(
            ["F1", "F1", "F2", "F7", "ML_DETECTED", "f1", "", 3, None]
        ),
    }
    record |= rng.choice([{}] * 9 + [{"fraud_score": "high"}, {"fraud_score": 0.0005}])
    text = rng.choice([as_json(record, fields)] * 80 + MALFORMED_JSON)
    return {"push_seq": row["seq"], "item": text}


def _random_profile(rng: random.Random, user: str | None) -> dict:
    overrides = [{}] * 8 + [
        {"avg_amount": NAN},
        {"avg_amount": None, "usual_device": None},
        {"std_amount": 0.0, "total_transactions": 1},
        {"std_amount": NAN, "usual_country": None},
        {"total_transactions": 0},
        *(
            {"usual_categories": text}
            for text in ("[]", '["home", "tra', '["a", 1]', "home", None)
        ),
    ]
    created_at = rng.choice([_random_timestamp(rng)] * 9 + [None])
    return profile(user, created_at=created_at, **rng.choice(overrides))
