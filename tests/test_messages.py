"""Tests for message wire formats. All messages, including the corrupted ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from riskgate.functions.times import parse_iso_time
from riskgate.plans.ingest.decoding import decode_topic
from riskgate.plans.screening.publishing import to_messages
from riskgate.sources import messages
from riskgate.sources.feeds import parse_live_records
from riskgate.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.compare import collect_by_key, column, collect_rows
from tests.rows import NOON, at, create_df, make_message, transaction

# Each case is (raw payload, expected status, expected values for a subset of decoded fields).
PAYLOAD_CASES = [
    (b"", "empty", {}),
    (b" ", "malformed", {}),
    (b"null", "malformed", {}),
    (b'[{"transaction_id": "a"}]', "malformed", {"transaction_id": None}),
    (b'{"transaction_id": "a", "amount": 1', "malformed", {"transaction_id": None}),
    (b'{"transaction_id": "a"} tail', "malformed", {}),
    (b'{"transaction_id": "a"}, {"transaction_id": "b"}', "malformed", {}),
    (b'{"transaction_id": "a"}],"seal":"0"}', "malformed", {}),
    (b'{"transaction_id": "a",}', "malformed", {}),
    (b"{'transaction_id': 'a'}", "malformed", {}),
    (b'{"transaction_id": "caf\xe9"}', "malformed", {}),
    (b'{"transaction_id": "a", "country": "F\nR"}', "malformed", {}),
    (b'{"transaction_id": "a", "country": "FR\n}', "malformed", {}),
    (b'{"transaction_id": "a", "amount": 007}', "malformed", {}),
    (b"{}", "no_id", {}),
    (b'{"Transaction_ID": "a", "fee": {"transaction_id": "b"}}', "no_id", {}),
    (
        b'{"amount": "12.5", "country": "FR"}',
        "bad_field",
        {"amount": None, "country": "FR"},
    ),
    (b'{"transaction_id": "a", "amount": "NaN"}', "bad_field", {}),
    (b'{"transaction_id": "a", "latitude": true}', "bad_field", {"latitude": None}),
    (
        b'{"transaction_id": "a", "longitude": [1]}',
        "bad_field",
        {"transaction_id": "a"},
    ),
    (
        b'{"transaction_id": "a", "timestamp": 20240310}',
        "bad_field",
        {"event_time": None},
    ),
    (b'{"transaction_id": "a", "timestamp": ""}', "bad_field", {}),
    (
        b'{"transaction_id": "a", "amount": NaN, "timestamp": null}',
        "ok",
        {"amount": None},
    ),
    (b'{"transaction_id": "a", "amount": 1e3}', "ok", {"amount": 1_000}),
    (b'{"transaction_id": "a", "amount": 1, "amount": 2}', "ok", {"amount": 2}),
    (b'{"transaction_id": 7, "user_id": [1,true]}', "ok", {"user_id": "[1,true]"}),
    (b'\n{"user_id":\t"\\u00e9\\n",\n"transaction_id": ""} ', "ok", {"user_id": "é\n"}),
    (
        b'{"transaction_id": "a", "device_fingerprint": NaN}',
        "ok",
        {"device_fingerprint": None},
    ),
    (b'{"transaction_id": "NaN", "country": "\\" NaN,"}', "ok", {"country": '" NaN,'}),
    (b'{"transaction_id": NaN}', "no_id", {}),
    (b'{"transaction_id": "a", "timestamp": NaN}', "ok", {"event_time": None}),
    (b'{"transaction_id": "a", "amount": +INF}', "malformed", {}),
    (b'{"transaction_id": "a", "amount": -INF}', "malformed", {}),
    (b'{"transaction_id": "a", "amount": Infinity}', "malformed", {}),
    (b'{"transaction_id": "a", "fee": [-Infinity]}', "malformed", {}),
    (b'{"transaction_id": "a", "amount": -NaN}', "malformed", {}),
    (b'{"transaction_id": "a", 1: 2}', "malformed", {}),
    (b'{"transaction_id": 1.50}', "ok", {"transaction_id": "1.50"}),
    (b'{"transaction_id": 1e2}', "ok", {"transaction_id": "1e2"}),
    (b'{"transaction_id": false}', "ok", {"transaction_id": "false"}),
    (
        b'{"user_id": 12345678901234567890.123}',
        "no_id",
        {"user_id": "12345678901234567890.123"},
    ),
    (b'{"user_id": { "a" : [1.50, null] }}', "no_id", {"user_id": '{"a":[1.50,null]}'}),
    (
        b'{"transaction_id": "a", "amount": {"x":1,"x":2}}',
        "bad_field",
        {"transaction_id": "a"},
    ),
]

TIMESTAMP_CASES = {
    "2024-03-10T12:00:00Z": NOON,
    "2024-03-10T12:00:00": NOON,
    "2024-03-10 12:00:00.000001": at(microseconds=1),
    "2024-03-10T12:00:00.123456789Z": at(microseconds=123_456),
    "2024-03-10T14:00:00+02:00": NOON,
    "2024-03-10T08:30:00.5-0330": at(seconds=0.5),
    "2024-03-10T13:00+01": NOON,
    "20240310T120000,25": at(seconds=0.25),
    "2024-03-10": datetime(2024, 3, 10, tzinfo=UTC),
    "2024-02-30T12:00:00Z": None,
    "2024-03-10T25:00:00": None,
    "2024-03-10T12:00:00 Europe/Paris": None,
    "10/03/2024 12:00": None,
    "2024": None,
    "12:00": None,
    "now": None,
    "None": None,
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [
        make_message(offset, payload)
        for offset, (payload, _, _) in enumerate(PAYLOAD_CASES)
    ]
    return collect_by_key(
        messages.decode(create_df(spark, rows, "topic_messages")), "msg_offset"
    )


@pytest.mark.parametrize("offset", range(len(PAYLOAD_CASES)))
def test_decode_returns_expected_status_and_fields(decoded, offset):
    payload, expected_status, expected_fields = PAYLOAD_CASES[offset]
    assert decoded[offset]["status"] == expected_status, payload
    assert {name: decoded[offset][name] for name in expected_fields} == expected_fields


def test_decode_matches_python_json_parser_on_corrupted_messages(spark):
    rng = random.Random(6)
    valid_payload = make_message(1, country="é")["msg_value"]
    corrupted = [valid_payload[:length] for length in range(1, len(valid_payload))]
    for _ in range(20_000):
        position, byte = rng.randrange(len(valid_payload)), rng.choice(
            b'{}[]",:\\ \n\0\xff0e.-+x/#'
        )
        corrupted.append(
            valid_payload[:position]
            + bytes([byte])
            + valid_payload[position + rng.randrange(3) :]
        )

    def try_parse_json(payload: bytes) -> dict | None:
        try:
            return json.loads(payload.decode("utf-8"))
        except ValueError:
            return None

    topic_df = create_df(
        spark,
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(corrupted)
        ],
        "topic_messages",
    )
    decoded_df = messages.decode(topic_df).select("msg_offset", "status", "amount")
    for offset, status, amount in decoded_df.collect():
        expected = try_parse_json(corrupted[offset])
        assert (status == "malformed") == (expected is None), corrupted[offset]
        assert status != "ok" or amount == expected.get("amount"), corrupted[offset]


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    input_df = spark.createDataFrame(
        [(text,) for text in TIMESTAMP_CASES], "text string"
    )
    parsed = collect_rows(input_df.withColumn("time", parse_iso_time(F.col("text"))))
    assert {row["text"]: row["time"] for row in parsed} == TIMESTAMP_CASES


def test_invalid_messages_are_quarantined_with_raw_payload(spark, store):
    rows = [
        make_message(1),
        make_message(2, b"\xff{"),
        make_message(3) | {"msg_value": None},
    ]
    result = decode_topic(create_df(spark, rows, "topic_messages"), store)
    quarantined = collect_by_key(result.read("quarantine"), "msg_offset")
    actual = {
        offset: (row["status"], row["msg_value"]) for offset, row in quarantined.items()
    }
    assert actual == {2: ("malformed", b"\xff{"), 3: ("empty", None)}


def test_feed_type_mismatch_nulls_only_affected_field(spark):
    item = '{"user_id": 7, "amount": "5", "is_fraud": 1, "country": "FR", "ip_address": null}'
    feed_df = create_df(
        spark,
        [{"push_seq": 1, "item": item}, {"push_seq": 2, "item": "7"}],
        "live_feed",
    )
    (record,) = collect_rows(parse_live_records(feed_df))
    non_null_fields = {
        name: value for name, value in record.items() if value is not None
    }
    assert non_null_fields == {"push_seq": 1, "source_path": "direct", "country": "FR"}


def test_open_topic_resolves_kafka_uri_or_folder_path():
    assert open_topic("kafka://a:1,b:2/payments") == KafkaTopic("a:1,b:2", "payments")
    assert open_topic("kafka://a:1") == KafkaTopic("a:1", "transactions")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")


def test_kafka_records_get_unique_offsets_preserving_partition_order(spark):
    kafka_df = spark.createDataFrame(
        [
            (b"ann", b"%d.%d" % partition_offset, *partition_offset, NOON)
            for partition_offset in [(0, 5), (1, 5), (0, 6)]
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    topic_df = from_kafka_records(kafka_df)
    assert len(set(column(topic_df, "msg_offset"))) == 3
    actual = collect_rows(to_kafka_records(topic_df.orderBy("msg_offset")))
    assert actual == [
        {"key": b"ann", "value": value} for value in (b"0.5", b"1.5", b"0.6")
    ]


def test_kafka_batches_preserve_per_user_order_and_rerun_skips_sent_messages(
    spark, tmp_path, model, monkeypatch
):
    batches, encoded_counts = [], []
    monkeypatch.setattr(
        KafkaTopic, "send", lambda _, batch_df: batches.append(collect_rows(batch_df))
    )

    def encode(transactions_df):
        encoded_counts.append(transactions_df.count())
        return to_messages(transactions_df, model)

    users = ["ann", "bob", "ann", None]
    rows = [transaction(seq, user_id=users[seq % 4]) for seq in reversed(range(64))]
    topic = KafkaTopic("a:1", ledger=str(tmp_path / "ledger"), messages_per_batch=20)
    assert [
        topic.publish(create_df(spark, input_rows), encode)
        for input_rows in (rows[4:], rows)
    ] == [60, 4]
    assert (encoded_counts, list(map(len, batches))) == ([60, 4], [20, 20, 20, 4])
    sent_offsets = [
        row["msg_offset"]
        for batch in batches
        for row in batch
        if row["msg_key"] == b"ann"
    ]
    assert sent_offsets == list(range(0, 64, 2))
