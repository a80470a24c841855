"""Tests for publishing capped lists, totals and profiles to serving stores and reading them back."""

import json
import uuid

import pytest

from riskgate.plans.screening.direct import direct_service_job
from riskgate.schemas import ALERT_FIELDS, LIVE_FIELDS, STREAM_LIVE_FIELDS, wire_name
from riskgate.sources.feeds import parse_alerts, parse_live_records
from riskgate.sources.screening_tables import FeedConfig
from riskgate.sources.serving import (
    LIVE_LIST,
    FolderServingStore,
    RedisServingStore,
    publish_screening,
)
from riskgate.sqltext import load_sql
from riskgate.streaming.screening import serving_store_job
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.rows import create_df, profile, screen_single_batch, transaction


class FakeRedis:
    """In-memory fake of the Redis commands the library uses. Also acts as its own pipeline."""

    def __init__(self):
        self.values, self.replies = {}, []

    def pipeline(self, transaction):
        assert transaction
        return self

    def transaction(self, func, *watched_keys):
        func(self)

    def multi(self):
        pass

    def get(self, key):
        return self.values.get(key)

    def set(self, key, value):
        self.values[key] = str(value)

    def lpush(self, key, *items):
        self.values[key] = [*reversed(items), *self.values.get(key, [])]

    def ltrim(self, key, start, end):
        self.values[key] = self.values[key][start : end + 1]

    def hset(self, key, mapping):
        self.values.setdefault(key, {}).update(mapping)

    def hgetall(self, key):
        self.replies.append(self.values.get(key, {}))

    def lrange(self, key, start, end):
        self.replies.append(self.values.get(key, [])[start : end + 1 or None])

    def execute(self):
        replies, self.replies = self.replies, []
        return replies


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_lists_contain_latest_records_as_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    entries = collect_rows(serving_store_job(spark, data_dir))
    for entry in entries:
        record = json.loads(entry.pop("payload"))
        fields = STREAM_LIVE_FIELDS if entry["list_name"] == LIVE_LIST else ALERT_FIELDS
        assert list(record) == list(map(wire_name, fields))
        assert next(iter(record.values())) == entry["record_id"]
        assert (record["fraud_score"], record["latency_ms"]) == (
            entry["fraud_score"],
            0,
        )
    assert_same_rows(entries, run_duckdb_query(data_dir, load_sql("served_entries")))


def test_direct_service_lists_highest_sequence_numbers_regardless_of_arrival_order(
    spark, awkward_dir
):
    entries = collect_rows(direct_service_job(spark, awkward_dir))
    for entry in entries:
        record = json.loads(entry.pop("payload"), parse_constant=pytest.fail)
        fields = LIVE_FIELDS if entry["list_name"] == LIVE_LIST else ALERT_FIELDS
        assert list(record) == list(map(wire_name, fields))
        assert record["fraud_type"] == entry["fraud_type"]
    assert_same_rows(
        entries, run_duckdb_query(awkward_dir, load_sql("direct_served_entries"))
    )


def test_folder_and_redis_stores_serve_latest_state_after_replays(
    spark, tmp_path, store, model
):
    fake_redis = FakeRedis()
    feeds = FeedConfig(live_size=3, alert_size=5)
    serving_stores = [
        FolderServingStore(spark, f"{tmp_path}/lists"),
        RedisServingStore(lambda: fake_redis),
    ]
    assert all(
        df.isEmpty()
        for serving in serving_stores
        for df in serving.dashboard_inputs(spark)
    )

    rows = [transaction(seq, amount=950 if seq % 2 else 10) for seq in range(5)]
    older, newer = (
        screen_single_batch(create_df(spark, batch), store, model, feeds=feeds)
        for batch in (rows[:2], rows[2:])
    )
    for snapshot in (older, newer, newer, older):
        for serving in serving_stores:
            publish_screening(snapshot, feeds, serving)

    for serving in serving_stores:
        counters_df, alert_feed_df, live_feed_df = serving.dashboard_inputs(spark)
        live_records = parse_live_records(live_feed_df).orderBy("push_seq").collect()
        assert [record.transaction_id for record in live_records] == [
            "t-2",
            "t-3",
            "t-4",
        ]
        assert parse_alerts(alert_feed_df).count() == 2
        assert dict(counters_df.collect())["total_transactions"] == "5"


def test_executors_write_one_hash_per_profile(spark, tmp_path):
    class RecordingRedis:
        def pipeline(self, transaction):
            return self

        def hset(self, key, mapping):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps([key, mapping]))

        def execute(self):
            pass

    profiles_df = create_df(
        spark, [profile("ann"), profile("bob", usual_country=None)], "stored_profiles"
    )
    RedisServingStore(RecordingRedis).publish_profiles(profiles_df)
    hashes = dict(json.loads(file.read_text()) for file in tmp_path.iterdir())
    assert hashes["user:profiles:ann"]["usual_categories"] == '["home"]'
    assert hashes["user:profiles:ann"]["avg_amount"] == "100.0"
    assert hashes["user:profiles:bob"]["usual_country"] == ""
