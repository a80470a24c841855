"""Serving stores that expose the capped live and alert lists and the totals to a dashboard."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.json_fields import json_record
from riskgate.schemas import (
    ALERT_FIELDS,
    LIVE_FIELDS,
    PROFILE_FIELDS,
    STREAM_LIVE_FIELDS,
)
from riskgate.session import run_concurrently
from riskgate.sources.screening_tables import FeedConfig
from riskgate.sources.store import Commit, Snapshot, TableStore
from riskgate.sources.tables import table_schema

# Keys for the lists, totals and profiles in the key-value store.
LIVE_LIST = "transactions:live"
ALERT_LIST = "fraud:alerts"
TOTALS_KEY = "pipeline:stats"
VERSION_KEY = "pipeline:version"
PROFILE_KEY_PREFIX = "user:profiles:"

PROFILES_PER_REQUEST = 1_000


class DashboardInputs(NamedTuple):
    """A point-in-time snapshot of the counters and both feeds."""

    counters: DataFrame
    alert_feed: DataFrame
    live_feed: DataFrame


class ServingStore(Protocol):
    """Interface for publishing and reading screening state."""

    def publish(
        self, version: int, entries_df: DataFrame, counters_df: DataFrame
    ) -> None:
        """Atomically replace both lists and the totals if ``version`` is newer than the store's."""

    def publish_profiles(self, profiles_df: DataFrame) -> None:
        """Publish the current profile for each user."""

    def dashboard_inputs(self, spark: SparkSession) -> DashboardInputs:
        """Read the latest published state, using the stored counter and feed schemas."""


class FolderServingStore:
    """A file-backed alternative to a key-value serving store."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def publish(
        self, version: int, entries_df: DataFrame, counters_df: DataFrame
    ) -> None:
        """Atomically commit the lists and totals if ``version`` is newer than the last published."""

        def write(commit: Commit) -> None:
            tables = {"lists": entries_df, "counters": counters_df}
            run_concurrently(
                commit.spark,
                [partial(commit.replace, *table) for table in tables.items()],
            )

        self._store.apply("screening", version, write)

    def publish_profiles(self, profiles_df: DataFrame) -> None:
        """Replace the ``profiles`` table."""
        with self._store.commit("profiles") as commit:
            commit.replace("profiles", profiles_df.select(*PROFILE_FIELDS))

    def entries(self) -> DataFrame:
        """Read the entries of both lists."""
        return self._store.read("lists")

    def dashboard_inputs(self, spark: SparkSession) -> DashboardInputs:
        """Read the latest version, or return empty DataFrames if nothing has been published."""
        snapshot = self._store.latest()
        lists_df = snapshot.read(
            "lists", "list_name string, list_index int, payload string"
        )

        def build_feed(list_name: str) -> DataFrame:
            entries_df = lists_df.where(F.col("list_name") == list_name)
            push_seq = (-F.col("list_index")).cast("long")
            return entries_df.select(
                push_seq.alias("push_seq"), F.col("payload").alias("item")
            )

        # There are only a few counters, so use one partition to aggregate them without a shuffle.
        counters_df = snapshot.read(
            "counters", table_schema("stored_counters")
        ).coalesce(1)
        return DashboardInputs(
            counters_df, build_feed(ALERT_LIST), build_feed(LIVE_LIST)
        )


class RedisServingStore:
    """A Redis store. ``connect`` must be picklable and return a client that decodes responses."""

    def __init__(self, connect: Callable[[], object]):
        self._connect = connect

    @classmethod
    def from_url(cls, url: str) -> "RedisServingStore":
        """Create a store from a Redis URL. Requires the optional ``redis`` package."""

        def connect():
            import redis

            return redis.Redis.from_url(url, decode_responses=True)

        return cls(connect)

    def publish(
        self, version: int, entries_df: DataFrame, counters_df: DataFrame
    ) -> None:
        """Set the capped lists and absolute totals in one transaction, watching the version key."""
        oldest_first = entries_df.orderBy(F.desc("list_index")).collect()
        totals = counters_df.collect()

        def write(transaction) -> None:
            if int(transaction.get(VERSION_KEY) or 0) >= version:
                return
            transaction.multi()
            for name in (LIVE_LIST, ALERT_LIST):
                payloads = [
                    entry.payload for entry in oldest_first if entry.list_name == name
                ]
                if payloads:
                    transaction.lpush(name, *payloads)
                    transaction.ltrim(name, 0, len(payloads) - 1)
            transaction.hset(TOTALS_KEY, mapping=dict(totals))
            transaction.set(VERSION_KEY, version)

        self._connect().transaction(write, VERSION_KEY)

    def publish_profiles(self, profiles_df: DataFrame) -> None:
        """Write one hash per user from the executors. Nulls are written as empty strings."""
        connect = self._connect

        def write_partition(rows: Iterator[Row]) -> None:
            pipeline = connect().pipeline(transaction=False)
            while chunk := list(islice(rows, PROFILES_PER_REQUEST)):
                for (profile,) in chunk:
                    hash_fields = {name: value or "" for name, value in profile.items()}
                    pipeline.hset(
                        PROFILE_KEY_PREFIX + profile["user_id"], mapping=hash_fields
                    )
                pipeline.execute()

        profile_map = F.from_json(json_record(PROFILE_FIELDS), "map<string,string>")
        profiles_df.select(profile_map).foreachPartition(write_partition)

    def dashboard_inputs(self, spark: SparkSession) -> DashboardInputs:
        """Read the totals and both capped lists in one transaction."""
        transaction = self._connect().pipeline(transaction=True)
        transaction.hgetall(TOTALS_KEY)
        for name in (ALERT_LIST, LIVE_LIST):
            transaction.lrange(name, 0, -1)
        totals, alerts, live_records = transaction.execute()

        def build_feed(newest_first: list[str]) -> DataFrame:
            items = [(-index, item) for index, item in enumerate(newest_first)]
            return spark.createDataFrame(items, table_schema("alert_feed"))

        counters_df = spark.createDataFrame(
            list(totals.items()), table_schema("stored_counters")
        )
        return DashboardInputs(
            counters_df, build_feed(alerts), build_feed(live_records)
        )


def open_serving_store(spark: SparkSession, location: str) -> ServingStore:
    """Open a Redis store for a ``redis://`` or ``rediss://`` URL, otherwise a file-backed store."""
    if location.startswith(("redis://", "rediss://")):
        return RedisServingStore.from_url(location)
    return FolderServingStore(spark, location)


def make_publisher(
    feeds: FeedConfig, serving: ServingStore | None
) -> Callable[[Snapshot], None] | None:
    """Return a post-commit callback that publishes screening state, or None if there is no store."""
    return partial(publish_screening, feeds=feeds, serving=serving) if serving else None


def publish_screening(
    screening: Snapshot, feeds: FeedConfig, serving: ServingStore
) -> None:
    """Publish the recent feeds and totals from a committed screening snapshot."""
    is_direct = F.col("source_path") == "direct"
    live_payload = F.when(is_direct, json_record(LIVE_FIELDS)).otherwise(
        json_record(STREAM_LIVE_FIELDS)
    )
    # This window runs on one capped feed at a time, coalesced to one partition to avoid a shuffle.
    list_index = F.row_number().over(Window.orderBy(*feeds.newest_first())) - 1

    def build_entries(
        list_name: str, table: str, id_col: str, payload: Column
    ) -> DataFrame:
        feed_df = screening.read(table).coalesce(1)
        return feed_df.select(
            F.lit(list_name).alias("list_name"),
            list_index.alias("list_index"),
            "source_path",
            "arrival_no",
            "transaction_id",
            F.col(id_col).alias("record_id"),
            "fraud_type",
            "fraud_score",
            (F.lit(True) if list_name == ALERT_LIST else F.col("is_fraud")).alias(
                "is_fraud"
            ),
            payload.alias("payload"),
        )

    live_df = build_entries(LIVE_LIST, "recent_live", "transaction_id", live_payload)
    alerts_df = build_entries(
        ALERT_LIST, "recent_alerts", "alert_id", json_record(ALERT_FIELDS)
    )
    serving.publish(
        screening.version, live_df.unionByName(alerts_df), screening.read("counters")
    )
