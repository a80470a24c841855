"""Tests that incremental table loads are idempotent and atomic."""

import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskgate.plans.ingest.history import upsert_load
from riskgate.plans.profiles.loading import load_amount_stats, load_profiles
from riskgate.plans.screening.backfill import backfill
from riskgate.schemas import TRANSACTION_FIELDS
from riskgate.sources import store as stores
from riskgate.sources.store import TableStore
from riskgate.streaming.file_drops import ingest_drops
from tests.compare import collect_by_key, column, collect_rows
from tests.rows import (
    as_json,
    at,
    counters,
    create_df,
    make_message,
    profile,
    transaction,
)


def with_failing_column(df, col_name: str):
    """Return the DataFrame with the given string column set to raise an error when evaluated."""
    return df.withColumn(
        col_name, F.raise_error("A failure made up for the test.").cast("string")
    )


def test_upsert_keeps_latest_row_per_key_and_limits_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 2)
    for batch_id in range(4):
        with store.commit("writer", batch_id) as commit:
            updates_df = spark.range(batch_id, batch_id + 2).withColumn(
                "step", F.lit(batch_id)
            )
            commit.upsert("table", updates_df, ["id"])
    assert sorted(store.read("table").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(store.latest().folders("table")) == 2


def test_compaction_merges_small_appends_and_skips_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_FOLDERS", 3)
    with store.commit("writer") as commit:
        commit.append("table", spark.range(50_000))
    (large_folder,) = store.latest().folders("table")
    for batch_id in range(1, 4):
        with store.commit("writer", batch_id) as commit:
            commit.append("table", spark.range(-batch_id, 1 - batch_id))
    assert column(store.read("table"), "id") == list(range(-3, 50_000))
    assert store.latest().folders("table")[:-1] == [large_folder]


def test_later_concurrent_commit_fails(spark, store):
    other_store = TableStore(spark, store.root.path)
    with pytest.raises(FileExistsError), store.commit("slow") as slow_commit:
        slow_commit.append("table", spark.range(1))
        with other_store.commit("fast") as fast_commit:
            fast_commit.append("table", spark.range(5, 6))
    assert column(store.read("table"), "id") == [5]


def test_exactly_one_concurrent_writer_commits_each_version(spark, store):
    barrier = Barrier(2, timeout=60)

    def attempt_commits(writer: str) -> list[bool]:
        writer_store = TableStore(spark, store.root.path)
        outcomes = []
        for batch_id in range(100):
            barrier.wait()
            try:
                with writer_store.commit(writer, batch_id):
                    barrier.wait()
                outcomes.append(True)
            except FileExistsError:
                outcomes.append(False)
        return outcomes

    with ThreadPoolExecutor(2) as pool:
        assert all(
            a_committed != b_committed
            for a_committed, b_committed in zip(*pool.map(attempt_commits, "ab"))
        )
    assert store.latest().version == 100


def test_apply_retries_on_commit_conflict_without_rewriting_appended_rows(spark, store):
    other_store = TableStore(spark, store.root.path)

    def write_batch(commit) -> None:
        commit.append("table", spark.range(1))
        commit.replace("size", commit.read("table").groupBy().count())
        other_store.apply(
            "fast",
            0,
            lambda other_commit: other_commit.append("table", spark.range(5, 6)),
        )

    assert store.apply("slow", 0, write_batch) and not store.apply(
        "slow", 0, write_batch
    )
    assert column(store.read("table"), "id") == [0, 5]
    assert column(store.read("size"), "count") == [2]
    assert len(store.root.names("table")) == 2


def test_store_deletes_only_its_own_superseded_folders(spark, store):
    folders = []
    for writer in (TableStore(spark, store.root.path), store, store):
        with writer.commit("writer") as commit:
            commit.replace("table", spark.range(1))
        folders += [Path(store.root.path_of(name)) for name in commit.folders("table")]
    assert all(folder.exists() for folder in folders)
    store.free_superseded(grace_seconds=0)
    assert [folder.exists() for folder in folders] == [True, False, True]


def test_correction_moves_transaction_and_rewrites_only_affected_partitions(
    spark, store
):
    initial_rows = [transaction(seq, event_time=at(days=seq)) for seq in (1, 2, 3)]
    initial_rows += [
        transaction(4, event_time=None),
        transaction(5, transaction_id=None),
    ]
    upsert_load(create_df(spark, initial_rows), store)
    initial_folders = set(store.latest().folders("history"))
    corrected = transaction(
        9, transaction_id="t-2", amount=None, event_time=at(days=-5)
    )
    stale = transaction(0, transaction_id="t-4", amount=1.0, event_time=at(days=-9))
    for _ in range(2):
        upsert_load(create_df(spark, [corrected, stale]), store)

    columns = (
        "transaction_id",
        "first_seq",
        "last_seq",
        "deliveries",
        "amount",
        "event_day",
    )
    assert sorted(store.read("history").select(*columns).collect()) == [
        ("t-1", 1, 1, 1, 100.0, date(2024, 3, 11)),
        ("t-2", 2, 9, 2, None, date(2024, 3, 5)),
        ("t-3", 3, 3, 1, 100.0, date(2024, 3, 13)),
        ("t-4", 0, 4, 2, 100.0, None),
    ]
    unchanged_folders = initial_folders & set(store.latest().folders("history"))
    assert sorted(folder[-10:] for folder in unchanged_folders) == [
        "2024-03-11",
        "2024-03-13",
    ]
    assert column(store.read("quarantine"), "seq") == [5]


def test_failed_history_load_leaves_table_unchanged(spark, store):
    upsert_load(create_df(spark, [transaction(1)]), store)
    with pytest.raises(PySparkException, match="made up"):
        upsert_load(
            with_failing_column(
                create_df(spark, [transaction(2, transaction_id="t-1")]), "country"
            ),
            store,
        )
    assert column(store.read("history"), "last_seq") == [1]


def test_profile_load_and_counter_reset_are_atomic(spark, store):
    profiles_df = create_df(spark, [profile("ann"), profile("bob")], "stored_profiles")
    stored_counters = counters(
        total_transactions="9", total_frauds="2", last_update="yesterday"
    )
    stored_counters = create_df(spark, stored_counters, "stored_counters")

    def make_update_df(update_seq: int, country: str):
        updated_profile = profile("ann", usual_country=country) | {
            "update_seq": update_seq
        }
        return create_df(spark, [updated_profile], "profile_updates")

    counter_values = dict(
        load_profiles(profiles_df, make_update_df(1, "MA"), stored_counters, store)
        .read("counters")
        .collect()
    )
    expected = {
        "total_transactions": "0",
        "total_frauds": "0",
        "last_update": "yesterday",
    }
    assert counter_values == expected | {
        "pipeline_start": counter_values["pipeline_start"]
    }

    with pytest.raises(PySparkException, match="made up"):
        load_profiles(
            profiles_df,
            with_failing_column(make_update_df(2, "US"), "usual_device"),
            stored_counters,
            store,
        )
    assert column(store.read("profiles"), "usual_country") == ["FR", "MA"]
    assert dict(store.read("counters").collect()) == counter_values
    load_profiles(profiles_df, make_update_df(2, "US"), stored_counters, store)
    assert column(store.read("profiles"), "usual_country") == ["FR", "US"]


def test_incremental_amount_stats_match_full_recomputation(spark, store):
    existing_amounts = [90.0, 100.0, 110.0]
    new_amounts = [1e9 + 1, 7.0, 250.5]
    profiles_df = create_df(
        spark, [profile("ann", total_transactions=3)], "stored_profiles"
    )
    for batch_index, amount in [
        *enumerate([*new_amounts, math.nan]),
        (1, new_amounts[1]),
    ]:
        seq_user_pairs = enumerate(["ann", "new"], start=2 * batch_index)
        batch = [
            transaction(seq, user_id=user, amount=amount)
            for seq, user in seq_user_pairs
        ]
        load_amount_stats(profiles_df, create_df(spark, batch), store)
    merged = collect_by_key(store.read("profiles"), "user_id")
    for user, amounts in {
        "ann": existing_amounts + new_amounts,
        "new": new_amounts,
    }.items():
        assert merged[user]["total_transactions"] == len(amounts)
        assert merged[user]["avg_amount"] == pytest.approx(statistics.mean(amounts))
        assert merged[user]["std_amount"] == pytest.approx(statistics.stdev(amounts))
    assert merged["ann"]["usual_device"] == "phone"


def test_backfill_overwrites_only_requested_dates(spark, store, model):
    def make_topic_df(amounts: list[float]):
        messages = [
            make_message(n, amount=amount, received_at=at(days=n))
            for n, amount in enumerate(amounts)
        ]
        return create_df(spark, messages, "topic_messages")

    backfill(make_topic_df([901, 902, 903, 904]), model, store)
    date_range = date(2024, 3, 11), date(2024, 3, 12)
    alerts_df = backfill(make_topic_df([911, 912, 10, 914]), model, store, date_range)
    assert column(alerts_df, "amount") == [901, 904, 912]


def test_files_are_ingested_once_and_bad_lines_are_quarantined_with_file_name(
    spark, tmp_path, store
):
    def write_input_file(day: int, *lines: str) -> None:
        folder = tmp_path / "drops" / f"arrival_day=2024-03-{day}"
        folder.mkdir(parents=True)
        (folder / "lines.json").write_text("\n".join(lines), encoding="utf-8")

    def make_json_line(seq: int, **overrides) -> str:
        return as_json(
            transaction(0, **overrides) | {"seq": seq}, ["seq", *TRANSACTION_FIELDS]
        )

    # The truncated JSON line is synthetic test data.
    write_input_file(
        11,
        make_json_line(2**60 + 1, country=" é\n"),
        '{"seq": 2, "transac',
        make_json_line(3, transaction_id=None),
    )
    ingest_drops(spark, tmp_path / "drops").catch_up(store)
    write_input_file(10, make_json_line(4, country=""))
    for _ in range(2):
        ingested = ingest_drops(spark, tmp_path / "drops").catch_up(store)

    rows = (
        ingested.read("transactions")
        .select("seq", F.day("arrival_day"), "country")
        .collect()
    )
    assert sorted(rows) == [(4, 10, ""), (2**60 + 1, 11, " é\n")]
    quarantined = collect_rows(ingested.read("quarantine"))
    assert sorted(row["status"] for row in quarantined) == ["malformed", "no_id"]
    assert all(
        row["file_name"].endswith("2024-03-11/lines.json") for row in quarantined
    )
