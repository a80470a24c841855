"""Tests that streaming results are unaffected by batch boundaries, stops, crashes and restarts."""

import os
import random
from dataclasses import replace
from itertools import batched
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskgate.session import (
    BATCH_BYTES_PER_CORE,
    MAX_SLICE_ROWS,
    MIN_SLICE_ROWS,
    new_scratch_path,
    scratch_space,
)
from riskgate.sources.replay import build_ordered_streams, stream_files
from riskgate.sources.store import TableStore
from riskgate.sources.tables import read_table
from riskgate.sqltext import load_sql
from riskgate.streaming import activity, deliveries, profiles, screening, totals
from riskgate.streaming.runner import StreamJob, run_parts_sequentially
from tests.compare import (
    assert_same_rows,
    column,
    get_physical_plan,
    collect_rows,
    run_duckdb_query,
)
from tests.parallel import start_cases
from tests.rows import at, deliver, create_df, read_rows, transaction

# Reference SQL query name -> (job builder, side input table, output table, arrival order column).
JOBS = {
    "stream_alerts": (screening.alert_on_scored, None, "alerts", None),
    "stream_running_counters": (totals.carry_totals, "stored_counters", "totals", None),
    "stream_hourly_alert_rate": (totals.count_by_hour, None, "hours", None),
    "stream_user_bursts": (activity.detect_bursts, None, "bursts", "seq"),
    "stream_user_sessions": (activity.track_sessions, None, "sessions", None),
    "stream_running_baseline": (activity.learn_baselines, None, "compared", "seq"),
    "stream_transfer_cash_out": (activity.match_drains, None, "drains", None),
    "stream_deduplicate": (deliveries.deduplicate, None, "passed", "seq"),
    "stream_late_arrivals": (deliveries.set_aside_late, None, "late", "seq"),
    "stream_profile_deviation": (
        profiles.find_deviations,
        "stored_profiles",
        "deviations",
        None,
    ),
    "stream_profile_upsert": (
        profiles.keep_profiles_current,
        "stored_profiles",
        "profiles",
        None,
    ),
}


def crash(*_) -> None:
    raise RuntimeError("A crash made up for the test.")


def run_with_crashes(job: StreamJob, store: TableStore) -> None:
    """Crash once after a batch's writes but before its commit, and once just after the commit."""

    def write_then_crash(commit, batch_df) -> None:
        crash(job.write_batch(commit, batch_df))

    for crashing_job in (
        replace(job, write_batch=write_then_crash),
        replace(job, on_commit=crash),
    ):
        with pytest.raises(StreamingQueryException, match="made up"):
            crashing_job.catch_up(store)


@pytest.fixture(scope="module")
def interrupted(request, cramped, awkward_dir, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("streams")

    def run_case(name: str) -> list[dict]:
        build_job, side_table, output_table, order_col = JOBS[name]
        input_table = (
            "profile_updates" if output_table == "profiles" else "bank_transactions"
        )
        side_inputs = (
            [read_table(cramped, awkward_dir, side_table)] if side_table else []
        )
        rows = read_rows(awkward_dir, input_table)
        random.Random(4).shuffle(rows)
        if order_col:
            rows.sort(key=itemgetter(order_col))
        for batch_no, batch in enumerate(batched(rows, len(rows) // 3 + 1)):
            deliver(work_dir / name, list(reversed(batch)), input_table)
            job = build_job(
                stream_files(cramped, str(work_dir / name), input_table), *side_inputs
            )
            store = TableStore(cramped, str(work_dir / f"{name}-output"))
            if batch_no == 1:
                run_with_crashes(job, store)
            else:
                job.catch_up(store)
        snapshot = store.latest()
        assert snapshot.version == 3
        is_sessions = output_table == "sessions"
        return collect_rows(
            activity.get_current_sessions(snapshot)
            if is_sessions
            else snapshot.read(output_table)
        )

    with start_cases(request, run_case) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_stream_matches_reference_sql(
    interrupted, request, awkward_dir, name
):
    expected = run_duckdb_query(awkward_dir, load_sql(name))
    actual = interrupted[request.node.name].result()
    assert_same_rows(
        [{field: row[field] for field in expected[0]} for row in actual], expected
    )


def test_late_and_on_time_tables_cover_each_row_exactly_once(spark, tmp_path, store):
    minutes = [None, 60, 50, 49.99, None, 70, 55]
    rows = [
        transaction(seq, event_time=minute and at(minutes=minute))
        for seq, minute in enumerate(minutes)
    ]
    for batch in (rows[:1], rows[1:4], rows[4:]):
        deliver(tmp_path / "inbox", batch)
    stream = stream_files(
        spark, str(tmp_path / "inbox"), "bank_transactions", files_per_batch=1
    )
    snapshot = deliveries.set_aside_late(stream).catch_up(store)
    assert column(snapshot.read("late"), "seq") == [3, 6]
    assert column(snapshot.read("on_time"), "seq") == [0, 1, 2, 4, 5]


def test_lateness_check_on_large_batch_uses_more_tasks_than_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(MIN_SLICE_ROWS, 1)
    session.conf.set(MAX_SLICE_ROWS, 50)
    rows = [
        transaction(seq, event_time=at(minutes=seq - 20 * (seq % 7 == 6)))
        for seq in range(4_000)
    ]
    deliver(tmp_path / "inbox", rows[::-1])
    stream = stream_files(session, str(tmp_path / "inbox"), "bank_transactions")
    snapshot = deliveries.set_aside_late(stream).run(str(tmp_path / "output"))
    late_df = snapshot.read("late")
    on_time_df = snapshot.read("on_time")
    assert column(late_df, "seq") == list(range(6, 4_000, 7))
    assert set(column(late_df, "seconds_behind")) == {19 * 60}
    rows_per_task = column(on_time_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) + late_df.count() == 4_000 and max(rows_per_task) <= 700


def test_file_with_old_mtime_is_still_read(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    for seq in (0, 1):
        deliver(input_dir, [transaction(seq, amount=950)])
        os.utime(input_dir / f"{seq}.parquet", (at(days=-400 * seq).timestamp(),) * 2)
        job = screening.alert_on_scored(
            stream_files(spark, str(input_dir), "bank_transactions")
        )
        job.catch_up(store)
    assert column(store.read("alerts"), "seq") == [0, 1]


@pytest.mark.parametrize("build", [deliveries.deduplicate, activity.learn_baselines])
def test_order_dependent_job_fails_on_out_of_order_batch(spark, tmp_path, store, build):
    for day in (5, 6, 1):
        timestamps = {"event_time": at(days=day), "received_at": at(days=day)}
        deliver(tmp_path / "inbox", [transaction(day, **timestamps)])
    stream = stream_files(
        spark, str(tmp_path / "inbox"), "bank_transactions", files_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="arrived after"):
        build(stream).catch_up(store)
    assert store.latest().version == 2


@pytest.mark.parametrize("files", [[(1, 2), (3, 4), (5, 6)], [(5, 2), (6, 3), (4, 1)]])
def test_large_table_streams_in_order_regardless_of_file_layout(spark, tmp_path, files):
    session = spark.newSession()
    session.conf.set(
        BATCH_BYTES_PER_CORE, 6_000 // spark.sparkContext.defaultParallelism
    )
    for seqs in files:
        deliver(
            tmp_path / "bank_transactions.parquet", [transaction(seq) for seq in seqs]
        )
    batches = []

    def build_recording_job(stream) -> StreamJob:
        return StreamJob(
            "order", stream, lambda _, batch_df: batches.append(column(batch_df, "seq"))
        )

    run_parts_sequentially(
        build_recording_job,
        build_ordered_streams(session, str(tmp_path), "bank_transactions", "seq"),
    )
    assert len(batches) > 1 and sum(batches, []) == [1, 2, 3, 4, 5, 6]


def test_ordered_replay_ignores_file_mtimes_and_preserves_all_columns(
    spark, tmp_path, store
):
    rows = [transaction(seq, transaction_id=f"t-{seq % 4}") for seq in range(9)]
    deliver(tmp_path / "bank_transactions.parquet", rows[::-1])
    with scratch_space(spark):
        streams = build_ordered_streams(
            spark, str(tmp_path), "bank_transactions", "seq", min_batches=3
        )
        staged_files = sorted(
            Path(urlparse(new_scratch_path(spark, "")).path).parent.rglob("*.parquet")
        )
        for age, file in enumerate(staged_files):
            os.utime(file, (at(days=-30 * age).timestamp(),) * 2)
        deduplicated_df = run_parts_sequentially(
            deliveries.deduplicate, streams, store
        ).read("passed")
    assert len(staged_files) == store.latest().version == 3
    assert_same_rows(collect_rows(deduplicated_df), rows[:4])


def test_burst_includes_rows_arriving_days_late(spark, tmp_path, store):
    for seq, day in enumerate([1, 1, 9, 1]):
        timestamps = {"event_time": at(days=day), "received_at": at(days=day)}
        deliver(tmp_path / "inbox", [transaction(seq, **timestamps)])
    stream = stream_files(
        spark, str(tmp_path / "inbox"), "bank_transactions", files_per_batch=1
    )
    bursts_df = activity.detect_bursts(stream).catch_up(store).read("bursts")
    assert column(bursts_df, "window_start") == [at(days=1, minutes=-5), at(days=1)]
    assert column(bursts_df, "total_amount") == [300, 300]


def test_drain_join_spreads_skewed_user_hour_across_tasks(spark, tmp_path, store):
    txn_types = ["TRANSFER"] * 40 + ["CASH_OUT"] * 5
    rows = [
        transaction(seq, amount=4_000, transaction_type=txn_type)
        for seq, txn_type in enumerate(txn_types)
    ]
    deliver(tmp_path / "inbox", rows)
    stream = stream_files(spark, str(tmp_path / "inbox"), "bank_transactions")
    drains_df = activity.match_drains(stream).catch_up(store).read("drains")
    rows_per_task = column(drains_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 200 and max(rows_per_task) <= 100


def test_baselines_are_filtered_to_batch_users_before_any_shuffle(spark, store):
    job = activity.learn_baselines(create_df(spark, []))
    for seq, user in enumerate(["ann", "bob"]):
        with store.commit(job.name, seq) as commit:
            job.write_batch(commit, create_df(spark, [transaction(seq, user_id=user)]))
    baselines_df = store.latest().read_keys(
        "baselines", create_df(spark, [transaction(9)]).select("user_id")
    )
    plan_tree = get_physical_plan(baselines_df).partition("\n\n")[0]
    assert plan_tree.rindex("+- Exchange") < plan_tree.index(
        "BroadcastHashJoin LeftSemi"
    )
    assert column(baselines_df, "user_id") == ["ann"]
