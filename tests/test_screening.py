"""End-to-end tests for screening jobs: consistent output tables and idempotent reruns."""

import json
from functools import partial
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from riskgate.plans.screening.deployment import run_deployment, compute_totals_by_path
from riskgate.plans.screening.direct import (
    direct_alerts,
    screen_table,
    screen_transactions,
)
from riskgate.plans.screening.publishing import (
    publish_transactions,
    publish_transactions_job,
)
from riskgate.schemas import TRANSACTION_FIELDS
from riskgate.scoring.forest import ForestModel, ModelUnavailable
from riskgate.scoring.registry import ModelRegistry
from riskgate.session import BATCH_BYTES_PER_CORE, run_concurrently
from riskgate.sources import messages
from riskgate.sources.replay import stream_files
from riskgate.sources.screening_tables import FEEDS_BY_TIME, FeedConfig
from riskgate.sources.serving import FolderServingStore
from riskgate.sources.store import TableStore
from riskgate.sources.topics import FolderTopic
from riskgate.sqltext import load_sql
from riskgate.streaming.model_swap import screen_with_registry, stream_model_swap
from riskgate.streaming.recovery import run_until_crash
from riskgate.streaming.screening import screen_messages, screen_topic
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    column,
    get_physical_plan,
    collect_rows,
    run_duckdb_query,
)
from tests.rows import (
    MODEL_TABLES,
    at,
    counters,
    deliver,
    create_df,
    make_message,
    profile,
    screen_single_batch,
    transaction,
    write_tables,
)

SHORT_FEEDS = FeedConfig(live_size=4, alert_size=2)
SHORT_FEEDS_BY_TIME = FeedConfig(live_size=2, alert_size=3, order=FEEDS_BY_TIME.order)


def get_totals(snapshot) -> tuple[str, str]:
    fields = dict(snapshot.read("counters").collect())
    return fields["total_transactions"], fields["total_frauds"]


def test_crash_between_writes_exposes_no_partial_batch_and_restart_recovers(
    spark, tmp_path, store, model
):
    for start in (0, 10, 20):
        # The truncated message is synthetic test data.
        batch = [
            make_message(start),
            make_message(start + 1, amount=950),
            make_message(start + 2, b'{"cut'),
        ]
        deliver(tmp_path / "topic", batch, "topic_messages")
    stream = FolderTopic(str(tmp_path / "topic"), files_per_batch=1).stream(spark)
    job = screen_messages(stream, model, feeds=SHORT_FEEDS)

    assert run_until_crash(job, store, batch_no=1, before_table="alerts")
    committed_dirs = store.latest().folders("screened")
    assert column(store.read("screened"), "arrival_no") == [0, 1]
    assert get_totals(store) == ("2", "1")

    snapshot = job.catch_up(store)
    assert snapshot.folders("screened")[:1] == committed_dirs
    assert column(snapshot.read("screened"), "arrival_no") == [0, 1, 10, 11, 20, 21]
    assert column(snapshot.read("alerts"), "alert_id") == ["t-1", "t-11", "t-21"]
    assert column(snapshot.read("quarantine"), "msg_value") == [b'{"cut'] * 3
    assert column(snapshot.read("recent_live"), "arrival_no") == [10, 11, 20, 21]
    assert column(snapshot.read("recent_alerts"), "arrival_no") == [11, 21]
    assert get_totals(snapshot) == ("6", "3")
    assert job.catch_up(store).version == snapshot.version


def test_stream_fails_to_start_without_model(spark, tmp_path):
    with pytest.raises(ModelUnavailable):
        screen_topic(
            spark, str(tmp_path), f"{tmp_path}/output", model_dir=str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_running_stream_loads_promoted_model(spark, tmp_path, store, model):
    topic = tmp_path / "topic"
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    high_risk_trees = [MODEL_TABLES["forest_trees"][1] | {"fraud_prob": [0.9]}]
    registry.promote(model)
    deliver(topic, [make_message(1)], "topic_messages")
    job = screen_with_registry(FolderTopic(str(topic)).stream(spark), registry)
    query = job.start(store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        trainer_registry = ModelRegistry(spark, str(tmp_path / "models"))
        trainer_registry.promote(
            ForestModel(
                create_df(spark, high_risk_trees, "forest_trees"), model.encoders
            )
        )
        deliver(topic, [make_message(2)], "topic_messages")
        query.processAllAvailable()
    finally:
        query.stop()
    scored_df = store.read("screened").select(
        "arrival_no", "model_version", "model_score", "is_fraud"
    )
    assert sorted(scored_df.collect()) == [(1, 1, 0.1875, False), (2, 2, 0.9, True)]


def test_model_swap_scores_each_message_once_with_recorded_version(spark, awkward_dir):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set(BATCH_BYTES_PER_CORE, 1)
    swap_jobs = [
        partial(stream_model_swap, session, awkward_dir)
        for session in (spark, small_batch_session)
    ]
    actual, small_batch_actual = (
        collect_by_key(df, "msg_offset") for df in run_concurrently(spark, swap_jobs)
    )
    assert actual == small_batch_actual
    baseline_rows = run_duckdb_query(awkward_dir, load_sql("stream_screening_job"))
    assert actual.keys() == {row["msg_offset"] for row in baseline_rows}
    versions = [actual[offset]["model_version"] for offset in sorted(actual)]
    assert versions == sorted(versions) and set(versions) == {1, 2}

    pairs = [(actual[row["msg_offset"]], row) for row in baseline_rows]
    rescored = [
        row for row, baseline in pairs if row["fraud_score"] != baseline["fraud_score"]
    ]
    assert {row["model_version"] for row in rescored} == {2}
    for row, baseline in pairs:
        assert row["is_fraud"] == (
            baseline["matched_rules"] != "" or row["fraud_score"] > 0.7
        )


def test_direct_screening_processes_each_file_once_in_any_order(
    spark, tmp_path, empty_dir
):
    ml_fraud_fields = {"amount": 600, "transaction_type": "TRANSFER"}
    rows = [
        transaction(1),
        transaction(2, **ml_fraud_fields),
        transaction(3, amount=950),
    ]
    rows += [transaction(4, transaction_id=None), transaction(5, label_is_fraud=True)]
    for batch in ([rows[0], rows[4]], rows[1:4], []):
        deliver(tmp_path / "inbox", batch)
        snapshot = screen_table(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out", empty_dir, feeds=SHORT_FEEDS
        )
    fraud_types = dict(
        snapshot.read("alerts").select("arrival_no", "fraud_type").collect()
    )
    assert fraud_types == {2: "ML_DETECTED", 3: "F6", 5: "ML_DETECTED"}
    assert column(snapshot.read("screened"), "arrival_no") == [1, 2, 3, 4, 5]
    assert column(snapshot.read("recent_live"), "arrival_no") == [2, 3, 4, 5]
    assert get_totals(snapshot) == ("5", "3")
    assert (
        dict(snapshot.read("counters").collect())["last_update"]
        == "2024-03-10T12:00:06.000000"
    )


def test_nan_device_fingerprint_triggers_identity_alert(spark, tmp_path, empty_dir):
    deliver(
        tmp_path / "topic",
        [make_message(1, device_fingerprint=float("nan"))],
        "topic_messages",
    )
    snapshot = screen_topic(spark, f"{tmp_path}/topic", f"{tmp_path}/output", empty_dir)
    assert column(snapshot.read("alerts"), "fraud_type") == ["F3"]


def test_concurrent_stream_and_direct_writes_produce_exact_totals(
    spark, tmp_path, store, model
):
    for start in (0, 2, 4):
        deliver(
            tmp_path / "topic",
            [make_message(start), make_message(start + 1, amount=950)],
            "topic_messages",
        )
        deliver(
            tmp_path / "inbox", [transaction(start), transaction(start + 1, amount=950)]
        )
    streams_by_builder = {
        screen_messages: FolderTopic(f"{tmp_path}/topic", files_per_batch=1).stream(
            spark
        ),
        screen_transactions: stream_files(
            spark, f"{tmp_path}/inbox", "bank_transactions", 1
        ),
    }

    def run_job(build_job, stream) -> FolderServingStore:
        serving = FolderServingStore(spark, f"{tmp_path}/serving")
        job = build_job(stream, model, feeds=FEEDS_BY_TIME, serving=serving)
        job.catch_up(TableStore(spark, store.root.path))
        return serving

    serving, _ = run_concurrently(
        spark, [partial(run_job, *args) for args in streams_by_builder.items()]
    )
    served = serving.dashboard_inputs(spark)
    assert get_totals(store) == ("12", "6") and store.latest().version == 6
    assert dict(served.counters.collect()) == dict(store.read("counters").collect())
    assert (store.read("screened").count(), store.read("alerts").count()) == (12, 6)
    assert (served.live_feed.count(), served.alert_feed.count()) == (12, 6)


def test_totals_and_feeds_avoid_batch_rescan_even_after_commit_conflict(
    spark, store, model, written, monkeypatch
):
    rows = [transaction(seq, amount=10 if seq % 2 else 950) for seq in range(12)]
    fast_df = create_df(spark, rows[:4])
    slow_df = create_df(spark, rows[4:])
    job = screen_transactions(slow_df, model, feeds=SHORT_FEEDS_BY_TIME)
    original_first = type(slow_df).first
    scanned_tables = []

    def spy_first(summary_df):
        scanned_tables.extend({file.split("/")[-3] for file in summary_df.inputFiles()})
        return original_first(summary_df)

    def write_with_conflict(commit) -> None:
        job.write_batch(commit, slow_df)
        screen_single_batch(
            fast_df,
            TableStore(spark, store.root.path),
            model,
            feeds=SHORT_FEEDS_BY_TIME,
        )

    monkeypatch.setattr(type(slow_df), "first", spy_first)
    store.apply("slow", 0, write_with_conflict)
    assert get_totals(store) == ("12", "6")
    assert column(store.read("recent_live"), "arrival_no") == [10, 11]
    assert column(store.read("recent_alerts"), "arrival_no") == [6, 8, 10]
    assert len(written["counters"]) == 3
    assert not any(
        "is_fraud" in get_physical_plan(totals_df) for totals_df in written["counters"]
    )
    for feed_df in written["recent_live"]:
        plan = get_physical_plan(feed_df)
        assert "Subquery" not in plan and "GreaterThanOrEqual(arrived_at," in plan
    assert scanned_tables == ["alerts", "alerts"]


def test_stream_writes_int64_timestamps_with_statistics_for_data_skipping(
    spark, tmp_path, empty_dir
):
    session = spark.newSession()
    session.conf.unset("spark.sql.parquet.outputTimestampType")
    deliver(tmp_path / "inbox", [transaction(1), transaction(2)])
    screen_table(
        session, f"{tmp_path}/inbox", f"{tmp_path}/out", empty_dir, feeds=FEEDS_BY_TIME
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("out/screened/*/*.parquet"))
    column_chunk = metadata.row_group(0).column(
        metadata.schema.names.index("arrived_at")
    )
    assert column_chunk.physical_type == "INT64"
    assert (column_chunk.statistics.min, column_chunk.statistics.max) == (
        at(seconds=2),
        at(seconds=3),
    )


@pytest.mark.parametrize(
    ("deliveries", "live", "alerted"),
    [
        pytest.param([], [], [], id="no rows"),
        pytest.param(
            [(1, 1, False), (2, 2, False), (3, 3, False)], [2, 3], [], id="no alerts"
        ),
        pytest.param(
            [(1, 1, False), (2, 2, False), (3, 3, True)], [2, 3], [3], id="one alert"
        ),
        pytest.param(
            [(1, 9, False), (5, 5, True), (6, 6, True)],
            [1, 6],
            [5, 6],
            id="late number",
        ),
        pytest.param(
            [(1, 4, True), (2, 4, True), (3, 4, False)], [2, 3], [1, 2], id="tied times"
        ),
        pytest.param(
            [(1, 1, False), (2, 2, True), (2, 2, True)], [2, 2], [2, 2], id="repeated"
        ),
        pytest.param(
            [(1, 1, False), (2, 2, True), (3, None, True)], [1, 2], [2], id="null time"
        ),
        pytest.param([(1, None, True), (2, None, False)], [], [], id="no times"),
    ],
)
def test_feeds_and_totals_for_edge_case_batches(
    spark, store, model, deliveries, live, alerted
):
    rows = [
        transaction(
            seq, received_at=second and at(seconds=second), label_is_fraud=is_fraud
        )
        for seq, second, is_fraud in deliveries
    ]
    snapshot = screen_single_batch(
        create_df(spark, rows), store, model, feeds=SHORT_FEEDS_BY_TIME
    )
    assert column(snapshot.read("recent_live"), "arrival_no") == live
    assert column(snapshot.read("recent_alerts"), "arrival_no") == alerted
    assert get_totals(snapshot) == (
        str(len(rows)),
        str(sum(row["label_is_fraud"] for row in rows)),
    )
    timestamps = [
        f"2024-03-10T12:00:0{second}.000000" for _, second, _ in deliveries if second
    ]
    assert dict(snapshot.read("counters").collect()).get("last_update") == max(
        timestamps, default=None
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_direct_alerts_have_stable_ids_and_add_processing_time(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = sorted(collect_rows(direct_alerts(spark, data_dir)), key=itemgetter("seq"))
    expected = sorted(
        run_duckdb_query(data_dir, load_sql("direct_alert_fields")),
        key=itemgetter("seq"),
    )
    for actual_row, expected_row in zip(actual, expected):
        latency = actual_row.pop("latency_ms")
        input_latency = expected_row.pop("latency_ms")
        assert (
            latency is None
            if input_latency is None
            else latency == round(latency, 1) >= input_latency
        )
    assert_same_rows(actual, expected)
    assert len({row["alert_id"] for row in actual}) == len(actual)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_published_messages_contain_each_row_and_its_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    payloads = []
    for row in collect_rows(publish_transactions_job(spark, data_dir)):
        payload = json.loads(row["msg_value"], parse_constant=pytest.fail)
        assert (row["msg_key"], row["wire_time"]) == (
            payload["user_id"],
            payload["timestamp"],
        )
        assert all(char in row["msg_value"] for char in row["msg_key"] or "")
        payloads.append({"seq": row["seq"]} | payload)
    assert_same_rows(payloads, run_duckdb_query(data_dir, load_sql("published_fields")))


def test_folder_topic_round_trips_rows_in_arrival_order(spark, tmp_path):
    rows = [transaction(seq, country='"é",\n😀 ') for seq in range(40)]
    topic = tmp_path / "topic"
    missing_model_dir = str(tmp_path / "no-model")
    for batch, expected_count in ((rows[:25], 25), (rows[20:], 15), (rows, 0)):
        assert (
            publish_transactions(
                create_df(spark, batch[::-1]), str(topic), missing_model_dir
            )
            == expected_count
        )

    files = sorted(topic.glob("*/part-*"))
    offsets = [
        offset
        for file in files
        for offset in pq.read_table(file)["msg_offset"].to_pylist()
    ]
    assert offsets == list(range(40))
    decoded_df = messages.accepted(messages.decode(FolderTopic(str(topic)).read(spark)))
    expected = [{name: row[name] for name in TRANSACTION_FIELDS} for row in rows]
    assert_same_rows(collect_rows(decoded_df.select(*TRANSACTION_FIELDS)), expected)


def test_deployment_can_add_stream_path_and_rerun_idempotently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **MODEL_TABLES,
        bank_transactions=[transaction(1), transaction(2, amount=950)],
        topic_messages=[make_message(1, amount=950)],
        stored_profiles=[profile("ann")],
        stored_counters=counters(total_transactions="900", total_frauds="90"),
    )
    output_dir = str(tmp_path / "output")
    topic = f"{data_dir}/topic_messages.parquet"
    assert get_totals(run_deployment(spark, data_dir, output_dir, data_dir)) == (
        "2",
        "1",
    )
    snapshot = run_deployment(spark, data_dir, output_dir, data_dir, topic)
    assert (
        run_deployment(spark, data_dir, output_dir, data_dir, topic).version
        == snapshot.version
    )

    totals_by_path = collect_by_key(compute_totals_by_path(snapshot), "source_path")
    assert [
        totals_by_path[path]["in_live_feed"] for path in ("direct", "stream", "all")
    ] == [2, 1, 3]
    assert get_totals(snapshot) == ("3", "2")
    ip_addresses = dict(
        snapshot.read("screened").select("source_path", "ip_address").collect()
    )
    assert ip_addresses == {"direct": "10.0.0.1", "stream": None}
