"""Tests for the dashboard tables and CSV export."""

import csv
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from riskgate.plans.monitoring.dashboard import export_alerts, refresh
from riskgate.plans.monitoring.panels import AlertFilter
from riskgate.schemas import ALERT_FIELDS, wire_name
from riskgate.sources.alert_csv import read_alerts_csv, write_alerts_csv
from riskgate.sources.feeds import parse_alerts
from riskgate.sources.screening_tables import FEEDS_BY_NUMBER
from riskgate.sources.serving import FolderServingStore, publish_screening
from riskgate.sources.store import TableStore
from tests.compare import (
    assert_same_rows,
    collect_by_key,
    column,
    get_physical_plan,
    collect_rows,
)
from tests.rows import counters, create_df, screen_single_batch, transaction

INPUT_TABLES = ("stored_counters", "alert_feed", "live_feed", "fraud_types")
PANELS = ("type_breakdown", "alert_table", "live_table")


def create_feed_df(spark, records: list[dict]):
    items = [
        {"push_seq": seq, "item": json.dumps(record)}
        for seq, record in enumerate(records)
    ]
    return create_df(spark, items, "alert_feed")


def read_csv_rows(export_dir: Path) -> list[dict]:
    rows = []
    for path in export_dir.rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_refresh_filters_alert_table_but_not_charts(spark, store):
    fraud_types = ["F1", "F1", "F1", "ML_DETECTED"]
    alerts = [
        {"fraud_type": fraud_types[n % 4], "fraud_score": 0.5625, "amount": -1234.5}
        for n in range(120)
    ]
    totals = create_df(
        spark,
        counters(total_transactions="12000", total_frauds="1001"),
        INPUT_TABLES[0],
    )
    type_names = create_df(
        spark, [{"fraud_type": "F1", "type_name": "Card misuse"}], "fraud_types"
    )
    alert_filter = AlertFilter(types=("F1",), min_score=0.5)
    tables = refresh(
        totals,
        create_feed_df(spark, alerts),
        create_feed_df(spark, alerts),
        type_names,
        store,
        alert_filter,
    )

    (headline,) = collect_rows(tables.read("headline"))
    assert list(headline["cards"].values()) == ["12,000", "1,001", "8.34%", "0.562"]
    shares = dict(tables.read("type_breakdown").select("type_label", "share").collect())
    assert shares == {"F1 — Card misuse": 0.75, "ML_DETECTED — ML_DETECTED": 0.25}
    bins = collect_by_key(tables.read("score_histogram"), "bin_no")
    assert [bins[bin_no]["alerts"] for bin_no in range(30)] == [0] * 16 + [100] + [
        0
    ] * 13
    alert_rows = collect_by_key(tables.read("alert_table"), "line_no")
    assert len(alert_rows) == 50
    assert (alert_rows[1]["push_seq"], alert_rows[1]["amount_text"]) == (
        118,
        "-1,234.50",
    )
    assert column(tables.read("live_table"), "push_seq") == list(range(90, 120))
    assert (
        len(read_csv_rows(Path(store.root.path, "downloads")))
        == headline["alerts_matching"]
        == 75
    )


def test_empty_feeds_produce_empty_tables(spark, store):
    tables = refresh(*(create_df(spark, [], table) for table in INPUT_TABLES), store)
    assert all(tables.read(panel).isEmpty() for panel in PANELS)
    assert column(tables.read("score_histogram"), "alerts") == [0] * 30


def test_lists_are_published_and_aggregated_without_shuffles(
    spark, tmp_path, store, model, written
):
    rows = [transaction(seq, amount=950 if seq % 2 else 10) for seq in range(5)]
    serving = FolderServingStore(spark, f"{tmp_path}/serving")
    publish_screening(
        screen_single_batch(create_df(spark, rows), store, model),
        FEEDS_BY_NUMBER,
        serving,
    )
    type_names = create_df(spark, [], "fraud_types")
    dashboard_store = TableStore(spark, f"{tmp_path}/page")
    metrics = (
        refresh(*serving.dashboard_inputs(spark), type_names, dashboard_store)
        .read("headline")
        .first()
    )

    assert (metrics.fraud_rate_pct, metrics.alerts_read, metrics.live_read) == (
        40,
        2,
        5,
    )
    for table in ("lists", "headline"):
        plan = get_physical_plan(*written[table])
        assert "Exchange" not in plan and "Subquery" not in plan


@pytest.mark.parametrize("filled", INPUT_TABLES[:3])
def test_headline_has_one_row_for_empty_or_malformed_inputs(spark, store, filled):
    # The duplicate, wrongly typed and unparseable values are synthetic test data.
    items = [{"alert_id": "a", "fraud_score": 1.0}] * 2 + [{"fraud_score": 0.25}]
    items += [{"fraud_score": None}, {"fraud_score": "high"}, {}, None, []]
    fields = counters(total_transactions="8", total_frauds="many", last_update=None)
    malformed_df = (
        create_df(spark, fields, filled)
        if filled == "stored_counters"
        else create_feed_df(spark, items)
    )
    inputs = (
        malformed_df if table == filled else create_df(spark, [], table)
        for table in INPUT_TABLES
    )

    defaults = {
        "total_transactions": 0,
        "total_frauds": 0,
        "last_update": "—",
        "started_at": "—",
        "fraud_rate_pct": 0.0,
        "alerts_read": 0,
        "live_read": 0,
        "mean_alert_score": 0.0,
        "alerts_matching": 0,
    }
    overrides = {
        "stored_counters": {"total_transactions": 8},
        "alert_feed": {
            "alerts_read": 6,
            "mean_alert_score": 0.75,
            "alerts_matching": 2,
        },
        "live_feed": {"live_read": 6},
    }
    actual = collect_rows(refresh(*inputs, store).read("headline").drop("cards"))
    assert_same_rows(actual, [defaults | overrides[filled]])


def test_empty_type_filter_exports_all_types(spark, tmp_path):
    alerts = [
        {"fraud_type": fraud_type, "fraud_score": 0.2}
        for fraud_type in ("F1", "ML_DETECTED", "F9")
    ]
    unscored = {"fraud_type": "F2"}
    export_alerts(
        create_feed_df(spark, [*alerts, unscored]),
        str(tmp_path),
        AlertFilter((), min_score=0.2),
    )
    assert sorted(row["fraud_type"] for row in read_csv_rows(tmp_path)) == [
        "F1",
        "F9",
        "ML_DETECTED",
    ]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "\r",
        " padded\t",
        " ",
        "é😀",
        "\\",
    ]
    texts += ['\\"', "#note", "null", "﻿mark", "nul\0", "", None]
    shared_fields = {
        "timestamp": "2024-02-01 00:04:54.000021",
        "amount": 0.1 + 0.2,
        "latency_ms": 1e-7,
    }
    records = [
        {"alert_id": text, "country": text} | shared_fields for text in texts
    ] + [{}]
    alerts = parse_alerts(create_feed_df(spark, records)).drop("push_seq")
    path = write_alerts_csv(alerts, str(tmp_path))
    assert_same_rows(collect_rows(read_alerts_csv(spark, path)), collect_rows(alerts))

    csv_rows = read_csv_rows(tmp_path)
    assert list(csv_rows[0]) == list(map(wire_name, ALERT_FIELDS))
    assert {row["country"] for row in csv_rows} == set(texts) - {None}


def test_exports_are_timestamped_to_the_minute_and_never_overwrite(spark, tmp_path):
    alerts = parse_alerts(create_feed_df(spark, [{}]))
    now = datetime(2024, 3, 9, 7, 5, 59, tzinfo=UTC)
    names = [Path(write_alerts_csv(alerts, str(tmp_path), now)).name for _ in range(2)]
    assert names == ["alerts_20240309_0705", "alerts_20240309_0705_2"]
