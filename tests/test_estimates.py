"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from riskgate.plans.investigation.queues import audit_sample
from riskgate.plans.monitoring.estimates import (
    QUANTILES,
    approx_active_users,
    approx_amount_quantiles,
)
from riskgate.sources.replay import stream_files
from riskgate.sources.tables import read_transactions
from riskgate.sqltext import load_sql
from riskgate.streaming.totals import (
    frequent_addresses,
    stream_frequent_ips,
    track_frequent_ips,
)
from tests.compare import collect_by_key, collect_rows, run_duckdb_query
from tests.rows import deliver, read_rows, transaction


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in read_rows(data_dir):
        if row["event_time"]:
            rows_by_day[row["event_time"].date()].append(row)
    estimates = collect_by_key(approx_active_users(spark, data_dir), "event_day")
    assert estimates.keys() == rows_by_day.keys()

    windows = {f"users_{days}d": ("user_id", days) for days in (1, 7, 30)}
    for day, estimate in estimates.items():
        assert estimate["transactions"] == len(rows_by_day[day])
        for name, (field, days) in (
            windows | {"devices_30d": ("device_fingerprint", 30)}
        ).items():
            in_window = [
                rows
                for event_day, rows in rows_by_day.items()
                if 0 <= (day - event_day).days < days
            ]
            exact_count = len(
                {row[field] for rows in in_window for row in rows} - {None}
            )
            assert estimate[name] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir):
        key = row["transaction_type"], row["currency"]
        if None not in (*key, row["amount"]) and math.isfinite(row["amount"]):
            groups[key].append(row["amount"])
    estimates = collect_rows(approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        amounts = sorted(groups[estimate["transaction_type"], estimate["currency"]])
        assert (estimate["transactions"], estimate["max_amount"]) == (
            len(amounts),
            amounts[-1],
        )
        tolerance = 0.0005 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, estimate[name]) + 1
            max_rank = bisect_right(amounts, estimate[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_audit_sample_is_exactly_sized_unbiased_and_deterministic(spark, data_dir):
    cleared_by_day = defaultdict(list)
    verdicts_sql = load_sql("judged_transactions")
    for row in run_duckdb_query(
        data_dir, f"FROM ({verdicts_sql}) WHERE NOT alerted ORDER BY seq"
    ):
        cleared_by_day[row["received_at"].date()].append(row["seq"])
    transactions = read_transactions(spark, data_dir)
    sample = collect_by_key(audit_sample(transactions))

    sizes = Counter(row["arrival_day"] for row in sample.values())
    assert sizes == {
        day: math.ceil(len(seqs) / 50) for day, seqs in cleared_by_day.items()
    }
    assert all(
        row["cleared_rows"] == len(cleared_by_day[row["arrival_day"]])
        for row in sample.values()
    )
    stratum_by_seq = {
        seq: cleared_by_day[row["arrival_day"]] for seq, row in sample.items()
    }
    first_half_count = sum(
        stratum.index(seq) < len(stratum) / 2 for seq, stratum in stratum_by_seq.items()
    )
    assert len(sample) < 180 or 0.35 <= first_half_count / len(sample) <= 0.65
    assert collect_by_key(audit_sample(transactions.repartition(5))) == sample


def test_finds_all_frequent_ips_with_bounded_count_error(spark, data_dir):
    exact_counts = Counter(
        row["ip_address"] for row in read_rows(data_dir) if row["ip_address"]
    )
    total = exact_counts.total()
    estimates = collect_by_key(stream_frequent_ips(spark, data_dir), "ip_address")
    assert {
        address for address, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for address, row in estimates.items():
        assert exact_counts[address] >= 0.004 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - exact_counts[address]) <= 0.001 * total


def test_frequent_ip_sketch_keeps_size_and_error_bounds_across_restarts(
    spark, tmp_path, store
):
    source_dir, max_counters = tmp_path / "inbox", 9
    for batch in range(3):
        # Each batch has a new set of bursty IPs that could evict the steady IP from the sketch.
        bursty_ips = [f"10.{batch}.0.{host}" for host in range(10)] * 8
        addresses = bursty_ips + ["steady"] * (54 if batch == 2 else 3)
        deliver(
            source_dir,
            [transaction(seq, ip_address=ip) for seq, ip in enumerate(addresses)],
        )
        stream = stream_files(spark, str(source_dir), "bank_transactions")
        snapshot = track_frequent_ips(stream, max_counters).catch_up(store)
        assert snapshot.read("addresses").count() <= max_counters
    (estimate,) = collect_rows(
        frequent_addresses(snapshot, share=0.2, counters=max_counters)
    )
    assert (estimate["ip_address"], estimate["total_rows"]) == ("steady", 300)
    assert 60 - 300 / (max_counters + 1) <= estimate["estimated_rows"] <= 60
