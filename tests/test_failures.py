"""Tests that job results are unaffected by task failures and loss of cached blocks."""

import random

import pytest
from pyspark import TaskContext

from riskgate.plans.investigation.queues import audit_sample
from riskgate.plans.networks.devices import hops_from_fraud
from riskgate.plans.signals.velocity import velocities
from riskgate.sources.replay import stream_files
from riskgate.sources.store import Commit
from riskgate.streaming.deliveries import deduplicate
from tests.awkward import generate_edge_case_transactions
from tests.compare import assert_same_rows, column, collect_rows
from tests.rows import deliver, create_df, screen_single_batch, transaction


@pytest.fixture(scope="module")
def transactions(cramped):
    return create_df(cramped, generate_edge_case_transactions(random.Random(8), 300))


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A lost task, made up for the test.")

    return df.coalesce(2).mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize("job", [velocities, hops_from_fraud, audit_sample])
def test_task_retries_do_not_change_results(transactions, job):
    assert_same_rows(
        collect_rows(job(fail_first_task_attempt(transactions))),
        collect_rows(job(transactions)),
    )


def test_task_retries_do_not_duplicate_screened_rows(transactions, store, model):
    screening = screen_single_batch(fail_first_task_attempt(transactions), store, model)
    assert column(screening.read("screened"), "arrival_no") == column(
        transactions, "seq"
    )
    totals = dict(screening.read("counters").collect())
    assert int(totals["total_frauds"]) == screening.read("alerts").count()


def test_stream_state_survives_cache_eviction(spark, tmp_path, store, monkeypatch):
    original_append = Commit.append

    def clear_cache_and_append(commit, table, rows):
        spark.catalog.clearCache()
        return original_append(commit, table, rows)

    monkeypatch.setattr(Commit, "append", clear_cache_and_append)
    for start in (0, 3):
        batch = [
            transaction(n, transaction_id=f"t-{n // 2}")
            for n in range(start, start + 3)
        ]
        deliver(tmp_path / "inbox", batch)
    stream = stream_files(
        spark, str(tmp_path / "inbox"), "bank_transactions", files_per_batch=1
    )
    assert column(deduplicate(stream).catch_up(store).read("passed"), "seq") == [
        0,
        2,
        4,
    ]
