"""Tests for query plan properties that affect scalability."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from riskgate.catalog import all_queries
from riskgate.operators.skew import fits_broadcast
from riskgate.plans.profiles.loading import merge_amount_stats
from riskgate.plans.signals import amounts
from riskgate.session import (
    MAX_BROADCAST_BYTES,
    LoopState,
    materialize,
    materialize_job_result,
    get_shared_folder,
)
from riskgate.sources import messages
from riskgate.sources.tables import read_table
from riskgate.sqltext import has_sql
from tests.compare import get_physical_plan
from tests.parallel import start_cases

QUERIES = all_queries()

# HotSpot does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.fixture
def longest_method(capsys):
    """A function that returns the bytecode size of a DataFrame's largest generated method."""

    def get_max_method_bytes(df) -> int:
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_bytes


@pytest.mark.parametrize(
    "name", ["rule_matches", "direct_alerts", "encode_features", "merged_live_feed"]
)
def test_row_wise_queries_have_no_shuffle_or_python_udf(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_scoring_prunes_columns_and_uses_one_arrow_udf(plan_of):
    plan = plan_of("forest_scores")
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert schema.count(":") == 7
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_filtered_feed_is_parsed_once(plan_of):
    assert plan_of("alert_spikes").count("from_json(") == 1


@pytest.mark.parametrize("extra_fields", [0, 20])
def test_decoder_codegen_is_within_jit_limit(
    spark, sample_dir, longest_method, extra_fields
):
    extra_schema = {f"note_{i}": "string" for i in range(extra_fields)}
    decoded_df = messages.decode(
        read_table(spark, sample_dir, "topic_messages"), extra_schema
    )
    assert longest_method(decoded_df) <= MAX_COMPILED_METHOD_BYTES


def test_profile_merge_codegen_is_within_jit_limit(spark, sample_dir, longest_method):
    # Disable AQE: an adaptive plan has no generated code until it is executed.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    tables = ("stored_profiles", "bank_transactions")
    merged_df = merge_amount_stats(
        *(read_table(session, sample_dir, table) for table in tables)
    )
    assert longest_method(merged_df) <= MAX_COMPILED_METHOD_BYTES


def test_filters_are_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*\(latitude,-90", plan_of("impossible_travel"))


def test_structuring_amount_filter_is_pushed_down(plan_of, monkeypatch):
    monkeypatch.setattr(amounts, "materialize", lambda df: df)
    assert "GreaterThanOrEqual(amount,900.0), LessThan(amount,1000.0)" in plan_of(
        "structuring_episodes"
    )


def test_table_over_byte_limit_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, 1_000)
    short_keys_df, long_keys_df = (
        session.range(3).selectExpr(f"repeat('k', {size}) AS key") for size in (9, 999)
    )
    assert fits_broadcast(short_keys_df) and not fits_broadcast(long_keys_df)


def test_finished_job_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].union(intermediate_dfs[0])

    assert materialize_job_result(spark, job).count() == 6
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_top_n_applies_partial_window_limit_before_shuffle(plan_of):
    assert (
        len(re.findall(r"row_number\(\), \d+, Partial", plan_of("daily_review_queue")))
        == 2
    )


def test_materialize_uses_shared_folder_and_loop_keeps_only_latest_state(spark):
    shared_path = urlparse(get_shared_folder(spark)).path
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())
    state = LoopState(spark, "test")
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.union(first_df))
    assert second_df.count() == 6
    assert not any(Path(urlparse(file).path).exists() for file in first_df.inputFiles())


@pytest.fixture(scope="module")
def schemas(request, spark, cramped, awkward_dir, empty_dir):
    def run_query(name: str) -> list:
        result_dfs = [
            QUERIES[name](cramped, awkward_dir),
            QUERIES[name](spark, empty_dir),
        ]
        return [(df.dtypes, len(df.collect())) for df in result_dfs]

    with start_cases(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    schemas, request, name
):
    (edge_case_dtypes, edge_case_count), (empty_dtypes, _) = schemas[
        request.node.name
    ].result()
    assert edge_case_count and edge_case_dtypes == empty_dtypes
