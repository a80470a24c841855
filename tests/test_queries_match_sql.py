"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from riskgate.catalog import all_queries
from riskgate.sqltext import has_sql, load_sql
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.parallel import start_cases

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark, cramped, awkward_dir, empty_dir, sample_dir):
    inputs = {
        "awkward": (cramped, awkward_dir),
        "empty": (spark, empty_dir),
        "sample": (spark, sample_dir),
    }

    def run_query(tables: str, name: str) -> tuple[list[dict], list[dict]]:
        session, data_dir = inputs[tables]
        return collect_rows(QUERIES[name](session, data_dir)), run_duckdb_query(
            data_dir, load_sql(name)
        )

    with start_cases(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_query_matches_reference_sql(results, request, tables, name):
    assert_same_rows(*results[request.node.name].result())
