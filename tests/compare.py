"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return _arrow_to_dicts(pa.table(conn.sql(query)))


def collect_rows(df) -> list[dict]:
    return _arrow_to_dicts(df.toArrow())


def collect_by_key(df, key: str = "seq") -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df, name: str) -> list:
    return sorted(df.select(name).toArrow()[name].to_pylist())


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect columns (default: all) as sorted tuples, nulls first, doubles rounded to 6 places."""
    rows = [
        tuple(
            round(value, 6) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in collect_rows(df.select(*columns or ["*"]))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float summation error."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def roc_auc(labels: list[bool | None], scores: list[float]) -> float:
    pdf = (
        pd.DataFrame({"label": labels, "score": scores})
        .dropna()
        .astype({"label": bool})
    )
    n_pos, n_neg = pdf.label.sum(), (~pdf.label).sum()
    return (pdf.score.rank()[pdf.label].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    def to_utc(value):
        if not isinstance(value, datetime):
            return value
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)

    return [
        {name: to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _sort_key(row: dict):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0:.5e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted and type(got) is type(wanted)
