import os
from collections import defaultdict
from pathlib import Path

import pytest

from riskgate.scoring.forest import ForestModel
from riskgate.session import (
    MAX_BLOCK_EDGES,
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    build_session,
)
from riskgate.sources.store import Commit, TableStore
from tests.awkward import generate_edge_case_tables
from tests.rows import MODEL_TABLES, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Daylight saving and a half-hour offset expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with low size thresholds.

    A few dozen rows trigger the hot-key, large-table and large-component code paths.
    """
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, 1)
    session.conf.set(MAX_BROADCAST_ROWS, 20)
    session.conf.set(MAX_BLOCK_EDGES, 20)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with a small model and all other tables empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), **MODEL_TABLES)


@pytest.fixture(scope="session")
def model(spark, empty_dir) -> ForestModel:
    return ForestModel.load(spark, empty_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def written(monkeypatch) -> dict[str, list]:
    """Capture the DataFrames written by commits during a test, keyed by table name."""
    dfs_by_table = defaultdict(list)
    original_write = Commit._write

    def record_write(commit, table, df):
        dfs_by_table[table].append(df)
        return original_write(commit, table, df)

    monkeypatch.setattr(Commit, "_write", record_write)
    return dfs_by_table
