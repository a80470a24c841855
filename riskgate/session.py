"""Spark session helpers and scratch space in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskgate.sources.files import Folder

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tuning settings and their defaults. They control how work is split and never affect results.
MIN_SLICE_ROWS = "spark.riskgate.minSliceRows"
MAX_SLICE_ROWS = "spark.riskgate.maxSliceRows"
MAX_BROADCAST_ROWS = "spark.riskgate.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.riskgate.maxBroadcastBytes"
MAX_BLOCK_EDGES = "spark.riskgate.maxBlockEdges"
BATCH_BYTES_PER_CORE = "spark.riskgate.batchBytesPerCore"
DEFAULT_SIZES = {
    MIN_SLICE_ROWS: 20_000,
    MAX_SLICE_ROWS: 50_000,
    MAX_BROADCAST_ROWS: 500_000,
    MAX_BROADCAST_BYTES: 2**25,
    MAX_BLOCK_EDGES: 500_000,
    BATCH_BYTES_PER_CORE: 2**28,
}

MAX_CONCURRENT_JOBS = 6

# Local property holding the innermost ``scratch_space`` path; Spark propagates it to new threads.
_SCRATCH_SPACE = "riskgate.scratchSpace"

# Prevents a thread from mistaking another thread's temporary defaults for explicit settings.
_SETTINGS_LOCK = threading.RLock()

Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect results."""
    builder = SparkSession.builder.appName("riskgate")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding any that are already set."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a size setting, falling back to ``DEFAULT_SIZES``."""
    return int(spark.conf.get(name, None) or DEFAULT_SIZES[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskgate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    sc = spark.sparkContext
    app_dir = f"{get_shared_folder(spark)}/riskgate/{sc.applicationId}"
    return (
        f"{sc.getLocalProperty(_SCRATCH_SPACE) or app_dir}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, invalidating DataFrames backed by them."""
    sc = spark.sparkContext
    scratch_dir = Folder(spark, new_scratch_path(spark, "space"))
    previous_path = sc.getLocalProperty(_SCRATCH_SPACE)
    sc.setLocalProperty(_SCRATCH_SPACE, scratch_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SPACE, previous_path)
        scratch_dir.remove("")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _round_trip_parquet(df, new_scratch_path(df.sparkSession, "table"))


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a job's result and delete its intermediate tables."""
    path = new_scratch_path(spark, "result")
    with scratch_space(spark):
        return _round_trip_parquet(job(), path)


class LoopState:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Folder(spark, new_scratch_path(spark, purpose))
        self._step = 0

    def advance(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state, invalidating the DataFrame returned by the previous call."""
        self._step += 1
        checkpointed_df = _round_trip_parquet(
            state_df, self._folder.path_of(f"step-{self._step}")
        )
        if self._step > 1:
            self._folder.remove(f"step-{self._step - 1}")
        return checkpointed_df


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
