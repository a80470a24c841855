"""Run streaming jobs that write to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskgate.session import (
    run_concurrently,
    default_settings,
    new_scratch_path,
    get_shuffle_partitions,
)
from riskgate.sources.store import Commit, Snapshot, TableStore
from riskgate.sources.tables import empty_frame

# Store streaming state on executor disks rather than on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    All writes for a batch form one commit, which records the batch ID. The checkpoint is kept
    inside the store, so batch IDs cannot collide with another run's, and a batch that Spark replays
    after a crash is detected. ``on_commit`` receives the latest snapshot after every batch,
    including replays. Set ``large_state`` if the state grows with the data. Set ``ordered_by`` to a
    column whose values in each batch must exceed those of all earlier batches.
    """

    name: str
    stream: DataFrame
    write_batch: Callable[[Commit, DataFrame], object]
    output_mode: str = "append"
    large_state: bool = False
    ordered_by: str | None = None
    on_commit: Callable[[Snapshot], None] | None = None

    def start(self, store: TableStore, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval ``every``, e.g. "2 seconds", or availableNow."""
        spark = self.stream.sparkSession
        settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
            # No job's output depends on a watermark, so no-data batches have nothing to write.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # INT96 timestamps, Spark's default, do not support predicate pushdown.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with default_settings(
            spark, settings | (ROCKSDB_STATE_SETTINGS if self.large_state else {})
        ):
            return (
                self.stream.writeStream.outputMode(self.output_mode)
                .option(
                    "checkpointLocation",
                    store.root.path_of(f"_checkpoints/{self.name}"),
                )
                .trigger(**trigger)
                .foreachBatch(
                    lambda batch, batch_id: self._apply(store, batch, batch_id)
                )
                .start()
            )

    def catch_up(self, store: TableStore) -> Snapshot:
        """Process all available data, creating the output tables even if there is no input."""
        self.start(store).awaitTermination()
        if store.latest().last_step(self.name) is None:
            self._apply(store, empty_frame(store.spark, self.stream.schema), -1)
        return store.latest()

    def run(self, output_dir: str, every: str | None = None) -> Snapshot:
        """Process available data into ``output_dir``, or run until stopped if ``every`` is set."""
        return run_streams_concurrently(
            [self], TableStore(self.stream.sparkSession, output_dir), every
        )

    def _apply(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        def write(commit: Commit) -> None:
            if self.ordered_by:
                require_order(commit, batch, self.ordered_by)
            self.write_batch(commit, batch)

        if not store.apply(self.name, batch_id, write):
            # Stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
        if self.on_commit:
            self.on_commit(store.latest())


@contextmanager
def running_streams(
    jobs: Sequence[StreamJob], store: TableStore, every: str = "100 milliseconds"
) -> Iterator[list[StreamingQuery]]:
    """Run jobs concurrently against one store, stopping them when the context exits."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(store, every))
            stack.callback(queries[-1].stop)
        yield queries


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until a running query has processed all data delivered so far."""
    # The first call may return on a file listing that started before the latest files arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def run_streams_concurrently(
    jobs: Sequence[StreamJob], store: TableStore, every: str | None = None
) -> Snapshot:
    """Run jobs concurrently on the available data, or until one terminates if ``every`` is set."""
    if every:
        with running_streams(jobs, store, every) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                pass
    else:
        run_concurrently(store.spark, [partial(job.catch_up, store) for job in jobs])
    return store.latest()


def run_parts_sequentially(
    build_job: Callable[[DataFrame], StreamJob],
    parts: Sequence[DataFrame],
    store: TableStore | None = None,
) -> Snapshot:
    """Run a job on each part of a stream in order, writing to a new scratch store by default."""
    spark = parts[0].sparkSession
    store = store or TableStore(spark, new_scratch_path(spark, "stream"))
    for part in parts:
        build_job(part).catch_up(store)
    return store.latest()


def require_order(commit: Commit, batch: DataFrame, order_col: str) -> None:
    """Raise, rather than give wrong results, if batches are out of order by an integer column."""
    batch_min, batch_max = batch.agg(F.min(order_col), F.max(order_col)).first()
    if batch_min is None:
        return
    progress_key = f"{commit.writer}:{order_col}"
    if commit.has_applied(progress_key, batch_min):
        raise ValueError(
            f"{order_col} {batch_min} arrived after {commit.last_step(progress_key)}."
        )
    commit.mark(progress_key, batch_max)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes, unpersisting it when the context exits."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def run_in_scratch(spark: SparkSession, job: StreamJob) -> Snapshot:
    """Run a job from the start of its stream into a new store in the shared scratch directory."""
    return job.run(new_scratch_path(spark, job.name))
