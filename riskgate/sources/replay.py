"""Replay stored tables as streaming sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from riskgate.operators.arrivals import load_index, write_parts
from riskgate.operators.running import max_before, with_running_aggregates
from riskgate.session import (
    BATCH_BYTES_PER_CORE,
    materialize,
    new_scratch_path,
    get_size_setting,
)
from riskgate.sources.files import Folder
from riskgate.sources.tables import (
    read_with_schema,
    target_scan_partitions,
    table_path,
    table_schema,
)

# By default, Spark ignores new files that are more than a week older than the latest file.
MAX_FILE_AGE = "36500d"


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, so a backlog is processed in bounded batches."""
    return (
        get_size_setting(spark, BATCH_BYTES_PER_CORE)
        * spark.sparkContext.defaultParallelism
    )


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that reads each file once, in micro-batches of bounded size."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", max_batch_bytes(spark))


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int | None = None,
    spread: bool = False,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or folder using the named table's schema, oldest file first.

    With ``spread``, a single file is repartitioned so expensive transformations can use idle cores.
    """
    reader = (
        file_stream(spark, files_per_batch)
        .options(**options)
        .schema(table_schema(table))
    )
    location = Folder(spark, path)
    if not location.is_file():
        return reader.parquet(location.path)
    stream_df = reader.parquet(_to_glob_pattern(location.path))
    num_partitions = spread and target_scan_partitions(
        read_with_schema(spark, path, table)
    )
    return stream_df.repartition(num_partitions) if num_partitions else stream_df


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in place, for jobs that do not depend on arrival order."""
    return stream_files(spark, table_path(data_dir, table), table)


def build_ordered_streams(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_col: str,
    columns: Sequence[str] = ("*",),
    min_batches: int = 1,
) -> list[DataFrame]:
    """Build streams that, when consumed sequentially, yield batches ordered by ``arrival_col``.

    The table is read in place if it fits in one batch or its files were written in order.
    Otherwise, or to satisfy ``min_batches``, it is copied to one numbered folder per batch.
    """
    path = table_path(data_dir, table)
    df = read_with_schema(spark, path, table)
    in_place_streams = [stream_files(spark, path, table).select(*columns)]
    num_batches = max(
        min_batches, math.ceil(Folder(spark, path).size() / max_batch_bytes(spark))
    )
    if num_batches == 1 or (min_batches == 1 and _is_written_in_order(df, arrival_col)):
        return in_place_streams

    df = df.select(*columns)
    folders = write_parts(df, load_index(df, arrival_col, num_batches))
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).schema(df.schema)
    return [
        reader.parquet(_to_glob_pattern(folder)) for folder in folders
    ] or in_place_streams


class Inbox:
    """A new scratch folder used to feed rows from a stored table into a running stream."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark, self._table = spark, table
        self._folder = Folder(spark, new_scratch_path(spark, "inbox"))
        self._deliveries = 0

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return stream_files(
            self._spark, self._folder.path_of("delivery-*"), self._table
        )

    def deliver(self, df: DataFrame) -> None:
        """Write rows to a staging folder, then rename it to make them visible to the stream."""
        self._deliveries += 1
        df.write.parquet(self._folder.path_of("draft"))
        self._folder.rename("draft", f"delivery-{self._deliveries}")


def _to_glob_pattern(path: str) -> str:
    """Convert a path to a glob, which file streams need to read one file or switch folders."""
    parent, separator, name = path.rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _is_written_in_order(df: DataFrame, arrival_col: str) -> bool:
    """Return whether each file's arrival numbers are all greater than those in older files."""
    modified_at = F.unix_millis("_metadata.file_modification_time").alias("written")
    file_path = F.col("_metadata.file_path")
    ranges_df = df.groupBy(modified_at).agg(
        F.min(arrival_col).alias("first"),
        F.max(arrival_col).alias("last"),
        (F.min(file_path) != F.max(file_path)).alias("tied"),
    )
    running_max_df = with_running_aggregates(
        materialize(ranges_df), [], ["written"], {"reached": max_before("last")}
    )
    return running_max_df.where(
        F.col("tied") | (F.col("first") <= F.col("reached"))
    ).isEmpty()
