"""Input tables: Parquet files or folders named ``<table>.parquet``, with declared schemas."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgate.schemas import TABLES, to_ddl
from riskgate.sources.files import Folder

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 2**27
MIN_TASK_BYTES = 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return to_ddl(TABLES[table])


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data using the named table's schema."""
    return spark.read.schema(table_schema(table)).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions delivered through the direct path."""
    return read_table(spark, data_dir, "bank_transactions")


def target_scan_partitions(scan_df: DataFrame) -> int | None:
    """Return a partition count if a scan likely has too few row groups for the cores, else None."""
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return None
    total_bytes = sum(Folder(spark, unquote(file)).size() for file in files)
    num_partitions = min(num_cores, round(total_bytes / MIN_TASK_BYTES))
    estimated_read_tasks = max(1, len(files), total_bytes / ROW_GROUP_BYTES)
    return num_partitions if num_partitions >= 2 * estimated_read_tasks else None


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan so expensive work can use idle cores. Large scans are unchanged."""
    num_partitions = target_scan_partitions(scan_df)
    return scan_df.repartition(num_partitions) if num_partitions else scan_df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored topic messages, repartitioning small inputs for decoding."""
    return repartition_small_scan(read_table(spark, data_dir, "topic_messages"))


def write_table(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Write a new table with its declared schema and read it back. Never overwrites."""
    columns = [F.col(name).cast(dtype) for name, dtype in TABLES[table].items()]
    df.select(*columns).write.parquet(table_path(data_dir, table))
    return read_table(df.sparkSession, data_dir, table)


def literal_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame with one row of literals, or the rows a generator column produces."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return literal_rows(spark, *null_cols).limit(0)
