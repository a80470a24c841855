"""Corpus table reader, plus join and holdout split helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.skew import broadcast_or_skew_join
from riskgate.sources.tables import repartition_small_scan, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings``."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, table_name)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set, which is never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def left_join_null_safe(
    docs_df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column]
) -> DataFrame:
    """Add a lookup table's non-key columns to documents using a null-safe left join.

    ``join_keys`` maps each key column of ``lookup_df``, which must have one row per key, to an
    expression on ``docs_df``. Added columns overwrite those of the same name; no other names can
    collide. Hot keys are salted by ``doc_id``, and the lookup table is broadcast only if its
    measured size is small.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    key_struct = F.struct(
        *(value.alias(name) for name, value in join_keys.items())
    ).alias("_key")
    row_struct = F.struct(*map(quoted, docs_df.drop(*value_cols).columns)).alias("_row")
    left_df = docs_df.select(key_struct, row_struct, F.col("doc_id").alias("_spread"))
    right_df = lookup_df.select(F.struct(*join_keys).alias("_key"), *value_cols)
    return broadcast_or_skew_join(
        left_df, right_df, ["_key"], "_spread", "left"
    ).select("_row.*", *value_cols)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
