"""Top-N selection per group and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the rank limit in every map task before the shuffle, so each task shuffles at
    most ``limit`` rows per group, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def deduplicate_deliveries(df: DataFrame, id_col: str, arrival_col: str) -> DataFrame:
    """Keep the earliest arrival per id. Rows with a null id cannot be matched and are all kept."""
    null_id_key = F.when(F.isnull(id_col), F.col(arrival_col))
    return first_per_group(df, [id_col, null_id_key], [arrival_col])
