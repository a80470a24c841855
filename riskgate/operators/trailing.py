"""Rolling aggregations over trailing calendar-day windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_trailing_days(
    daily_df: DataFrame, days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over a window of ``days`` days ending on each ``event_day`` in the input.

    Each row is exploded into every window that contains it, so windows are aggregated in parallel.
    """
    exploded = daily_df.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    windows = exploded.groupBy(F.date_add("event_day", "_age").alias("event_day"))
    aggregated = windows.agg(F.min("_age").alias("_nearest"), *aggregates)
    return aggregated.where(F.col("_nearest") == 0).drop("_nearest")


def within_days(col_name: str, days: int) -> Column:
    """Return the column's value for rows in the window's last ``days`` days, otherwise null.

    Only valid in an aggregate passed to ``aggregate_trailing_days``.
    """
    return F.when(F.col("_age") < days, F.col(col_name))
