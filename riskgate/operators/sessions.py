"""Gap-based sessionization of user activity."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgate.functions.times import micros_between, time_bucket

Measures = Mapping[str, Callable[[str], Column]]


def as_spans(events: DataFrame) -> DataFrame:
    """Convert events to zero-length spans at ``event_time``, dropping null users and timestamps."""
    valid = events.dropna(subset=["user_id", "event_time"])
    return valid.withColumns(
        {"started_at": F.col("event_time"), "ended_at": F.col("event_time")}
    )


def sessionize(spans: DataFrame, gap: int, measures: Measures) -> DataFrame:
    """Merge each user's spans into sessions when they are at most ``gap`` microseconds apart.

    Spans have ``user_id``, ``started_at``, ``ended_at`` and the columns in ``measures``. Each
    measure must support re-aggregating partial results, as a sum does. Sessions are themselves
    spans, so they can be merged incrementally with later events.

    Spans that start in the same time bucket of width ``gap`` always share a session and are
    pre-aggregated before the shuffle. The window then processes at most one row per user and
    bucket, even for very active users.
    """
    aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(aggregate(name).alias(name) for name, aggregate in measures.items()),
    ]
    buckets = spans.groupBy(
        "user_id", time_bucket("started_at", gap).alias("cell")
    ).agg(*aggs)
    window = Window.partitionBy("user_id").orderBy("cell")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "opens", micros_between(previous_max_end, "started_at") > gap
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("user_id", "session")
        .agg(*aggs)
        .drop("session")
    )
