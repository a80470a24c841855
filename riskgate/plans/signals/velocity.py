"""Per-user velocity features over the trailing 1-hour and 24-hour windows of each transaction.

A sliding window frame rescans its rows for every output row and processes each user in one task.
Instead, each window is split at midnight into today's rows up to the current time and yesterday's
rows that have not yet expired. Every row emits events for its own day and the next, and a
transaction sums the ``RISING`` events before it (prefix sum) and the ``FADING`` events after it
(suffix sum). The work is linear, skewed users are split across tasks, and amounts are never
subtracted, so a very large amount cannot cause precision loss in other windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.functions.times import DAY, HOUR, time_bucket
from riskgate.operators.running import with_running_aggregates, sum_after, sum_before
from riskgate.sources.tables import read_transactions

MEASURES = {
    "count_1h": "long",
    "count_24h": "long",
    "amount_24h": "double",
    "countries_24h": "int",
}

# On equal timestamps, RISING and FADING events sort before the READING rows that aggregate them.
RISING, FADING, READING = range(3)


def velocities(transactions: DataFrame) -> DataFrame:
    """Compute counts, total amount and distinct countries per trailing window, including ties."""
    valid_df = transactions.dropna(subset=["user_id", "event_time"]).select(
        "seq",
        "user_id",
        "country",
        finite("amount").alias("amount"),
        time_bucket("event_time", DAY).alias("day"),
        F.pmod(F.unix_micros("event_time"), F.lit(DAY)).alias("clock"),
    )
    txn_events_df = _transaction_window_events(valid_df)
    aggregates = {}
    for name in MEASURES:
        aggregates[f"today_{name}"] = sum_before(
            F.when(F.col("kind") == RISING, F.col(name))
        )
        aggregates[f"yesterday_{name}"] = sum_after(
            F.when(F.col("kind") == FADING, F.col(name))
        )
    events_df = txn_events_df.unionByName(_country_window_events(valid_df))
    summed_df = with_running_aggregates(
        events_df,
        ["user_id", "day"],
        ["clock", "kind", "seq"],
        aggregates,
        txn_events_df,
    )
    totals = [
        (F.col(f"today_{name}") + F.col(f"yesterday_{name}")).cast(dtype).alias(name)
        for name, dtype in MEASURES.items()
    ]
    return summed_df.where(F.col("kind") == READING).select("seq", "user_id", *totals)


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity signals for every transaction with a user ID and an event time.

    Emits one row per delivery. Stolen cards are used quickly, so high values indicate fraud.
    """
    return velocities(read_transactions(spark, data_dir))


def _transaction_window_events(df: DataFrame) -> DataFrame:
    day = F.col("day")
    time_of_day = F.col("clock")
    one = F.lit(1)
    measures_24h = {"count_24h": one, "amount_24h": F.col("amount")}
    expiry_1h = time_of_day + HOUR
    expiry_event = F.when(
        expiry_1h < DAY, _window_event(day, expiry_1h, RISING, count_1h=-one)
    ).otherwise(_window_event(day + 1, expiry_1h - DAY, FADING, count_1h=one))
    events = F.array(
        _window_event(day, time_of_day, RISING, count_1h=one, **measures_24h),
        expiry_event,
        _window_event(day + 1, time_of_day, FADING, **measures_24h),
        _window_event(day, time_of_day, READING),
    )
    return df.select("user_id", "seq", F.inline(events))


def _country_window_events(df: DataFrame) -> DataFrame:
    """Build the events for the 24-hour distinct country count.

    A country counts from its first use today and, before that, until yesterday's last use expires.
    """
    exploded_df = df.dropna(subset="country").withColumn(
        "age", F.explode(F.lit([0, 1]))
    )
    day_offset = F.col("age")
    time_of_day = F.col("clock")
    day = F.col("day")
    one = F.lit(1)
    bounds_df = exploded_df.groupBy(
        "user_id", "country", (day + day_offset).alias("day")
    ).agg(
        F.min(F.when(day_offset == 0, time_of_day)).alias("first_today"),
        F.max(F.when(day_offset == 1, time_of_day)).alias("last_yesterday"),
        F.min("seq").alias("seq"),
    )
    expiry = F.when(
        F.isnotnull("last_yesterday"), F.least("last_yesterday", "first_today")
    )
    events = F.array(
        _window_event(day, F.col("first_today"), RISING, countries_24h=one),
        _window_event(day, expiry, FADING, countries_24h=one),
    )
    return bounds_df.select("user_id", "seq", F.inline(events)).dropna(subset="clock")


def _window_event(
    day: Column, time_of_day: Column, kind: int, **values: Column
) -> Column:
    measures = (
        values.get(name, F.lit(None)).cast(dtype).alias(name)
        for name, dtype in MEASURES.items()
    )
    return F.struct(
        day.alias("day"),
        time_of_day.alias("clock"),
        F.lit(kind).alias("kind"),
        *measures,
    )
