"""Running totals, stored as key-value rows of ``field_name`` and ``field_text``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskgate.functions.display import EM_DASH
from riskgate.functions.numbers import null_to_zero
from riskgate.functions.times import parse_iso_time, format_utc_timestamp
from riskgate.sources.tables import literal_rows

TOTALS = ("total_transactions", "total_frauds")


def read_totals(counters: DataFrame) -> DataFrame:
    """Return one row with both totals (0 if not an integer) and timestamps (a dash if missing)."""

    def get_field(field_name: str) -> Column:
        return F.max(F.when(F.col("field_name") == field_name, F.col("field_text")))

    return counters.agg(
        *(
            null_to_zero(get_field(name).try_cast("bigint")).alias(name)
            for name in TOTALS
        ),
        F.coalesce(get_field("last_update"), F.lit(EM_DASH)).alias("last_update"),
        F.coalesce(get_field("pipeline_start"), F.lit(EM_DASH)).alias("started_at"),
    )


def count_records(records: DataFrame) -> DataFrame:
    """Return one row with the total and fraud-flagged record counts."""
    return records.agg(
        F.count("*").alias("total_transactions"),
        F.count_if("is_fraud").alias("total_frauds"),
    )


def increment_totals(counters: DataFrame, delta: DataFrame) -> DataFrame:
    """Add a single-row ``delta`` to the stored totals, passing its other columns through."""
    combined = (
        read_totals(counters)
        .select(*TOTALS)
        .unionByName(delta, allowMissingColumns=True)
    )
    agg_exprs = [
        (F.sum if name in TOTALS else F.max)(name).alias(name) for name in delta.columns
    ]
    return combined.agg(*agg_exprs)


def with_tally(records: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the records and an ``Observation`` that collects their metrics during the write.

    Write the result without further transformations: a retried task is counted exactly once only
    in a job's final stage.
    """
    observation = Observation()
    observed = records.observe(
        observation,
        F.count("*").alias("total_transactions"),
        F.count_if("is_fraud").alias("total_frauds"),
        F.unix_micros(F.max("arrived_at")).alias("last_arrival"),
    )
    return observed, observation


def advance(counters: DataFrame, observation: Observation) -> DataFrame:
    """Add observed counts to the counters and set ``last_update`` to the latest arrival so far."""
    metrics = observation.get
    last_arrival = F.timestamp_micros(F.lit(metrics["last_arrival"]).cast("long"))
    last_update = F.greatest(parse_iso_time(F.col("last_update")), last_arrival)
    totals = read_totals(counters).select(
        *((F.col(name) + metrics[name]).alias(name) for name in TOTALS),
        format_utc_timestamp(last_update).alias("last_update"),
    )
    return _upsert_fields(counters, totals).dropna()


def reset_counters(counters: DataFrame, now: datetime | None = None) -> DataFrame:
    """Reset both totals to 0 and set a new start time, leaving other fields unchanged."""
    zeros = (F.lit(0).alias(name) for name in TOTALS)
    updates = literal_rows(
        counters.sparkSession, *zeros, _format_timestamp(now).alias("pipeline_start")
    )
    return _upsert_fields(counters, updates)


def _upsert_fields(counters: DataFrame, updates: DataFrame) -> DataFrame:
    strings = updates.select(*(F.col(name).cast("string") for name in updates.columns))
    unchanged = counters.where(~F.col("field_name").isin(*updates.columns))
    return unchanged.unionByName(
        strings.unpivot([], updates.columns, "field_name", "field_text")
    )


def _format_timestamp(now: datetime | None) -> Column:
    timestamp = (now or datetime.now(UTC)).astimezone(UTC)
    return F.lit(timestamp.replace(tzinfo=None).isoformat(timespec="microseconds"))
