"""Data quality metrics for incoming transactions: completeness, validity and timeliness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import (
    any_of,
    ceil_percent,
    finite,
    null_to_false,
    null_to_zero,
    nan_to_null,
)
from riskgate.functions.rules import LOOPBACK_PREFIX
from riskgate.functions.times import MILLISECOND, micros_between, utc_day
from riskgate.operators.ranks import select_by_rank
from riskgate.schemas import COUNTRIES, TRANSACTION_FIELDS, UNKNOWN_DEVICE
from riskgate.scoring.encoders import CODE_COLUMNS, Encoders
from riskgate.sources.tables import read_table, read_transactions

PERCENTILES = (50, 95, 99)


def compute_field_quality(
    transactions: DataFrame, encoders: Encoders, profiles: DataFrame
) -> DataFrame:
    """Count missing values, and present but suspect values, for each transaction field."""
    suspect_conditions = {
        "amount": ~null_to_false(finite("amount") > 0),
        "event_time": F.col("event_time") > F.col("received_at"),
        "latitude": F.abs("latitude") > 90,
        "longitude": F.abs("longitude") > 180,
        "ip_address": F.col("ip_address").startswith(LOOPBACK_PREFIX),
        "device_fingerprint": F.col("device_fingerprint") == UNKNOWN_DEVICE,
        "country": ~F.col("country").isin(*COUNTRIES),
        **{
            source_col: F.isnull(code_col)
            for source_col, code_col in CODE_COLUMNS.items()
        },
    }
    counts = encoders.with_codes(transactions).agg(
        F.count("*").alias("checked"),
        *(
            F.count_if(_is_missing(name)).alias(f"missing_{name}")
            for name in TRANSACTION_FIELDS
        ),
        *(
            F.count_if(~_is_missing(name) & condition).alias(f"suspect_{name}")
            for name, condition in suspect_conditions.items()
        ),
    )

    def count_by(col_name: str) -> DataFrame:
        return transactions.where(~_is_missing(col_name)).groupBy(col_name).count()

    duplicate_count = count_by("transaction_id").agg(F.sum(F.col("count") - 1))
    unmatched_count = (
        count_by("user_id").join(profiles, "user_id", "left_anti").agg(F.sum("count"))
    )
    counts = counts.withColumns(
        {
            "suspect_transaction_id": duplicate_count.scalar(),
            "suspect_user_id": unmatched_count.scalar(),
        }
    )
    field_metrics = [
        F.struct(
            F.lit(name).alias("field_name"),
            "checked",
            F.col(f"missing_{name}").alias("missing"),
            null_to_zero(f"suspect_{name}").alias("suspect"),
        )
        for name in TRANSACTION_FIELDS
    ]
    valid_count = F.col("checked") - F.col("missing") - F.col("suspect")
    report = counts.select(F.inline(F.array(*field_metrics)))
    return report.withColumn("good_share", F.try_divide(valid_count, "checked"))


def compute_delay_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute exact percentiles of sender latency and arrival lag, in ms, per arrival day."""
    delays = transactions.select(
        "seq",
        utc_day("received_at").alias("arrival_day"),
        finite("latency_ms").alias("latency"),
        (micros_between("event_time", "received_at") / MILLISECOND).alias(
            "arrival_lag"
        ),
    )
    unpivoted = delays.unpivot(["seq", "arrival_day"], None, "measure", "value").dropna(
        subset="value"
    )
    percentiles = {f"p{pct}": pct for pct in PERCENTILES} | {"worst": 100}

    def contains_percentile(
        first_rank: Column, last_rank: Column, total: Column
    ) -> Column:
        return any_of(
            ceil_percent(total, pct).between(first_rank, last_rank)
            for pct in percentiles.values()
        )

    def get_percentile_value(pct: int) -> Column:
        return F.max(
            F.when(F.col("rank") == ceil_percent(F.col("total"), pct), F.col("value"))
        )

    keys = ["arrival_day", "measure"]
    percentile_rows = select_by_rank(
        unpivoted, keys, ["value", "seq"], contains_percentile
    )
    return percentile_rows.groupBy(*keys).agg(
        F.max("total").alias("observations"),
        *(get_percentile_value(pct).alias(name) for name, pct in percentiles.items()),
    )


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and suspect values across the full transaction history.

    Returns one row per field. A drop in ``good_share`` signals an upstream issue before it distorts
    rules and scores.
    """
    encoders = Encoders.load(spark, data_dir)
    profiles = read_table(spark, data_dir, "stored_profiles")
    return compute_field_quality(read_transactions(spark, data_dir), encoders, profiles)


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency and arrival lag percentiles across the full transaction history.

    Returns one row per arrival day and measure, for monitoring senders' delivery SLAs.
    """
    return compute_delay_percentiles(read_transactions(spark, data_dir))


def _is_missing(col_name: str) -> Column:
    match TRANSACTION_FIELDS[col_name]:
        case "double":
            return nan_to_null(col_name).isNull()
        case "string":
            return F.nullif(F.col(col_name), F.lit("")).isNull()
    return F.isnull(col_name)
