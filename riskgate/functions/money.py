"""Monetary statistics that are exact to the cent, rounding half away from zero.

A mean of cents often falls exactly on a half cent, which floating point could round either way.
Sums therefore use zero-scale decimals, and results fall back to doubles only on overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def cents(amount: Column | str) -> Column:
    """Convert a finite amount to the nearest whole number of cents, as a double."""
    scaled = finite(amount) * 100
    rounded = F.rint(scaled)
    return F.when(F.abs(scaled - rounded) == 0.5, F.round(scaled)).otherwise(rounded)


def cent_aggregates(col_name: str) -> list[Column]:
    """Build the aggregates of a cents column required by ``mean_amount`` and ``stddev_amount``."""
    decimal_cents = F.col(col_name).try_cast("long").try_cast("decimal(18,0)")
    no_cast_overflow = F.count(decimal_cents) == F.count(col_name)
    return [
        F.count(col_name).cast(_INTEGER_DECIMAL_TYPE).alias("_count"),
        F.when(no_cast_overflow, F.try_sum(decimal_cents)).alias("_sum"),
        F.try_sum(decimal_cents * decimal_cents).alias("_squares"),
        F.avg(col_name).alias("_mean"),
        F.stddev_samp(col_name).alias("_deviation"),
    ]


def mean_amount() -> Column:
    """Return the mean in currency units, or null if there are no values."""
    count, total = F.col("_count"), F.col("_sum")
    exact_cents = F.signum(total) * F.call_function(
        "div", 2 * F.abs(total) + count, 2 * count
    )
    return F.when(count > 0, F.coalesce(exact_cents, F.round("_mean")) / 100)


def stddev_amount() -> Column:
    """Return the sample standard deviation in currency units, or null for fewer than two values."""
    count, total = F.col("_count"), F.col("_sum")
    numerator = F.try_subtract(
        F.try_multiply(count, "_squares"), F.try_multiply(total, total)
    )
    # Round up if the variance (numerator / denominator) is at least (floor_cents + 0.5) ** 2.
    floor_cents = F.floor("_deviation").cast(_INTEGER_DECIMAL_TYPE)
    denominator = count * (count - 1)
    doubled_midpoint = 2 * floor_cents + 1
    threshold = F.try_multiply(
        F.try_multiply(doubled_midpoint, doubled_midpoint), denominator
    )
    exact_cents = floor_cents + (F.try_multiply(numerator, F.lit(4)) >= threshold).cast(
        "int"
    )
    return F.coalesce(exact_cents.cast("double"), F.round("_deviation")) / 100
