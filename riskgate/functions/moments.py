"""Count, mean and variance statistics that can be merged without the underlying values.

They are stored as a struct ``(n, mean, m2)``, where ``m2`` is the sum of squared deviations from
the mean; null represents an empty set. Merging uses the Chan, Golub and LeVeque algorithm, which
avoids the catastrophic cancellation of a naive sum of squares and keeps ``m2`` at exactly 0 when
all values are equal.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def moments(count: Column, mean: Column, m2: Column) -> Column:
    """Return a moments struct if the count is positive, otherwise null."""
    return F.when(
        count > 0, F.struct(count.alias("n"), mean.alias("mean"), m2.alias("m2"))
    )


def aggregate_moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Compute the moments of the non-null values in a group or window frame."""
    agg_exprs = [agg_func(value) for agg_func in (F.count, F.avg, F.var_pop, F.min)]
    count, mean, variance, min_value = (
        [expr.over(window) for expr in agg_exprs] if window else agg_exprs
    )
    return moments(
        count, F.when(variance == 0, min_value).otherwise(mean), variance * count
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets of values."""
    count = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / count
    m2 = left["m2"] + right["m2"] + delta * delta * left["n"] * right_weight
    return F.coalesce(
        moments(count, left["mean"] + delta * right_weight, m2), left, right
    )


def sample_stddev(stats: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.when(stats["n"] > 1, F.sqrt(stats["m2"] / (stats["n"] - 1)))
