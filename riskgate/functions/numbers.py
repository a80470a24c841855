"""Arithmetic helpers that handle nulls, NaN, infinities and division by zero."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it exceeds any threshold."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def null_to_false(condition: Column | str) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def null_to_zero(value: Column | str) -> Column:
    """Coalesce a null value to zero."""
    return F.coalesce(value, F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: Column | str) -> Column:
    """Check whether all columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(column) for column in columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions; return null if any condition is null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), F.lit(0)
    )


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bucket index (the number of ascending edges <= ``value``), preserving nulls."""
    bucket = F.when(F.isnull(value), None)
    for index, edge in enumerate(edges):
        bucket = bucket.when(value < edge, index)
    return bucket.otherwise(len(edges))


def log_bucket(value: Column, resolution: float) -> Column:
    """Return a non-decreasing log-scale bucket index, ``resolution`` buckets per factor of e."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage if the denominator is positive, otherwise 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.when(denominator > 0, numerator * 100.0 / denominator).otherwise(0.0)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_percent(count: Column, percentage: int) -> Column:
    """Return the given percentage of ``count``, rounded up to an integer."""
    return floor_div(count * percentage + 99, 100)
