"""Split and filter tables by arrival order or arrival time."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.functions.literals import count_at_most
from riskgate.functions.times import DAY
from riskgate.session import new_scratch_path
from riskgate.sources.files import Folder

HOLD_OUT_DAYS = 14


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int
) -> list[DataFrame]:
    """Split rows by arrival sequence number into ``num_loads`` loads of roughly equal size."""
    if num_loads < 2:
        return [df]
    seq = F.col(arrival_col)
    bounds = _load_boundaries(df, arrival_col, num_loads)
    inner_ranges = [(seq > low) & (seq <= high) for low, high in pairwise(bounds)]
    return [
        df.where(cond) for cond in (seq <= bounds[0], *inner_ranges, seq > bounds[-1])
    ]


def load_index(df: DataFrame, arrival_col: str, num_loads: int) -> Column:
    """Return the zero-based index of the load that ``split_into_loads`` assigns each row to."""
    starts = [
        end + 1
        for end in _load_boundaries(df, arrival_col, num_loads)
        if end < 2**63 - 1
    ]
    return count_at_most(starts, "long", F.col(arrival_col))


def write_parts(df: DataFrame, part_number: Column) -> list[str]:
    """Write one scratch partition per part number in a single pass; return the paths in order."""
    spark = df.sparkSession
    output_dir = Folder(spark, new_scratch_path(spark, "parts"))
    partitioned = df.withColumn("part", part_number).hint("rebalance", "part")
    partitioned.write.partitionBy("part").parquet(output_dir.path)
    part_names = sorted(
        output_dir.names(), key=lambda name: int(name.removeprefix("part="))
    )
    return [output_dir.path_of(name) for name in part_names]


def received_between(start: int | None, end: int | None) -> Column:
    """Build a scan filter for ``start <= received_at < end``, with bounds in epoch microseconds."""
    received_at = F.col("received_at")
    predicate = F.lit(True)
    if start is not None:
        predicate &= received_at >= F.timestamp_micros(F.lit(start))
    if end is not None:
        predicate &= received_at < F.timestamp_micros(F.lit(end))
    return predicate


def arrival_range(transactions: DataFrame) -> tuple[int, int]:
    """Return the min and max ``received_at`` in epoch microseconds, or zeros for empty input."""
    received_micros = F.unix_micros("received_at")
    earliest, latest = transactions.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    return earliest or 0, latest or 0


def mark_held_out(transactions: DataFrame, days: int = HOLD_OUT_DAYS) -> DataFrame:
    """Add a ``held_out`` flag for rows received less than ``days`` before the latest arrival."""
    _, latest = arrival_range(transactions)
    cutoff = F.timestamp_micros(F.lit(latest - days * DAY))
    return transactions.withColumn("held_out", F.col("received_at") > cutoff)


def _load_boundaries(df: DataFrame, arrival_col: str, num_loads: int) -> list[int]:
    probabilities = [i / num_loads for i in range(1, num_loads)]
    if not probabilities:
        return []
    (quantiles,) = df.agg(
        F.percentile_approx(arrival_col, probabilities, 100 * num_loads)
    ).first()
    return quantiles or [0] * len(probabilities)
