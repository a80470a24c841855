"""Hot key detection and salted joins for skewed data.

Sampling only affects how rows are partitioned. Results are the same for any sample.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from riskgate.functions.literals import folded_literal
from riskgate.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    MIN_SLICE_ROWS,
    materialize,
    get_shuffle_partitions,
    get_size_setting,
)

# A slice is the per-task row limit for a single key, sized as a fraction of a shuffle partition.
SLICES_PER_PARTITION = 4
MAX_SLICES = 40_000
SAMPLES_PER_SLICE = 25
DOWNSAMPLING_TASKS = 8


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, or a constant if there are no keys."""
    return F.xxhash64(F.lit(0), *keys)


def sample_for_partitioning(
    df: DataFrame, max_slice_rows: float = math.inf
) -> list[tuple]:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, usually in a single scan.

    The sampling fraction assumes the minimum slice size. If that yields more slices than the
    partitions can use, the sample is randomly downsampled, which increases the slice size. If the
    size then exceeds ``max_slice_rows``, a second scan samples enough rows to meet that limit.
    """
    spark = df.sparkSession
    fraction = min(1.0, SAMPLES_PER_SLICE / get_size_setting(spark, MIN_SLICE_ROWS))
    max_samples = (
        min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
        * SAMPLES_PER_SLICE
    )
    sampled_df = df.sample(fraction, seed=0).withColumn("_lot", F.rand(seed=2**31))

    def downsample(candidates: DataFrame, limit: int) -> list[Row]:
        return (
            candidates.repartition(DOWNSAMPLING_TASKS)
            .orderBy("_lot")
            .limit(limit)
            .collect()
        )

    sample = downsample(sampled_df, max_samples)
    min_keep_fraction = SAMPLES_PER_SLICE / max_slice_rows / fraction
    if len(sample) == max_samples and sample[-1]["_lot"] < min_keep_fraction:
        resampled_df = sampled_df.where(F.col("_lot") < min_keep_fraction)
        sample = downsample(resampled_df, MAX_SLICES * SAMPLES_PER_SLICE)
    return [tuple(row)[:-1] for row in sample]


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame whose estimated row count exceeds one slice.

    ``slices`` maps each hot key's hash to its slice count, in descending order of frequency.
    """

    keys: tuple[str, ...]
    slices: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect the hot values of ``keys`` by sampling. Null counts as a value."""
        sample_counts = Counter(
            value for (value,) in sample_for_partitioning(df.select(key_hash(keys)))
        )
        slice_counts = {
            key: math.ceil(count / SAMPLES_PER_SLICE)
            for key, count in sample_counts.most_common()
        }
        return cls(
            tuple(keys),
            {key: slices for key, slices in slice_counts.items() if slices > 1},
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return key_hash(self.keys).isin(*self.slices) if self.slices else F.lit(False)

    def join(
        self,
        fact_df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left join, salting hot keys with a hash of ``spread_by``.

        Only lookup rows with hot keys are replicated, once per salt value. The join keys must have
        the same types on both sides.
        """
        if not self.slices:
            return fact_df.join(lookup_df, list(self.keys), how)
        key_position = F.array_position(
            folded_literal(list(self.slices), "array<long>"), key_hash(self.keys)
        )
        slice_count = F.get(
            folded_literal(list(self.slices.values()), "array<int>"),
            key_position.cast("int") - 1,
        )
        num_salts = F.coalesce(F.when(self.is_hot(), slice_count), F.lit(1))
        salted = fact_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")


def skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key, salting hot keys to avoid skew.

    If given, ``shaped_like`` is sampled for hot keys instead of ``fact_df``. It should have the
    same keys and be cheaper to compute.
    """
    hot_keys = HotKeys.of(fact_df if shaped_like is None else shaped_like, keys)
    return hot_keys.join(fact_df, lookup_df, spread_by, how)


def broadcast_or_skew_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table fits, otherwise fall back to ``skew_join``.

    Intended for lookup tables that are likely small, as the table is materialized and measured.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return skew_join(fact_df, lookup_df, keys, spread_by, how, shaped_like)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the limits. The size check requires a scan."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within both the row and byte limits for broadcasting."""
    spark = df.sparkSession
    row_bytes = sum(
        (_estimate_bytes(field) for field in df.schema), F.lit(0).cast("long")
    )
    ((row_count, total_bytes),) = df.agg(F.count("*"), F.sum(row_bytes)).collect()
    within_row_limit = row_count <= get_size_setting(spark, MAX_BROADCAST_ROWS)
    return within_row_limit and (total_bytes or 0) <= get_size_setting(
        spark, MAX_BROADCAST_BYTES
    )


def _estimate_bytes(field: StructField) -> Column:
    """Estimate a value's size in bytes. Nested types are sized by their string representation."""
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return (
            F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)) + 8
        )
    return F.lit(8)
