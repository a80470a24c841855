"""Ordered window functions that stay parallel under heavy key skew.

A window partitioned by key sorts each key in a single task. This module splits hot keys into slices
of consecutive rows. The window runs within each slice, and a second window over one summary row per
slice adds the contribution of the key's other slices. Other keys use a single slice, so the data is
still shuffled only once. Both slice size and slices per task are bounded, so the task count scales
with the row count, even if the session has few shuffle partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskgate.functions.literals import count_at_most
from riskgate.functions.moments import merge_moments, moments, aggregate_moments
from riskgate.functions.numbers import as_column, null_to_zero
from riskgate.operators.skew import (
    SAMPLES_PER_SLICE,
    SLICES_PER_PARTITION,
    key_hash,
    sample_for_partitioning,
)
from riskgate.session import MAX_SLICE_ROWS, get_shuffle_partitions, get_size_setting

_POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class Frames:
    """Window frames for a given partitioning and sort order."""

    ordered: WindowSpec
    before: WindowSpec
    after: WindowSpec
    whole: WindowSpec

    @classmethod
    def of(cls, keys: Sequence[str], order: Sequence[str]) -> "Frames":
        """Build the window frames for ``keys`` and ``order``.

        ``after`` is ``before`` in reverse order because Spark recomputes a shrinking frame per row.
        """
        partition = Window.partitionBy(*keys)
        asc = partition.orderBy(*order)
        desc = partition.orderBy(*map(F.desc, order))
        preceding = (Window.unboundedPreceding, -1)
        return cls(
            asc, asc.rowsBetween(*preceding), desc.rowsBetween(*preceding), partition
        )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``within`` runs over the rows of a slice, ``summary`` aggregates a slice to one value,
    ``across`` runs over a key's summaries, and ``combine`` merges the two window results.
    """

    within: Callable[[Frames], Column]
    summary: Column
    across: Callable[[Column, Frames], Column]
    combine: Callable[[Column, Column], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: dict[str, SlicedWindowFunction],
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each window function in ``folds``, computed per key in ascending ``order``.

    Order columns must not be null or NaN, and must be unique within a key except for identical
    rows. Null keys form their own group, and with no keys the order is global. ``shaped_like`` is
    an optional, cheaper DataFrame to sample for slice boundaries. It should have a similar
    distribution of keys and order values, such as the input to an aggregation.
    """
    sample = _sample_positions(df if shaped_like is None else shaped_like, keys, order)
    bounds = _slice_boundaries(sample)
    if not bounds:
        frames = Frames.of(keys, order)
        return df.withColumns({name: fn.within(frames) for name, fn in folds.items()})

    keyed = df.withColumn(_POSITION, _position(df, keys, order))
    is_hot = key_hash(keys).isin(*{bound[0] for bound in bounds})
    sliced = keyed.withColumn(
        _SLICE, F.when(is_hot, _slice_index(keyed, bounds)).otherwise(0)
    )
    slice_frames = Frames.of([*keys, _SLICE], order)
    key_frames = Frames.of(keys, [_SLICE])
    join_key = F.struct(*keys, _SLICE)
    # One row per hot-key slice: at most twice the number of boundaries, regardless of input size.
    cross_slice_aggs = (
        sliced.where(is_hot)
        .groupBy(*keys, _SLICE)
        .agg(*(fn.summary.alias(name) for name, fn in folds.items()))
        .withColumns(
            {
                f"_far_{name}": fn.across(F.col(name), key_frames)
                for name, fn in folds.items()
            }
        )
        .withColumn("_owner", join_key)
        .drop(*folds, *keys, _SLICE)
    )
    window_input = sliced.drop(_POSITION)
    num_partitions = len(sample) // (SAMPLES_PER_SLICE * SLICES_PER_PARTITION)
    if num_partitions > get_shuffle_partitions(df.sparkSession):
        window_input = window_input.repartition(num_partitions, *keys, _SLICE)
    return (
        window_input.withColumns(
            {f"_near_{name}": fn.within(slice_frames) for name, fn in folds.items()}
        )
        .join(F.broadcast(cross_slice_aggs), join_key == F.col("_owner"), "left")
        .select(
            *df.columns,
            *(
                fn.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
                for name, fn in folds.items()
            ),
        )
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Sum over the key's preceding rows, or 0 if there are none."""
    return _sum(value, lambda frames: frames.before)


def sum_after(value: Column | str) -> SlicedWindowFunction:
    """Sum over the key's following rows, or 0 if there are none."""
    return _sum(value, lambda frames: frames.after)


def sum_overall(value: Column | str) -> SlicedWindowFunction:
    """Sum over all of the key's rows."""
    return _sum(value, lambda frames: frames.whole)


def rows_before() -> SlicedWindowFunction:
    """Compute the zero-based row number within the key."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum over the key's preceding rows."""
    return SlicedWindowFunction(
        within=lambda frames: F.max(value).over(frames.before),
        summary=F.max(value),
        across=lambda summary, frames: F.max(summary).over(frames.before),
        combine=F.greatest,
    )


def last_before(value: Column | str) -> SlicedWindowFunction:
    """Get the last non-null value in the key's preceding rows."""
    return SlicedWindowFunction(
        within=lambda frames: F.last(value, ignorenulls=True).over(frames.before),
        summary=F.max_by(value, F.when(F.isnotnull(value), F.col(_POSITION))),
        across=lambda summary, frames: F.last(summary, ignorenulls=True).over(
            frames.before
        ),
        combine=F.coalesce,
    )


def next_value(value: Column | str) -> SlicedWindowFunction:
    """Get the value in the key's next row, like ``lead``. The column must not contain nulls."""
    return SlicedWindowFunction(
        within=lambda frames: F.lead(value).over(frames.ordered),
        summary=F.min_by(value, _POSITION),
        across=lambda summary, frames: F.lead(summary).over(frames.ordered),
        combine=F.coalesce,
    )


def moments_before(value: Column | str) -> SlicedWindowFunction:
    """Compute the moments (count, mean, M2) of the non-null values in the key's preceding rows."""
    return SlicedWindowFunction(
        within=lambda frames: aggregate_moments(as_column(value), frames.before),
        summary=aggregate_moments(as_column(value)),
        across=_merge_preceding_moments,
        combine=merge_moments,
    )


def _sum(
    value: Column | str, get_window: Callable[[Frames], WindowSpec]
) -> SlicedWindowFunction:
    def sum_across_slices(summary: Column, frames: Frames) -> Column:
        window = get_window(frames)
        total = F.sum(summary).over(window)
        return total - null_to_zero(summary) if window is frames.whole else total

    return SlicedWindowFunction(
        within=lambda frames: null_to_zero(F.sum(value).over(get_window(frames))),
        summary=F.sum(value),
        across=sum_across_slices,
        combine=lambda slice_sum, cross_slice_sum: slice_sum
        + null_to_zero(cross_slice_sum),
    )


def _merge_preceding_moments(own: Column, frames: Frames) -> Column:
    """Merge the moments of all preceding slices.

    Each slice contributes its M2 (sum of squared deviations), plus a correction for the difference
    between its mean and the mean of the slices before it.
    """
    shift = F.first(own["mean"], ignorenulls=True).over(frames.ordered)
    count = F.sum(own["n"]).over(frames.before)
    mean = shift + F.sum((own["mean"] - shift) * own["n"]).over(frames.before) / count
    m2_increment = merge_moments(moments(count, mean, F.lit(0.0)), own)["m2"]
    return moments(count, mean, F.sum(m2_increment).over(frames.before))


def _position(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that sorts by key hash, then ``order``, and round-trips through JSON."""
    dtypes = dict(df.dtypes)
    cols = [
        F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
        for name in order
    ]
    return F.struct(
        key_hash(keys).alias("key"),
        *(col.alias(f"order_{i}") for i, col in enumerate(cols)),
    )


def _sample_positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[tuple]:
    """Return a sorted sample of positions, with about ``SAMPLES_PER_SLICE`` per slice."""
    positions = df.select(_position(df, keys, order).alias(_POSITION))
    max_slice_rows = get_size_setting(df.sparkSession, MAX_SLICE_ROWS)
    return sorted(
        sample_for_partitioning(positions.select(f"{_POSITION}.*"), max_slice_rows)
    )


def _slice_boundaries(sample: list[tuple]) -> list[tuple]:
    """Return sorted boundaries that split each hot key into slices of roughly equal size."""
    bounds = set()
    for _, key_positions in groupby(sample, key=lambda position: position[0]):
        bounds.update(list(key_positions)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE])
    return sorted(bounds)


def _slice_index(df: DataFrame, bounds: list[tuple]) -> Column:
    position_type = df.schema[_POSITION].dataType
    structs = [dict(zip(position_type.names, bound)) for bound in bounds]
    return count_at_most(structs, position_type.simpleString(), F.col(_POSITION))
