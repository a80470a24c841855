"""Exact ranks, quantiles and ranking metrics, without sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskgate.functions.numbers import floor_div, log_bucket
from riskgate.operators.running import (
    rows_before,
    with_running_aggregates,
    sum_before,
    sum_overall,
)
from riskgate.operators.skew import broadcast_or_skew_join
from riskgate.session import materialize

# Buckets per factor of e. Doubles span about 1,400 such factors, which bounds a histogram's size.
BUCKETS_PER_LOG_UNIT = 512

RankPredicate = Callable[[Column, Column, Column], Column]


def select_by_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], predicate: RankPredicate
) -> DataFrame:
    """Select rows by rank, adding their one-based ``rank`` and their group's row count, ``total``.

    ``predicate(first, last, total)`` tests whether any rank in that inclusive range is requested.
    The first order column must be a finite number. Its histogram identifies the buckets that
    contain the requested ranks, so only rows in those buckets are shuffled and sorted.
    """
    bucket = log_bucket(F.col(order[0]), BUCKETS_PER_LOG_UNIT).try_cast("int")
    bucketed = df.withColumn("_bucket", bucket)
    window = Window.partitionBy(*keys)
    row_count = F.col("count")
    offset = F.col("_skipped")
    total = F.col("total")
    buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .count()
        .withColumn(
            "_skipped", F.sum(row_count).over(window.orderBy("_bucket")) - row_count
        )
        .withColumn("total", F.sum(row_count).over(window))
        .where(predicate(offset + 1, offset + row_count, total))
        .drop("count")
    )
    candidates = materialize(
        broadcast_or_skew_join(bucketed, buckets, [*keys, "_bucket"], order[-1])
    )
    return (
        with_running_aggregates(
            candidates, [*keys, "_bucket"], order, {"rank": rows_before()}
        )
        .withColumn("rank", offset + F.col("rank") + 1)
        .where(predicate(F.col("rank"), F.col("rank"), total))
        .drop("_bucket", "_skipped")
    )


def sort_key_literal(order: Sequence[str], row: Row) -> Column:
    """Return a row's sort key (value, arrival sequence) as a struct literal for comparisons."""
    value_col, arrival_col = order
    arrival_seq = F.lit(row[arrival_col]).cast("long")
    return F.struct(
        F.lit(row[value_col]).alias(value_col), arrival_seq.alias(arrival_col)
    )


def weighted_medians(
    counts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute each key's exact ``median`` and ``total``, weighting each row by its ``count``.

    ``order`` must start with the value column and uniquely identify a row within its key.
    """
    ranked = with_running_aggregates(
        counts,
        keys,
        order,
        {"_below": sum_before("count"), "total": sum_overall("count")},
    )

    def get_middle_value(offset: int) -> Column:
        rank = floor_div(F.col("total") + offset, 2)
        return F.min(F.when(F.col("_below") + F.col("count") >= rank, F.col(order[0])))

    median = (get_middle_value(1) + get_middle_value(2)) / 2
    return ranked.groupBy(*keys).agg(
        median.alias("median"), F.max("total").alias("total")
    )


def compute_ranking_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` and ``average_precision`` per key.

    Both evaluate ``score`` against ``label_is_fraud`` using cumulative class counts over distinct
    scores, which avoids pairwise comparisons. They are null for a key that lacks either class.
    """
    label = F.col("label_is_fraud")
    counts = scored.groupBy(*keys, (-F.col("score")).alias("descending")).agg(
        F.count_if(label).alias("frauds"), F.count_if(~label).alias("genuine")
    )
    running_counts = {
        "frauds_above": sum_before("frauds"),
        "genuine_above": sum_before("genuine"),
    }
    ranked = with_running_aggregates(
        materialize(counts), keys, ["descending"], running_counts
    )

    frauds = F.col("frauds")
    genuine = F.col("genuine")
    true_positives = F.col("frauds_above") + frauds
    precision = true_positives / (true_positives + F.col("genuine_above") + genuine)
    concordant_pairs = F.sum(genuine * (F.col("frauds_above") + frauds / 2))
    has_both_classes = (F.sum(frauds) > 0) & (F.sum(genuine) > 0)
    return ranked.groupBy(*keys).agg(
        F.sum(frauds).alias("frauds"),
        F.sum(genuine).alias("genuine"),
        F.when(
            has_both_classes, concordant_pairs / F.sum(frauds) / F.sum(genuine)
        ).alias("roc_auc"),
        F.when(has_both_classes, F.sum(frauds * precision) / F.sum(frauds)).alias(
            "average_precision"
        ),
    )
