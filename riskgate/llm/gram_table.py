"""Join-based ``ContextTree`` code lengths, for gram count tables too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgate.operators.skew import broadcast_or_skew_join
from riskgate.session import materialize


def compute_code_lengths_by_join(
    grams_df: DataFrame, counts_df: DataFrame, max_order: int
) -> DataFrame:
    """Compute the last byte's code length in ``bits`` for each ``lang`` and full-length ``gram``.

    ``counts_df`` holds the ``count`` of every ``gram`` by ``lang`` and context length ``order``.
    """
    nodes_df = materialize(_nodes(counts_df))
    state_df = grams_df.withColumns(
        {
            "chance": F.lit(1.0),
            "excluded": F.lit(0),
            "ruled_out": F.lit(0),
            "pending": F.lit(True),
        }
    )
    count = F.try_element_at("seen", F.col("gram") % 256)
    denominator = F.col("total") - F.col("excluded") + F.col("kinds")
    should_update = F.col("pending") & F.col("kinds").isNotNull()
    step_prob = F.when(
        should_update, F.coalesce(count, "kinds") / denominator
    ).otherwise(1.0)
    for order in range(max_order, -1, -1):
        context_cols = {"context": F.shiftright("gram", 8) % 256**order}
        state_df = broadcast_or_skew_join(
            state_df.withColumns(context_cols),
            nodes_df.where(F.col("order") == order).drop("order"),
            ["lang", "context"],
            "gram",
            "left",
            shaped_like=grams_df.withColumns(context_cols),
        ).select(
            "lang",
            "gram",
            (F.col("chance") * step_prob).alias("chance"),
            F.coalesce("in_shorter", "excluded").alias("excluded"),
            F.coalesce("kinds", "ruled_out").alias("ruled_out"),
            (F.col("pending") & count.isNull()).alias("pending"),
        )
    n_remaining_symbols = F.when(F.col("pending"), 256 - F.col("ruled_out")).otherwise(
        1
    )
    return state_df.select(
        "lang", "gram", (-F.log2(F.col("chance") / n_remaining_symbols)).alias("bits")
    )


def _nodes(counts_df: DataFrame) -> DataFrame:
    """Aggregate each context's byte counts, and those bytes' total in the next shorter context."""
    suffix_counts_df = counts_df.selectExpr(
        "lang", "order + 1 AS order", "gram AS ending", "count AS in_shorter"
    )
    byte_count = F.struct(F.col("gram") % 256, "count")
    return (
        counts_df.withColumn("ending", F.expr("gram % shiftleft(1L, 8 * order)"))
        .join(suffix_counts_df, ["lang", "order", "ending"], "left")
        .groupBy("lang", "order", F.shiftright("gram", 8).alias("context"))
        .agg(
            F.map_from_entries(F.collect_list(byte_count)).alias("seen"),
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("in_shorter").alias("in_shorter"),
        )
    )
