"""Mix sources according to target weights, using only DataFrame operations.

Sizes are aggregated by source, and each source gets a target size and a derived sampling rate.
Every document is then emitted floor(rate) times, and once more if a hash of its id falls below the
rate's fractional part. Documents are not shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import finite
from riskgate.llm.corpus import left_join_null_safe, read_corpus_table
from riskgate.llm.texts import word_count
from riskgate.operators.running import (
    rows_before,
    with_running_aggregates,
    sum_after,
    sum_before,
    sum_overall,
)
from riskgate.session import materialize

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
# The output size as a multiple of the corpus size, and the maximum sampling rate per source.
BUDGET = 1.5
MAX_RATE = 2.0


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum sizes by ``source`` as ``source_size``. Null is its own source; null sizes count as 0."""
    total = F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
    return materialize(documents.groupBy("source").agg(total))


def with_cyclic_weights(
    sources: DataFrame, weights: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign ``weight`` round-robin to sources sorted in code point order, nulls last."""
    with_sort_keys = sources.withColumns(
        {"unnamed": F.isnull("source"), "name": F.coalesce("source", F.lit(""))}
    )
    ranked = with_running_aggregates(
        with_sort_keys, [], ["unnamed", "name"], {"place": rows_before()}
    )
    weight = F.get(F.lit(list(weights)), (F.col("place") % len(weights)).cast("int"))
    return ranked.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget: float = BUDGET, max_rate: float = MAX_RATE
) -> DataFrame:
    """Compute each source's ``target`` and sampling ``rate`` from ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed until no source exceeds its cap. A
    source that is empty or has no positive weight gets a target of 0.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)
    sources = sources.withColumn(
        "weight", F.greatest(finite(weight.cast("double")), F.lit(0.0))
    )
    cap = F.when(weight > 0, cap).otherwise(0.0)
    # Water-filling: sources reach their cap in this order. Capping a prefix leaves the rest an
    # allocation per unit of weight, which increases as long as the capped sources would otherwise
    # have exceeded their caps.
    running_totals = with_running_aggregates(
        sources.withColumns(
            {
                "fills_at": F.coalesce(F.try_divide(cap, weight), F.lit(0.0)),
                "name": F.to_json(F.struct("source")),
            }
        ),
        keys=[],
        order=["fills_at", "name"],
        folds={
            "capped": sum_before(cap),
            "later_weight": sum_after(weight),
            "total": sum_overall("source_size"),
        },
    )
    remaining_budget = F.col("total") * float(budget) - F.col("capped")
    ((size_per_weight,),) = running_totals.agg(
        F.max(F.try_divide(remaining_budget, weight + F.col("later_weight")))
    ).collect()
    target = F.least(cap, weight * (size_per_weight or 0.0))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample documents at their source's ``rate``, returning exactly the input columns.

    The extra copy depends only on ``doc_id`` and the seed, so sampling is deterministic, and rows
    with the same id, including null, get the same random draw. Documents whose source is missing
    from the plan are dropped. Text is never inspected, so null, empty and long texts are treated
    alike. Empty input returns no rows.
    """
    id_hash = F.md5(F.concat_ws(":", F.lit(seed), "doc_id"))
    uniform = F.conv(F.substring(id_hash, 1, 13), 16, 10).cast("long") / 16.0**13
    base_copies = F.floor("rate")
    n_copies = (base_copies + (uniform < F.col("rate") - base_copies).cast("int")).cast(
        "int"
    )
    keyed_docs = documents.select("doc_id", "source", F.struct("*").alias("document"))
    with_rates = left_join_null_safe(
        keyed_docs, plan.select("source", "rate"), {"source": F.col("source")}
    )
    resampled = with_rates.select(
        "document", F.explode(F.array_repeat(F.lit(0), n_copies))
    )
    return resampled.select("document.*")


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    plan = materialize(
        compute_sampling_rates(
            with_cyclic_weights(source_sizes(doc_sizes, F.col("size")))
        )
    )
    sampled_sizes = (
        mix_sources(doc_sizes, plan).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    return (
        left_join_null_safe(doc_sizes, plan, {"source": F.col("source")})
        .join(sampled_sizes, "doc_id", "left")
        .fillna(0, ["taken"])
        .select("doc_id", "size", "source_size", "target", "taken")
    )
