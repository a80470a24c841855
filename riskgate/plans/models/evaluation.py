"""Model evaluation: ranking metrics, decile lift, feature importance and input drift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.numbers import (
    bucketize,
    count_true,
    finite,
    floor_div,
    null_to_zero,
)
from riskgate.functions.times import DAY, week_start
from riskgate.operators.ranks import (
    sort_key_literal,
    compute_ranking_metrics,
    select_by_rank,
)
from riskgate.scoring.encoders import CODE_COLUMNS, FEATURES
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.session import get_shuffle_partitions
from riskgate.sources.tables import literal_rows, read_transactions

DECILES = 10

BASELINE_DAYS = 14
DRIFT_AMOUNT_EDGES = (25, 50, 100, 200, 400, 1_000)

# Feature values are permuted within random groups of about this many rows.
SHUFFLE_GROUP_ROWS = 2_000


def filter_labelled_and_scored(transactions: DataFrame) -> DataFrame:
    """Return rows that have a label and a finite sender-provided score."""
    return transactions.where(
        F.isnotnull("label_is_fraud") & finite("input_score").isNotNull()
    )


def compare_rankings(transactions: DataFrame, forest: Scorer) -> DataFrame:
    """Compute ROC AUC and average precision for the ``sender`` and ``forest`` scores."""
    scored = forest.score(filter_labelled_and_scored(transactions)).select(
        "label_is_fraud",
        F.col("input_score").alias("sender"),
        F.col("model_score").alias("forest"),
    )
    metrics = compute_ranking_metrics(
        scored.unpivot("label_is_fraud", None, "scorer", "score"), ["scorer"]
    )
    scorers = F.explode(F.lit(["sender", "forest"])).alias("scorer")
    comparison = literal_rows(transactions.sparkSession, scorers).join(
        metrics, "scorer", "left"
    )
    return comparison.fillna(0, ["frauds", "genuine"])


def compute_decile_lift(transactions: DataFrame) -> DataFrame:
    """Compute fraud rate and lift per decile of the sender's score, highest scores first.

    Only the first row of each decile is selected by rank. Rows are then assigned to deciles by
    comparison with those boundaries, which avoids a global sort.
    """
    labelled = filter_labelled_and_scored(transactions).withColumn(
        "descending", -F.col("input_score")
    )

    def rank_to_decile(rank: Column, total: Column) -> Column:
        return (floor_div((rank - 1) * DECILES, total) + 1).cast("int")

    def contains_decile_boundary(
        first_rank: Column, last_rank: Column, total: Column
    ) -> Column:
        return rank_to_decile(last_rank, total) > rank_to_decile(first_rank - 1, total)

    sort_keys = ["descending", "seq"]
    boundaries_df = select_by_rank(
        labelled.select(*sort_keys), [], sort_keys, contains_decile_boundary
    )
    boundary_decile = rank_to_decile(F.col("rank"), F.col("total")).alias("decile")
    boundaries = sorted(boundaries_df.select(*sort_keys, boundary_decile).collect())
    boundaries_reached = count_true(
        F.struct(*sort_keys) >= sort_key_literal(sort_keys, row) for row in boundaries
    )
    decile = F.get(
        F.lit([row.decile for row in boundaries]).cast("array<int>"),
        boundaries_reached - 1,
    )
    decile_stats = labelled.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("transactions"),
        F.count_if("label_is_fraud").alias("frauds"),
        F.min("input_score").alias("min_score"),
        F.max("input_score").alias("max_score"),
        F.avg("input_score").alias("mean_score"),
    )

    global_window = Window.partitionBy()
    fraud_rate = F.col("frauds") / F.col("transactions")
    total_frauds = F.sum("frauds").over(global_window)
    return decile_stats.withColumns(
        {
            "fraud_rate": fraud_rate,
            "lift": F.try_divide(
                fraud_rate, total_frauds / F.sum("transactions").over(global_window)
            ),
            "captured": F.try_divide(
                F.sum("frauds").over(global_window.orderBy("decile")), total_frauds
            ),
        }
    )


def compute_weekly_drift(
    transactions: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the population stability index (PSI) per model input and arrival week.

    The baseline is the first ``baseline_days`` days. Proportions use add-one smoothing over every
    bucket that occurs anywhere in the table.
    """
    arrivals = transactions.withColumns(
        {
            "week_start": week_start("received_at"),
            "micros": F.unix_micros("received_at"),
        }
    )
    first_arrival_by_week = dict(arrivals.groupBy("week_start").min("micros").collect())
    in_baseline = (
        F.col("micros")
        < min(first_arrival_by_week.values(), default=0) + baseline_days * DAY
    )
    scaled_score = finite("input_score") * 10
    # Doubles large enough to overflow ``floor`` are already whole numbers.
    score_bucket = F.when(
        F.abs(scaled_score) < 2**53, F.floor(scaled_score)
    ).otherwise(scaled_score)
    buckets = {
        "input_score": score_bucket.cast("string"),
        "amount": bucketize(finite("amount"), DRIFT_AMOUNT_EDGES).cast("string"),
    }
    bucket_counts = (
        arrivals.withColumns(buckets)
        .unpivot(
            ["week_start", "micros"], [*CODE_COLUMNS, *buckets], "feature", "bucket"
        )
        .groupBy("feature", "bucket", "week_start")
        .agg(F.count("*").alias("rows"), F.count_if(in_baseline).alias("baseline_rows"))
        .groupBy("feature", "bucket")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_start", "rows"))).alias(
                "by_week"
            ),
            F.sum("baseline_rows").alias("baseline_rows"),
        )
        .withColumn(
            "week_start",
            F.explode(F.lit(sorted(first_arrival_by_week)).cast("array<date>")),
        )
        .withColumn("rows", null_to_zero(F.try_element_at("by_week", "week_start")))
    )
    # Both distributions sum to 1, so their normalizing constants cancel out of the log term.
    week_count = F.col("rows") + 1
    baseline_count = F.col("baseline_rows") + 1
    log_ratio = F.log(week_count / baseline_count)
    psi = F.sum(week_count * log_ratio) / F.sum(week_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    return bucket_counts.groupBy("feature", "week_start").agg(
        F.sum("rows").alias("transactions"), F.greatest(psi, F.lit(0.0)).alias("psi")
    )


def compute_permutation_importance(
    transactions: DataFrame, model: ForestModel, seed: int = 7
) -> DataFrame:
    """Compute the increase in the forest's mean squared error when each feature is permuted.

    Rows are grouped and ordered by a seeded hash, and each takes the value of the next row in its
    group, wrapping around. This permutes all rows, with any other row equally likely to supply the
    value. The permutation is deterministic and needs one Spark shuffle for all six features.
    """
    labelled = model.encoders.with_features(
        transactions.dropna(subset="label_is_fraud")
    )
    scorable = labelled.dropna(subset="features").select(
        "seq", "features", "label_is_fraud"
    )
    row_hash = F.xxhash64(F.lit(seed), "seq")
    group_id = F.pmod(row_hash, F.lit(scorable.count() // SHUFFLE_GROUP_ROWS + 1))
    group_window = Window.partitionBy("group").orderBy(row_hash, "seq")
    next_features = F.coalesce(
        F.lead("features").over(group_window), F.first("features").over(group_window)
    )
    # One variant per permuted feature, followed by an unpermuted baseline.
    baseline_variant = len(FEATURES)
    variants = (
        scorable.withColumn("group", group_id)
        .repartition(get_shuffle_partitions(transactions.sparkSession), "group")
        .withColumn("donor", next_features)
        .withColumn("variant", F.explode(F.lit(list(range(baseline_variant + 1)))))
    )
    permuted_features = [
        F.when(F.col("variant") == index, F.col("donor")[index]).otherwise(
            F.col("features")[index]
        )
        for index in range(len(FEATURES))
    ]
    inputs = variants.select(
        "variant", "label_is_fraud", F.array(*permuted_features).alias("features")
    )
    scored = model.with_score(inputs, F.col("features"), "score")
    residual = F.col("score") - F.col("label_is_fraud").cast("int")

    def mean_squared_error(variant: int) -> Column:
        return F.avg(F.when(F.col("variant") == variant, residual * residual))

    result_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count_if(F.col("variant") == baseline_variant).alias("rows_used"),
            mean_squared_error(baseline_variant).alias("base_error"),
            mean_squared_error(index).alias("shuffled_error"),
        )
        for index, name in enumerate(FEATURES)
    ]
    errors = scored.agg(F.array(*result_structs).alias("lines")).select(
        F.inline("lines")
    )
    return errors.withColumn(
        "importance", F.col("shuffled_error") - F.col("base_error")
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the sender's score and the stored forest on labelled history.

    Returns one row per scorer. Both metrics are threshold-independent, so the comparison is fair.
    """
    return compare_rankings(
        read_transactions(spark, data_dir), ForestModel.load(spark, data_dir)
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration and lift of the sender's score on labelled history.

    Returns one row per decile, showing whether scores match observed fraud rates and how much fraud
    the top deciles capture.
    """
    return compute_decile_lift(read_transactions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift of model inputs and scores against the first two weeks of history.

    Returns one row per input and week. A rising ``psi`` means that traffic is diverging from the
    baseline distribution.
    """
    return compute_weekly_drift(read_transactions(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance for the stored forest's six features.

    Returns one row per feature, showing where data quality matters most and which features could
    be dropped.
    """
    model = ForestModel.load(spark, data_dir)
    return compute_permutation_importance(read_transactions(spark, data_dir), model)
