"""Training, hyperparameter tuning and retraining backtests for the screening forest."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate, chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import floor_div
from riskgate.functions.times import DAY
from riskgate.operators.arrivals import arrival_range, mark_held_out, received_between
from riskgate.operators.ranks import compute_ranking_metrics
from riskgate.operators.verdicts import SCORE_THRESHOLD
from riskgate.scoring.forest import ForestModel
from riskgate.scoring.training import (
    DEFAULT_FOREST_PARAMS,
    ForestParams,
    TrainingSet,
    max_concurrent_forests,
    train_forest,
    training_rows,
)
from riskgate.session import run_concurrently, new_scratch_path
from riskgate.sources.tables import empty_frame, read_transactions

FOLDS = 3
CANDIDATE_DEPTHS = (4, 8)
CANDIDATE_TREES = (10, 30)

RETRAIN_DAYS = 14
BACKTEST_SCHEMA = "seq long, period_no int, training_rows long, label_is_fraud boolean, fraud_score double"


def train_and_validate(
    transactions: DataFrame,
    model_dir: str,
    forest_params: ForestParams = DEFAULT_FOREST_PARAMS,
) -> DataFrame:
    """Train and save a forest, holding out the newest rows, then reload it and score those rows."""
    split_df = mark_held_out(transactions)
    train_forest(split_df.where(~F.col("held_out")), forest_params).save(model_dir)
    reloaded_model = ForestModel.load(transactions.sparkSession, model_dir)
    score = F.col("model_score")
    return reloaded_model.score(split_df.where("held_out")).select(
        "seq",
        "label_is_fraud",
        (~F.col("used_fallback")).alias("scorable"),
        score.alias("fraud_score"),
        (score > SCORE_THRESHOLD).alias("flagged"),
    )


def tune_forest(
    transactions: DataFrame,
    model_dir: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    tree_counts: Sequence[int] = CANDIDATE_TREES,
) -> DataFrame:
    """Grid search with user-grouped cross-validation; refit the best model on all folds and save."""
    spark = transactions.sparkSession
    fold = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS))
    df = training_rows(transactions).dropna(subset="user_id").withColumn("fold", fold)
    candidates = product(sorted(depths), sorted(tree_counts))
    param_grid = [
        ForestParams(num_trees=trees, max_depth=depth) for depth, trees in candidates
    ]

    train_dfs = [df.where(F.col("fold") != index) for index in range(FOLDS)]
    training_sets = run_concurrently(
        spark, (partial(TrainingSet.of, train_df) for train_df in train_dfs)
    )

    def score_fold(fold_index: int) -> list[DataFrame]:
        validation_df = df.where(F.col("fold") == fold_index)
        output_cols = "fold", "label_is_fraud", F.col("model_score").alias("score")
        return [
            model.score(validation_df).select(
                F.lit(param_index).alias("shape_no"), *output_cols
            )
            for param_index, model in enumerate(
                training_sets[fold_index].fit_each(param_grid)
            )
        ]

    parallelism = max_concurrent_forests(spark, df.count() * (FOLDS - 1) // FOLDS)
    fold_scores = run_concurrently(
        spark, (partial(score_fold, index) for index in range(FOLDS)), parallelism
    )
    metrics = compute_ranking_metrics(
        reduce(DataFrame.union, chain(*fold_scores)), ["shape_no", "fold"]
    )
    mean_auc = dict(metrics.groupBy("shape_no").avg("roc_auc").collect())
    best_index = max(range(len(param_grid)), key=lambda index: mean_auc.get(index) or 0)
    train_forest(df, param_grid[best_index]).save(model_dir)

    result_structs = [
        F.struct(
            F.lit(forest_params.max_depth).alias("max_depth"),
            F.lit(forest_params.num_trees).alias("num_trees"),
            "rows_used",
            F.lit(mean_auc.get(index)).cast("double").alias("mean_auc"),
            F.lit(index == best_index).alias("is_best"),
        )
        for index, forest_params in enumerate(param_grid)
    ]
    return df.agg(F.count("*").alias("rows_used")).select(
        F.inline(F.array(*result_structs))
    )


def backtest_retraining(
    transactions: DataFrame,
    period_days: int = RETRAIN_DAYS,
    forest_params: ForestParams = DEFAULT_FOREST_PARAMS,
) -> DataFrame:
    """Score each period after the first with a forest trained on all preceding periods."""
    spark = transactions.sparkSession
    first_arrival, _ = arrival_range(transactions)
    period_no = floor_div(
        F.unix_micros("received_at") - first_arrival, period_days * DAY
    ).cast("int")
    df = training_rows(transactions).withColumn("period_no", period_no)
    period_counts = dict(sorted(df.groupBy("period_no").count().collect()))
    train_counts = dict(
        zip(period_counts, accumulate(period_counts.values(), initial=0))
    )

    def score_period(period: int) -> DataFrame:
        start = first_arrival + period * period_days * DAY
        model = train_forest(df.where(received_between(None, start)), forest_params)
        return model.score(
            df.where(received_between(start, start + period_days * DAY))
        ).select(
            "seq",
            "period_no",
            F.lit(train_counts[period]),
            "label_is_fraud",
            "model_score",
        )

    jobs_longest_first = [
        partial(score_period, period)
        for period in reversed(period_counts)
        if period > 0
    ]
    parallelism = max_concurrent_forests(spark, max(train_counts.values(), default=0))
    period_scores = run_concurrently(spark, jobs_longest_first, parallelism)
    return reduce(DataFrame.union, period_scores, empty_frame(spark, BACKTEST_SCHEMA))


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest, then score the last two weeks of history.

    Returns one row per holdout record. Scores come from the reloaded model, to match what screening
    would use.
    """
    return train_and_validate(
        read_transactions(spark, data_dir), new_scratch_path(spark, "model")
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated ROC AUC on the history for four hyperparameter combinations.

    Returns one row per combination. Folds are grouped by user to prevent user-level leakage between
    training and validation.
    """
    return tune_forest(
        read_transactions(spark, data_dir), new_scratch_path(spark, "tuned-model")
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest retraining the forest every two weeks over the transaction history.

    Returns one row per usable record after the first period, showing the out-of-sample performance
    of periodic retraining.
    """
    return backtest_retraining(read_transactions(spark, data_dir))
