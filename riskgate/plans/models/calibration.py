"""Calibrate model scores to fraud probabilities."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.operators.arrivals import mark_held_out
from riskgate.operators.verdicts import round_score
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.session import materialize
from riskgate.sources.tables import read_transactions


def calibrate_scores(transactions: DataFrame, scorer: Scorer) -> DataFrame:
    """Predict ``fraud_probability`` for held-out rows, calibrated on earlier labelled rows.

    Isotonic regression is fitted on one weighted point per rounded score, so at most 10,001 points.
    The probability is null if the row could not be scored or there is no training data.
    """
    split_df = mark_held_out(transactions)

    def add_scores(df: DataFrame) -> DataFrame:
        return scorer.score(df).withColumn("fraud_score", round_score("model_score"))

    train_df = add_scores(
        split_df.where(~F.col("held_out")).dropna(subset="label_is_fraud")
    )
    fraud_rate = F.avg(F.col("label_is_fraud").cast("int"))
    by_score = train_df.where(~F.col("used_fallback")).groupBy("fraud_score")
    points = materialize(
        by_score.agg(fraud_rate.alias("label"), F.count("*").alias("rows"))
    )

    holdout_df = add_scores(split_df.where("held_out"))
    if points.isEmpty():
        holdout_df = holdout_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        calibrator = IsotonicRegression(
            featuresCol="fraud_score", weightCol="rows"
        ).fit(points)
        holdout_df = calibrator.transform(holdout_df)
    probability = F.when(~F.col("used_fallback"), F.col("prediction")).alias(
        "fraud_probability"
    )
    return holdout_df.select("seq", "label_is_fraud", "fraud_score", probability)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stored forest model's scores for the last two weeks of transaction history.

    Returns one row per held-out delivery. Unlike a raw score, a probability can be multiplied by an
    amount to give an expected loss.
    """
    return calibrate_scores(
        read_transactions(spark, data_dir), ForestModel.load(spark, data_dir)
    )
