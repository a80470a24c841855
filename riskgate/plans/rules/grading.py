"""Evaluation of the rules and the score threshold against fraud labels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgate.functions.numbers import count_true, null_to_false
from riskgate.functions.times import utc_day
from riskgate.operators.verdicts import (
    STREAM_POLICY,
    StreamPolicy,
    outcome,
    sender_score,
)
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.sources import messages
from riskgate.sources.tables import read_messages, read_transactions


def build_detectors(policy: StreamPolicy) -> dict[str, Column]:
    """Return alert conditions keyed by rule code, plus ``SCORE`` for the sender score threshold."""
    return policy.rules.conditions() | {
        "SCORE": null_to_false(sender_score() > policy.threshold)
    }


def evaluate_detectors(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Compute hits, precision and recall for each rule, the score, and their union (``ANY``).

    ``sole_hits`` counts hits unique to a detector, which would be lost if it were removed.
    """
    detectors = build_detectors(policy)
    match_count = count_true(map(F.col, detectors))
    detector_flags = (
        transactions.dropna(subset="label_is_fraud")
        .select(
            "label_is_fraud",
            *(condition.alias(name) for name, condition in detectors.items())
        )
        .withColumns({"ANY": match_count > 0, "is_sole": match_count == 1})
    )
    is_fraud = F.col("label_is_fraud")
    is_sole_hit = F.col("is_sole")

    def build_metrics(name: str) -> Column:
        is_hit = F.col(name)
        hit_count = F.count_if(is_hit)
        true_positives = F.count_if(is_hit & is_fraud)
        return F.struct(
            F.lit(name).alias("detector"),
            hit_count.alias("hits"),
            true_positives.alias("caught"),
            F.count_if(is_hit & is_sole_hit).alias("sole_hits"),
            F.count_if(is_hit & is_sole_hit & is_fraud).alias("sole_caught"),
            F.try_divide(true_positives, hit_count).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall"),
        )

    metrics = F.array(*map(build_metrics, [*detectors, "ANY"]))
    return detector_flags.agg(metrics.alias("grades")).select(F.inline("grades"))


def build_type_confusion_matrix(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Count transactions by labelled and predicted type, with each pair's share of its label."""
    labelled_type = (
        F.when(F.isnull("label_is_fraud"), "UNLABELLED")
        .when(~F.col("label_is_fraud"), "GENUINE")
        .when(F.col("label_fraud_type") != "", F.col("label_fraud_type"))
        .otherwise("UNTYPED")
    )
    pair_counts = transactions.groupBy(
        labelled_type.alias("labelled_type"),
        outcome(policy, sender_score()).alias("raised_type"),
    ).agg(F.count("*").alias("transactions"))
    label_total = F.sum("transactions").over(Window.partitionBy("labelled_type"))
    return pair_counts.withColumn("share", F.col("transactions") / label_total)


def evaluate_stream_path(
    raw_messages: DataFrame, scorer: Scorer, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Evaluate stream path verdicts against the labels in the messages, per arrival day.

    Screening never reads these labels, so they provide an independent evaluation.
    """
    accepted = messages.accepted(messages.decode(raw_messages, {"is_fraud": "boolean"}))
    verdicts = scorer.score(accepted.dropna(subset="is_fraud")).withColumns(
        {
            "by_rule": policy.rules.any_match(),
            "by_model": F.col("model_score") > policy.threshold,
        }
    )
    is_fraud = F.col("is_fraud")
    is_alert = F.col("by_rule") | F.col("by_model")
    true_positives = F.count_if(is_alert & is_fraud)
    return verdicts.groupBy(utc_day("broker_time").alias("arrival_day")).agg(
        F.count("*").alias("labelled"),
        F.count_if(is_fraud).alias("frauds"),
        F.count_if(is_alert).alias("alerts"),
        true_positives.alias("caught"),
        F.count_if(is_alert & is_fraud & ~F.col("by_rule")).alias(
            "caught_by_model_alone"
        ),
        F.try_divide(true_positives, F.count_if(is_alert)).alias("precision"),
        F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall"),
    )


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every detector on the labelled transaction history.

    Returns one row per detector, showing whether its performance justifies its alert volume.
    """
    return evaluate_detectors(read_transactions(spark, data_dir))


def label_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of labelled versus predicted types over the transaction history.

    Returns one row per pair of types, showing which fraud scenarios are misclassified or missed.
    """
    return build_type_confusion_matrix(read_transactions(spark, data_dir))


def topic_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision and recall of the rules and saved forest model on the stored topic.

    Returns one row per arrival day, to detect when screening starts to miss fraud.
    """
    return evaluate_stream_path(
        read_messages(spark, data_dir), ForestModel.load(spark, data_dir)
    )
