"""Backtests of score thresholds and amount limits, and mining of candidate rules."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.literals import folded_literal
from riskgate.functions.money import cents
from riskgate.functions.numbers import (
    bucketize,
    count_true,
    null_to_false,
    null_to_zero,
    nan_to_null,
)
from riskgate.operators.selection import first_per_group
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy, sender_score
from riskgate.plans.rules.grading import build_detectors
from riskgate.sources.tables import literal_rows, read_transactions

# Cost of reviewing one alert, in the same units as transaction amounts.
REVIEW_COST = 25

LIMIT_PERCENTAGES = range(50, 151, 10)

AMOUNT_BAND_EDGES = (900, 1_000, 2_000, 3_000, 5_000, 10_000)
PATTERN_FEATURES = (
    "amount_band",
    "country",
    "currency",
    "merchant_category",
    "transaction_type",
)
MAX_PATTERN_FEATURES = 3


def sweep_thresholds(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Count alerts and detected frauds on labelled rows at each score threshold, in 1% steps."""
    is_fraud = F.col("label_is_fraud")
    counts = (
        transactions.dropna(subset="label_is_fraud")
        .groupBy(
            _count_thresholds_exceeded(),
            policy.rules.any_match().alias("ruled"),
            is_fraud,
        )
        .count()
    )
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(100)))
    counts_by_threshold = _with_zero_count_row(counts).withColumn(
        "threshold_pct", thresholds
    )
    exceeds_threshold = F.col("passed") > F.col("threshold_pct")
    is_alert = exceeds_threshold | F.col("ruled")
    return counts_by_threshold.groupBy("threshold_pct").agg(
        _rows(exceeds_threshold).alias("score_alerts"),
        _rows(exceeds_threshold & is_fraud).alias("score_caught"),
        _rows(is_alert).alias("alerts"),
        _rows(is_alert & is_fraud).alias("caught"),
        F.try_divide(_rows(is_alert & is_fraud), _rows(is_alert)).alias("precision"),
        F.try_divide(_rows(is_alert & is_fraud), _rows(is_fraud)).alias("recall"),
    )


def find_min_cost_thresholds(
    transactions: DataFrame,
    review_cost: float = REVIEW_COST,
    policy: StreamPolicy = STREAM_POLICY,
) -> DataFrame:
    """Find the score threshold that minimizes review cost plus fraud loss per type and currency.

    Costs are summed in integer cents so that ties are exact. Ties go to the highest threshold.
    """
    segment_cols = ["transaction_type", "currency"]
    loss_cents = F.when(
        F.col("label_is_fraud") & (F.col("amount") > 0), cents("amount")
    )
    counts = (
        transactions.dropna(subset=["label_is_fraud", *segment_cols])
        .groupBy(
            *segment_cols,
            _count_thresholds_exceeded(),
            policy.rules.any_match().alias("ruled"),
        )
        .agg(F.count("*").alias("count"), F.sum(loss_cents).alias("loss"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
    )
    is_alert = (F.col("passed") > F.col("threshold_pct")) | F.col("ruled")
    missed_cents = null_to_zero(F.sum(F.when(~is_alert, F.col("loss"))))
    costs = counts.groupBy(*segment_cols, "threshold_pct").agg(
        _rows(is_alert).alias("alerts"),
        (missed_cents / 100).alias("missed_amount"),
        ((missed_cents + _rows(is_alert) * round(100 * review_cost)) / 100).alias(
            "total_cost"
        ),
    )
    return first_per_group(costs, segment_cols, ["total_cost", F.desc("threshold_pct")])


def backtest_limits(
    transactions: DataFrame, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Count alerts and detected frauds, scaling one amount limit at a time from 50% to 150%.

    A single scan groups rows by the highest percentage of each limit at which they still alert.
    Results for every percentage are then derived from that small aggregate.
    """
    detectors = build_detectors(policy)
    limits = policy.rules.amount_limits()
    is_fraud = F.col("label_is_fraud")
    rule_codes = [code for code in limits if code in detectors]
    evaluated = transactions.withColumns(detectors).withColumn(
        "firing", count_true(map(F.col, detectors))
    )

    def effective_amount(code: str) -> Column:
        other_detector_fired = F.col("firing") > F.col(code).cast("int")
        return F.when(other_detector_fired, math.inf).otherwise(
            policy.rules.tested_amount(code)
        )

    def max_alerting_pct(code: str) -> Column:
        when_clauses = (
            f"WHEN {code} > {limits[code] * pct / 100}D THEN {pct}"
            for pct in reversed(LIMIT_PERCENTAGES)
        )
        return F.expr(f"CASE {' '.join(when_clauses)} END").alias(code)

    amounts = evaluated.withColumns(
        {code: effective_amount(code) for code in rule_codes}
    )
    counts = _with_zero_count_row(
        amounts.groupBy(is_fraud, *map(max_alerting_pct, rule_codes)).count()
    )
    scenarios = counts.unpivot(
        [is_fraud, "count"], rule_codes, "rule_code", "highest"
    ).withColumn("limit_pct", F.explode(F.lit(list(LIMIT_PERCENTAGES))))
    baseline_limit = folded_literal(limits, "map<string,double>")[F.col("rule_code")]
    is_alert = F.col("highest") >= F.col("limit_pct")
    is_baseline_alert = F.col("highest") >= 100
    return scenarios.groupBy("rule_code", "limit_pct").agg(
        (baseline_limit * F.col("limit_pct") / 100).cast("int").alias("amount_limit"),
        _rows(is_alert).alias("alerts"),
        _rows(is_alert & is_fraud).alias("caught"),
        (_rows(is_alert) - _rows(is_baseline_alert)).alias("extra_alerts"),
        (_rows(is_alert & is_fraud) - _rows(is_baseline_alert & is_fraud)).alias(
            "extra_caught"
        ),
    )


def mine_patterns(
    transactions: DataFrame,
    min_true_positives: int = 3,
    min_recall_pct: int = 1,
    min_precision_pct: int = 50,
) -> DataFrame:
    """Find combinations of one to three feature values that predict fraud, as candidate rules."""
    is_fraud = F.col("label_is_fraud")
    labelled = transactions.dropna(subset="label_is_fraud")
    bucketed = labelled.withColumn(
        "amount_band", bucketize(nan_to_null("amount"), AMOUNT_BAND_EDGES)
    )
    counts = bucketed.groupBy(*PATTERN_FEATURES, is_fraud).count()

    def build_pattern(features: tuple[str, ...]) -> Column:
        terms = [
            F.concat(
                F.lit(f"&{name}=" if index else f"{name}="), F.col(name).cast("string")
            )
            for index, name in enumerate(features)
        ]
        return F.struct(
            F.concat(*terms).alias("pattern"), F.lit(len(features)).alias("traits")
        )

    sizes = range(1, MAX_PATTERN_FEATURES + 1)
    patterns = [
        build_pattern(features)
        for size in sizes
        for features in combinations(PATTERN_FEATURES, size)
    ]
    hits = F.col("hits")
    true_positives = F.col("caught")
    total_frauds = labelled.agg(F.count_if(is_fraud)).scalar()
    return (
        counts.select(is_fraud, "count", F.inline(F.array(*patterns)))
        .dropna(subset="pattern")
        .groupBy("pattern", "traits")
        .agg(F.sum("count").alias("hits"), _rows(is_fraud).alias("caught"))
        .where(true_positives >= min_true_positives)
        .where(true_positives * 100 >= total_frauds * min_recall_pct)
        .where(true_positives * 100 >= hits * min_precision_pct)
        .withColumns(
            {
                "precision": true_positives / hits,
                "recall": true_positives / total_frauds,
            }
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every score threshold against the labelled history.

    Returns one row per whole percent, showing the trade-off between alert volume and recall.
    """
    return sweep_thresholds(read_transactions(spark, data_dir))


def cost_optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-cost score thresholds for the labelled history.

    Returns one row per transaction type and currency, balancing review cost against fraud loss.
    """
    return find_min_cost_thresholds(read_transactions(spark, data_dir))


def rule_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest lower and higher values of each amount limit against the history.

    Returns one row per rule and limit percentage, to assess a change before it is deployed.
    """
    return backtest_limits(read_transactions(spark, data_dir))


def candidate_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules from the labelled history.

    Returns one row per feature pattern with at least 50% precision and 1% recall.
    """
    return mine_patterns(read_transactions(spark, data_dir))


def _count_thresholds_exceeded() -> Column:
    """Count how many of the thresholds 0%, 1%, ... 100% the sender's score exceeds."""
    score = sender_score()
    nearest_pct = F.least(F.greatest(F.rint(score * 100), F.lit(0)), F.lit(100))
    return (
        nearest_pct.cast("int") + null_to_false(score > nearest_pct / 100).cast("int")
    ).alias("passed")


def _with_zero_count_row(counts: DataFrame) -> DataFrame:
    """Append a zero-count row so that every threshold or limit is reported even for empty input."""
    zero_row = literal_rows(counts.sparkSession, F.lit(0).alias("count"))
    return counts.unionByName(zero_row, allowMissingColumns=True)


def _rows(condition: Column) -> Column:
    """Sum the pre-aggregated ``count`` column over matching rows, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, F.col("count"))))
