"""Per-transaction rule matches, rule overlap, and comparison of the stream and direct policies."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.rules import DIRECT_RULES, STREAM_RULES, Rulebook
from riskgate.operators.verdicts import (
    DIRECT_POLICY,
    STREAM_POLICY,
    outcome,
    sender_score,
)
from riskgate.sources.tables import read_transactions


def match_rules(transactions: DataFrame) -> DataFrame:
    """Evaluate every rule on each transaction, including both variants of the identity rule."""
    return transactions.select(
        "seq",
        *(
            condition.alias(code.lower())
            for code, condition in STREAM_RULES.conditions().items()
        ),
        DIRECT_RULES.condition("F3").alias("f3_direct"),
        STREAM_RULES.all_matches().alias("matched_rules"),
        STREAM_RULES.first_match().alias("first_rule"),
        DIRECT_RULES.first_match().alias("first_rule_direct"),
    )


def count_rule_overlaps(
    transactions: DataFrame, rules: Rulebook = STREAM_RULES
) -> DataFrame:
    """Count individual and joint hits for each pair of rules, with their Jaccard similarity."""
    rule_flags = transactions.select(
        *(condition.alias(code) for code, condition in rules.conditions().items())
    )
    pair_aggregates = [
        F.struct(
            F.lit(rule_a).alias("rule_a"),
            F.lit(rule_b).alias("rule_b"),
            F.count_if(rule_a).alias("hits_a"),
            F.count_if(rule_b).alias("hits_b"),
            F.count_if(F.col(rule_a) & F.col(rule_b)).alias("hits_both"),
        )
        for rule_a, rule_b in combinations(rules.enabled, 2)
    ]
    pair_counts = rule_flags.agg(F.array(*pair_aggregates).alias("pairs")).select(
        F.inline("pairs")
    )
    union_count = F.col("hits_a") + F.col("hits_b") - F.col("hits_both")
    return pair_counts.withColumn("overlap", F.try_divide("hits_both", union_count))


def compare_policies(transactions: DataFrame) -> DataFrame:
    """Count transactions for each pair of stream and direct policy outcomes."""
    return transactions.groupBy(
        outcome(STREAM_POLICY, sender_score()).alias("stream_outcome"),
        outcome(DIRECT_POLICY, sender_score()).alias("direct_outcome"),
    ).agg(F.count("*").alias("transactions"))


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rules matched by each transaction in the history.

    Returns one row per delivery, to explain why an alert was or was not raised.
    """
    return match_rules(read_transactions(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rule overlap over the transaction history to identify redundant rules.

    Returns one row per pair of rules.
    """
    return count_rule_overlaps(read_transactions(spark, data_dir))


def policy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stream and direct policy outcomes over the transaction history.

    Returns one row per pair of outcomes, showing the impact of moving a sender between paths.
    """
    return compare_policies(read_transactions(spark, data_dir))
