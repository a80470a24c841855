"""Daily review queues: top-priority alerts and a random sample of cleared transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.numbers import ceil_percent, count_true, null_to_zero
from riskgate.functions.times import utc_day
from riskgate.operators.ranks import select_by_rank
from riskgate.operators.selection import first_per_group, top_per_group
from riskgate.operators.verdicts import STREAM_POLICY, StreamPolicy, sender_score
from riskgate.sources.tables import read_transactions

QUEUE_LENGTH = 50
AUDIT_PERCENT = 2


def select_priority_alerts(
    transactions: DataFrame,
    length: int = QUEUE_LENGTH,
    policy: StreamPolicy = STREAM_POLICY,
) -> DataFrame:
    """Return the top ``length`` alerts per arrival day, with at most one per user.

    Alerts are ranked by most rules matched, then highest score, then earliest arrival.
    """
    alerts = transactions.where(
        F.isnotnull("user_id") & policy.is_fraud(sender_score())
    ).select(
        utc_day("received_at").alias("arrival_day"),
        "seq",
        "user_id",
        count_true(policy.rules.conditions().values()).alias("rule_hits"),
        null_to_zero(sender_score()).alias("fraud_score"),
    )
    priority_order = [F.desc("rule_hits"), F.desc("fraud_score"), "seq"]
    top_per_user = first_per_group(alerts, ["arrival_day", "user_id"], priority_order)
    queue = top_per_group(
        top_per_user, ["arrival_day"], priority_order, length, "queue_rank"
    )
    return queue.select(
        "arrival_day", "queue_rank", "seq", "user_id", "rule_hits", "fraud_score"
    )


def audit_sample(
    transactions: DataFrame,
    share_pct: int = AUDIT_PERCENT,
    seed: int = 7,
    policy: StreamPolicy = STREAM_POLICY,
) -> DataFrame:
    """Sample exactly ``share_pct`` percent (rounded up) of cleared transactions per arrival day.

    Rows with the lowest seeded hash of ``seq`` are selected, so the sample is uniform and
    deterministic across reruns and task retries.
    """
    cleared = transactions.where(~policy.is_fraud(sender_score())).select(
        "seq",
        "transaction_id",
        utc_day("received_at").alias("arrival_day"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "seq"), 11) / 2**53).alias("lot"),
    )

    def overlaps_sample(first_rank: Column, last_rank: Column, total: Column) -> Column:
        return first_rank <= ceil_percent(total, share_pct)

    sampled = select_by_rank(cleared, ["arrival_day"], ["lot", "seq"], overlaps_sample)
    cleared_rows = F.col("total").alias("cleared_rows")
    return sampled.select("seq", "transaction_id", "arrival_day", cleared_rows)


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 highest-priority alerts for each day in the transaction history.

    Returns one row per day and rank, for analysts who cannot review every alert.
    """
    return select_priority_alerts(read_transactions(spark, data_dir))


def cleared_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2% of each day's cleared transactions to audit for missed fraud.

    Returns one row per sampled transaction. Use ``cleared_rows`` to extrapolate to the full day.
    """
    return audit_sample(read_transactions(spark, data_dir))
