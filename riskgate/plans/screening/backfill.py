"""Backfill of rule alerts missed while only the model was raising alerts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgate.functions.times import day_start, utc_day
from riskgate.operators.verdicts import (
    STREAM_POLICY,
    StreamPolicy,
    apply_policy,
    build_alerts,
)
from riskgate.scoring.forest import ForestModel, Scorer
from riskgate.session import new_scratch_path
from riskgate.sources import messages
from riskgate.sources.store import TableStore
from riskgate.sources.tables import read_messages

TABLE = "missed_alerts"


def missed_alerts(
    raw_messages: DataFrame, scorer: Scorer, policy: StreamPolicy = STREAM_POLICY
) -> DataFrame:
    """Build alerts for accepted messages that match a rule but are not flagged by the model.

    Rules are checked first, so only the few matching messages are scored.
    """
    rule_matches = messages.accepted(messages.decode(raw_messages)).where(
        policy.rules.any_match()
    )
    score = F.col("model_score")
    missed = scorer.score(rule_matches).where(score <= policy.threshold)
    verdicts = apply_policy(missed, policy, score).withColumn(
        "arrival_day", utc_day("broker_time")
    )
    return build_alerts(verdicts, policy, ["msg_offset", "arrival_day"])


def backfill(
    raw_messages: DataFrame,
    scorer: Scorer,
    store: TableStore,
    day_range: tuple[date, date] | None = None,
    policy: StreamPolicy = STREAM_POLICY,
) -> DataFrame:
    """Overwrite the missed-alert partitions in the inclusive ``day_range``, or all by default."""
    days = None
    if day_range:
        first_day, last_day = day_range
        days = {
            str(first_day + timedelta(days=offset))
            for offset in range((last_day - first_day).days + 1)
        }
        broker_time = F.col("broker_time")
        end_day = last_day + timedelta(days=1)
        raw_messages = raw_messages.where(
            (broker_time >= day_start(first_day)) & (broker_time < day_start(end_day))
        )
    with store.commit("backfill") as commit:
        commit.replace_days(
            TABLE, missed_alerts(raw_messages, scorer, policy), "arrival_day", days
        )
    return store.read(TABLE)


def missed_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire stored topic and return the alerts written.

    Returns one row per message that matches a rule but was not flagged by the model, covering a
    period when rules were not applied.
    """
    store = TableStore(spark, new_scratch_path(spark, "backfill"))
    raw_messages = read_messages(spark, data_dir)
    return backfill(raw_messages, ForestModel.load(spark, data_dir), store).drop(
        "arrival_day"
    )
