"""Stream and direct screening policies, and the alert records they generate.

The stream policy ignores the sender's labels and compares the unrounded score to the threshold.
The direct policy gives labels precedence over rules and compares the rounded score.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgate.functions.numbers import null_to_false, nan_to_null
from riskgate.functions.rules import DIRECT_RULES, STREAM_RULES, Rulebook
from riskgate.functions.times import MILLISECOND
from riskgate.schemas import ALERT_FIELDS

SCORE_THRESHOLD = 0.7
SCORE_DECIMALS = 4

# The default alert type when no rule or label provides one, and the outcome when there is no alert.
MODEL_ALERT = "ML_DETECTED"
NO_ALERT = "NONE"


def sender_score() -> Column:
    """Return the sender-provided risk score, with NaN converted to null."""
    return nan_to_null("input_score")


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used in output records."""
    return F.round(score, SCORE_DECIMALS)


@dataclass(frozen=True)
class StreamPolicy:
    """Alert if a rule matches or the score is above the threshold."""

    path: ClassVar[str] = "stream"
    threshold: float = SCORE_THRESHOLD
    rules: Rulebook = STREAM_RULES

    def is_fraud(self, score: Column) -> Column:
        """Return whether the transaction is flagged as fraud. Never null."""
        return self.rules.any_match() | null_to_false(score > self.threshold)

    def fraud_type(self) -> Column:
        """Return the first matching rule, or null if none match."""
        return self.rules.first_match()

    def alert_id(self) -> Column:
        """Use the transaction ID as the alert ID."""
        return F.col("transaction_id")

    def alert_latency(self, started_micros: int | None) -> Column:
        """Return zero, since latency is not measured on this path."""
        return F.lit(0.0)


@dataclass(frozen=True)
class DirectPolicy:
    """Alert on a fraud label, a rule that no label overrides, or a score at or above threshold."""

    path: ClassVar[str] = "direct"
    threshold: float = SCORE_THRESHOLD
    rules: Rulebook = DIRECT_RULES

    def is_fraud(self, score: Column) -> Column:
        """Return whether the transaction is flagged as fraud. Never null."""
        flagged_by_rule = _labelled_fraud_type().isNull() & self.rules.any_match()
        return (
            null_to_false("label_is_fraud")
            | flagged_by_rule
            | null_to_false(round_score(score) >= self.threshold)
        )

    def fraud_type(self) -> Column:
        """Return the sender's fraud type, falling back to the first matching rule, then null."""
        return F.coalesce(_labelled_fraud_type(), self.rules.first_match())

    def alert_id(self) -> Column:
        """Derive a UUID-formatted ID from the delivery, so it is deterministic across reruns."""
        digest = F.md5(F.concat_ws(":", F.lit("alert"), "arrival_no", "transaction_id"))
        return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    def alert_latency(self, started_micros: int | None) -> Column:
        """Return sender latency plus elapsed screening time in ms, rounded to one decimal."""
        elapsed = F.unix_micros(F.current_timestamp()) - F.lit(started_micros)
        return F.round(
            nan_to_null("latency_ms") + F.greatest(elapsed, F.lit(0)) / MILLISECOND, 1
        )


Policy = StreamPolicy | DirectPolicy

STREAM_POLICY = StreamPolicy()
DIRECT_POLICY = DirectPolicy()


def apply_policy(transactions: DataFrame, policy: Policy, score: Column) -> DataFrame:
    """Add ``is_fraud``, ``fraud_type`` and the rounded ``fraud_score``."""
    return transactions.withColumns(
        {
            "is_fraud": policy.is_fraud(score),
            "fraud_type": policy.fraud_type(),
            "fraud_score": round_score(score),
        }
    )


def outcome(policy: Policy, score: Column) -> Column:
    """Return the transaction's alert type, or ``NO_ALERT`` if it is not flagged."""
    alert_type = F.coalesce(policy.fraud_type(), F.lit(MODEL_ALERT))
    return F.when(policy.is_fraud(score), alert_type).otherwise(NO_ALERT)


def build_alerts(
    screened: DataFrame,
    policy: Policy,
    keep: list[str],
    started_micros: int | None = None,
) -> DataFrame:
    """Build one alert per flagged row, with the ``keep`` columns followed by the alert fields."""
    alert_columns = {
        "alert_id": policy.alert_id(),
        "amount": nan_to_null("amount"),
        "fraud_type": F.coalesce("fraud_type", F.lit(MODEL_ALERT)),
        "latency_ms": policy.alert_latency(started_micros),
    }
    return (
        screened.where("is_fraud")
        .withColumns(alert_columns)
        .select(*keep, *ALERT_FIELDS)
    )


def _labelled_fraud_type() -> Column:
    return F.nullif(F.col("label_fraud_type"), F.lit(""))
