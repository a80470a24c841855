"""The seven business rules, as column expressions over the transaction fields."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgate.functions.numbers import any_of, null_to_false, nan_to_null
from riskgate.functions.reuse import built_once
from riskgate.functions.times import utc_hour
from riskgate.schemas import UNKNOWN_DEVICE

# Rule codes in priority order: a transaction's alert uses the first matching code.
RULE_CODES = ("F1", "F2", "F3", "F4", "F5", "F6", "F7")

# Rules that apply to a single transaction type.
RULE_TYPES = {"F2": "TRANSFER", "F4": "PAYMENT", "F5": "CASH_OUT", "F7": "TRANSFER"}

LOOPBACK_PREFIX = "127."


@dataclass(frozen=True)
class Rulebook:
    """Rule thresholds and settings. Amounts are compared without currency conversion.

    ``unknown_device`` is the value the identity rule treats as an unidentified device: a
    placeholder string, or None to match nulls. ``enabled`` lists the active rules by priority.
    """

    card_limit: float = 10_000
    night_hours: tuple[int, ...] = (2, 3, 4, 5)
    wire_limit: float = 5_000
    unknown_device: str | None = None
    booking_category: str = "travel"
    cash_out_limit: float = 2_000
    laundering_band: tuple[float, float] = (900, 1_000)
    instant_limit: float = 3_000
    enabled: tuple[str, ...] = RULE_CODES

    def amount_limits(self) -> dict[str, float]:
        """Return the amount above which each threshold rule fires, keyed by rule code."""
        return {
            "F1": self.card_limit,
            "F2": self.wire_limit,
            "F5": self.cash_out_limit,
            "F7": self.instant_limit,
        }

    def tested_amount(self, code: str) -> Column:
        """Return the amount that a rule compares with its threshold.

        The result is null if the rule cannot match at any threshold, and infinity if it matches
        regardless of the threshold.
        """
        if code in RULE_TYPES:
            return F.when(_matches_rule_type(code), nan_to_null("amount"))
        return F.when(self._at_night(), math.inf).otherwise(nan_to_null("amount"))

    def condition(self, code: str) -> Column:
        """Check whether a rule matches. Never null: comparisons with null or NaN are false."""
        return self._all_conditions()[code]

    def conditions(self) -> dict[str, Column]:
        """Return each enabled rule's condition, keyed by rule code in priority order."""
        return {code: self.condition(code) for code in self.enabled}

    @built_once
    def any_match(self) -> Column:
        """Check whether at least one enabled rule matches."""
        return any_of(self.conditions().values())

    def first_match(self) -> Column:
        """Return the code of the first matching rule, or null if none match."""
        return F.coalesce(*self._codes_if_matched(), F.lit(None).cast("string"))

    def all_matches(self) -> Column:
        """Return the matching rule codes as a comma-separated string, empty if none match."""
        return F.concat_ws(",", *self._codes_if_matched())

    @built_once
    def _all_conditions(self) -> dict[str, Column]:
        amount = nan_to_null("amount")
        lower_bound, reporting_threshold = self.laundering_band
        is_unknown_device = F.col("device_fingerprint").eqNullSafe(self.unknown_device)
        predicates = {
            "F1": (amount > self.card_limit) | self._at_night(),
            "F2": (amount > self.wire_limit) & _matches_rule_type("F2"),
            "F3": F.col("ip_address").startswith(LOOPBACK_PREFIX) | is_unknown_device,
            "F4": (F.col("merchant_category") == self.booking_category)
            & _matches_rule_type("F4"),
            "F5": (amount > self.cash_out_limit) & _matches_rule_type("F5"),
            "F6": (amount >= lower_bound) & (amount < reporting_threshold),
            "F7": (amount > self.instant_limit) & _matches_rule_type("F7"),
        }
        return {
            code: null_to_false(predicate) for code, predicate in predicates.items()
        }

    @built_once
    def _codes_if_matched(self) -> list[Column]:
        return [F.when(matched, code) for code, matched in self.conditions().items()]

    def _at_night(self) -> Column:
        return utc_hour("event_time").isin(*self.night_hours)


STREAM_RULES = Rulebook()
DIRECT_RULES = Rulebook(unknown_device=UNKNOWN_DEVICE)


def _matches_rule_type(code: str) -> Column:
    return F.col("transaction_type") == RULE_TYPES[code]
