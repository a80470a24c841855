"""Formatting helpers for display columns."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def formatted(value: Column | str, format_spec: str) -> Column:
    """Format a number with a Python format spec such as ``,.2f``, preserving nulls.

    Intended for small display tables. JVM formatters round from a double's shortest decimal
    representation, so they get the last digit wrong for values near a tie, such as 0.0005.
    """

    @F.pandas_udf("string")
    def format_numbers(numbers: pd.Series) -> pd.Series:
        strings = [
            None if pd.isna(number) else format(number, format_spec)
            for number in numbers
        ]
        return pd.Series(strings, dtype=object)

    return format_numbers(value)


def score_text() -> Column:
    """Format the fraud score with three decimal places."""
    return formatted("fraud_score", ".3f").alias("score_text")


def amount_text() -> Column:
    """Format the amount with two decimal places and comma thousands separators."""
    return formatted("amount", ",.2f").alias("amount_text")
