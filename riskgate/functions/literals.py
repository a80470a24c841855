"""Bounded lookup tables embedded in the query plan as literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map as one constant-folded literal, not one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def count_at_most(sorted_values: Sequence, element_type: str, value: Column) -> Column:
    """Count the elements of an ascending list that are <= ``value``, using binary search."""
    lookup_array = folded_literal(list(sorted_values), f"array<{element_type}>")
    strides = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(offset: Column, stride: Column) -> Column:
        can_advance = F.get(lookup_array, offset + stride - 1) <= value
        return F.when(can_advance, offset + stride).otherwise(offset)

    return F.aggregate(folded_literal(strides, "array<int>"), F.lit(0), advance)
