"""Sets of days within one month, stored as integer bitmasks where bit ``d`` represents day ``d``.

The aggregation state has a fixed size, regardless of how many rows there are per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_days(day: Column) -> Column:
    """Aggregate the non-null days into a bitmask."""
    return F.coalesce(F.bit_or(_day_bitmask(day)), F.lit(0))


def collect_duplicate_days(day: Column) -> Column:
    """Aggregate duplicate days into a bitmask, or all days seen if any occurs more than twice."""
    mask = collect_days(day)
    even_mask = mask.bitwiseXOR(F.bit_xor(_day_bitmask(day)))
    return F.when(
        F.count(day) == F.bit_count(mask) + F.bit_count(even_mask), even_mask
    ).otherwise(mask)


def non_null_days(values: Sequence[Column]) -> Column:
    """Build a bitmask of days with non-null values, given one column per day starting at day 1."""
    return sum(
        value.isNotNull().cast("bigint") * 2**day for day, value in enumerate(values, 1)
    )


def contains_day(mask: Column, day: Column | int) -> Column:
    """Return whether the day is in the set."""
    return F.bit_get(mask, F.lit(day)) == 1


def first(mask: Column) -> Column:
    """Return the earliest day, or null if the set is empty."""
    return F.when(mask != 0, F.bit_count(mask.bitwiseAND(-mask) - 1))


def last(mask: Column) -> Column:
    """Return the latest day, or null if the set is empty."""
    return F.when(mask != 0, F.length(F.bin(mask)) - 1)


def last_missing_day(mask: Column, end_day: Column) -> Column:
    """Return the latest missing day from 1 to ``end_day`` inclusive, or null if none is missing."""
    return last(F.bitwise_not(mask).bitwiseAND(_day_bitmask(end_day + 1) - 2))


def run_length(mask: Column, day: Column) -> Column:
    """Count the consecutive days in the set ending on ``day``, which must be in the set."""
    return day - last(F.bitwise_not(mask).bitwiseAND(_day_bitmask(day) - 1))


def longest_gap(mask: Column) -> Column:
    """Return the length of the longest gap between days in the set, or null if it is empty."""
    gaps = F.slice(F.split(F.bin(mask), "1"), 1, F.bit_count(mask))
    return F.length(F.array_max(gaps))


def _day_bitmask(day: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), day)
