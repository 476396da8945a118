"""Exact money sums and rounding.

Amounts are doubles in the source. They are summed as decimals, so the total
does not depend on the order in which partitions are combined, and every
reported figure is rounded once, half away from zero, on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal used for sums of euro amounts and of minutes: 32 integer digits, 6 decimals.
MONEY = DecimalType(38, 6)


def as_money(value: Column) -> Column:
    """A double as an exact decimal (its shortest decimal reading)."""
    return value.cast(MONEY)


def round_money(total: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(total, places).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded once, half away from zero, exactly.

    Integer or decimal inputs are divided with integer arithmetic, so the
    halfway cases that a floating-point division would blur round the same
    way on every engine. NULL when the denominator is NULL or zero.
    """
    scale = 10 ** places
    numerator = numerator.cast(MONEY)
    denominator = denominator.cast(MONEY)
    size, base = F.abs(numerator), F.abs(denominator)
    top = size * F.lit(2 * scale) + base
    bottom = base * F.lit(2)
    whole = ((top - top % bottom) / bottom).cast("long")
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative & (whole != 0), -whole).otherwise(whole)
    return F.when(denominator != 0, signed.cast("double") / F.lit(float(scale)))
