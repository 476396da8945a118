"""Identifier and display-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded_id(prefix: str, number: Column, width: int) -> Column:
    """Prefix plus a zero-padded number; longer numbers are never truncated."""
    return F.format_string(f"{prefix}%0{width}d", number)


def numbered_label(name: Column, number: Column) -> Column:
    """``name #number``, as supplier trading names are written."""
    return F.concat(name, F.lit(" #"), number.cast("string"))


def format_euro(amount: Column) -> Column:
    """'€ 2,800,398.25': euro sign, comma thousands separators, two decimals."""
    return F.concat(F.lit("€ "), F.format_number(amount, 2))


def shortest_decimal_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, at least one decimal."""
    text = value.cast("string")
    return F.when(text.contains(".") | text.contains("E") | text.contains("N"), text).otherwise(
        F.concat(text, F.lit(".0")))
