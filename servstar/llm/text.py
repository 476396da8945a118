"""Text expressions that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words and pads lines: space, tab, line feed,
#: vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"
SPACES = r"[ \t\n\x0B\f\r]+"


def words(text: Column) -> Column:
    """The maximal runs without white space, in order; none for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def fold_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter left as it is.

    ``lower`` does the same on pure ASCII and is much faster there.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shingle_hashes(tokens: Column, n: int) -> Column:
    """A 64-bit hash for each run of ``n`` elements of an array of word hashes, by position.

    ``tokens`` must be a plain column: an expression would be evaluated anew for every run.
    """
    return F.when(F.size(tokens) >= n, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - n), lambda i: F.xxhash64(*[tokens[i + k] for k in range(n)]))
    ).otherwise(F.array().cast("array<bigint>"))
