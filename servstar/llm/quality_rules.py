"""Quality rules kept in a ledger: measure once, decide as often as needed.

Every rule is evaluated once per document. The ledger stores the measurements
and one failure bit per rule. A policy is a named, versioned set of rules, so
another policy, or the effect of dropping one rule, is computed from the stored
bits by bitwise aggregation, without reading any text again.

Everything is built from SQL functions; one document is one row and never
leaves its task, so no source or group of copies can overload a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servstar.llm.text import WHITESPACE, shingle_hashes, words

#: Words in a window whose repetition within a text counts.
WINDOW = 5

#: Rules by name, in the order of their bits: a document fails where the SQL
#: condition over the ledger's measurements holds. Only ever append to it.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "shouting": "3 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 30 * n_words",
    "little_variety": "n_distinct_words * n_distinct_words < 2 * n_words",
}

#: What a document must pass in any case.
BASE = ("too_few_words", "repeated_windows")

#: Versioned policies: each names the rules that reject a document.
POLICIES = {
    "prose-1": (*BASE, "symbols", "duplicate_lines"),
    "prose-2": (*BASE, "symbols", "duplicate_lines", "shouting", "word_length", "little_variety"),
}


def quality_ledger(documents: DataFrame) -> DataFrame:
    """(doc_id, measurements, failures) for every row of ``documents`` (doc_id, text).

    ``failures`` has bit i set where the document fails the i-th rule. Null and
    empty texts have no words and fail ``too_few_words``; repeated rows are
    judged one by one; other columns are ignored.
    """
    return _measure(documents.select("doc_id", "text"), "doc_id")


def keep_good(documents: DataFrame, policy: str) -> DataFrame:
    """The rows of ``documents``, with all their columns, that a policy keeps.

    A plain filter would be pushed below the measurements and compute them
    several times; rows that go become null in an outer explode instead.
    """
    judged = apply_policy(_measure(documents.select(F.struct("*").alias("row"), "text"), "row"), policy)
    kept = judged.select(F.explode_outer(F.when(F.col("kept"), F.array(F.struct("row")))).alias("kept"))
    return kept.where("kept IS NOT NULL").select("kept.row.*")


def _measure(texts: DataFrame, key: str) -> DataFrame:
    """The ledger of (key, text) rows."""
    text = texts.select(key, F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(key, "text", words(F.col("text")).alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITESPACE)) != "").alias("lines"))
    hashed = split.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windowed = hashed.withColumn("windows", shingle_hashes(F.col("hashes"), WINDOW))
    measured = windowed.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows")))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("hashes")).cast("long").alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def rule_bits(*rules: str) -> int:
    """The bitmask of some rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """``ledger`` with ``base_failed`` and ``kept`` under one of :data:`POLICIES`."""
    failed = lambda rules: F.col("failures").bitwiseAND(F.lit(rule_bits(*rules))) != 0
    return ledger.withColumns({"base_failed": failed(BASE), "kept": ~failed(POLICIES[policy])})


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only) per rule of a policy: documents failing it, and failing nothing else.

    ``n_only`` is what would come back if the rule were dropped. The bits are
    first counted per combination, so rows meet in one small table.
    """
    mask = F.col("failures").bitwiseAND(F.lit(rule_bits(*POLICIES[policy])))
    combined = ledger.groupBy(mask.alias("mask")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    each = combined.select("mask", "n", F.inline(rules))
    hit = F.col("mask").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                                    F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))


def _covered(windows: Column) -> Column:
    """Words that lie in a window found at two or more positions.

    Sorted by hash, repeated windows are neighbours; their positions, sorted,
    each add the words up to the next such position, WINDOW at most.
    """
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hash_at = lambda rows, i: F.get(rows, i)["h"]
    repeated = lambda rows: F.filter(rows, lambda row, i: (
        F.coalesce(hash_at(rows, i - 1) == row["h"], F.lit(False))
        | F.coalesce(hash_at(rows, i + 1) == row["h"], F.lit(False))))
    positions = lambda rows: F.array_sort(F.transform(rows, lambda row: row["i"]))
    total = lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    bind = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))
    return bind(ranked, lambda rows: bind(positions(repeated(rows)), total))
