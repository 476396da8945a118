"""Removing lines that repeat across documents, with levelled sorted runs.

Documents arrive in batches of ascending ids. The hashes of all lines seen so
far lie in sorted, bucketed runs on shared storage. A batch reduces its lines
to one row per hash, merge-anti-joins the runs to find what is new, and adds
that as a run of its own; when a level holds ``FANOUT`` runs they are merged
into one run of the next level. Runs are never shuffled again: bucket meets
bucket. So a batch costs its own size plus a merge pass over the runs.

The first holder of a line is thus the smallest document id. Which lines go is
then one anti-join on (hash, document), a key that no hot line can overload.
Only SQL functions are used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servstar.llm.text import WHITESPACE, fold_case
from servstar.session import materialise, scratch_folder

#: Shortest line key, in characters, that counts as a repeat.
MIN_LENGTH = 10
#: Runs on one level before they are merged.
FANOUT = 2


class LineRuns:
    """The levelled runs of (h1, h2, owner): every line hash seen, with its first document."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []
        self.written = 0

    def tables(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add the hashes of ``batch`` (h1, h2, doc_id) that no run holds yet."""
        fresh = batch.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
        for name in self.tables():
            fresh = fresh.join(self.spark.table(name), ["h1", "h2"], "left_anti")
        self._place(self._write(fresh), 0)

    def owners(self) -> DataFrame:
        """All runs together: one row per line hash."""
        tables = [self.spark.table(name) for name in self.tables()]
        merged = tables[0]
        for table in tables[1:]:
            merged = merged.unionByName(table)
        return merged

    def drop(self) -> None:
        """Forget the table names; results read from other files stay valid."""
        for name in self.tables():
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _place(self, name: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) >= FANOUT:
            parts, self.levels[level] = self.levels[level], []
            merged = self.spark.table(parts[0])
            for part in parts[1:]:
                merged = merged.unionByName(self.spark.table(part))
            self._place(self._write(merged), level + 1)
            for part in parts:
                self.spark.sql(f"DROP TABLE IF EXISTS {part}")

    def _write(self, run: DataFrame) -> str:
        self.written += 1
        name = f"{self.name}_{self.written}"
        (run.repartition(self.buckets, "h1", "h2").write.format("parquet")
         .bucketBy(self.buckets, "h1", "h2").sortBy("h1", "h2")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name


def dedup_lines(documents: DataFrame, batches: int = 4) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) for every row of ``documents`` (doc_id, text).

    A line's key is the line stripped of white space at both ends, with A-Z
    lower-cased. Keys of ten or more characters that two or more documents hold
    keep their lines (repeats within the text too) only in the smallest doc_id.
    ``kept`` is the remaining text; null and empty texts are one empty line.
    Rows with a null doc_id stay whole and take no part; rows that repeat a
    doc_id are versions of one document and keep the same lines. Other columns
    are ignored. The number of batches changes the work, not the result.
    """
    found = _with_dropped(documents.select("doc_id", "text"), batches)
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    return found.select("row.doc_id", F.size(lines).cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), _kept().alias("kept"))


def without_repeated_lines(documents: DataFrame, batches: int = 4) -> DataFrame:
    """``documents`` with :func:`dedup_lines` applied to text, and to n_chars where there is such a column.

    A text that loses all its lines becomes empty; a null text stays null.
    """
    row = F.col("row").withField("text", _kept())
    if "n_chars" in documents.columns:
        row = F.when(F.col("dropped").isNull(), F.col("row")).otherwise(
            row.withField("n_chars", F.length(_kept()).cast(documents.schema["n_chars"].dataType)))
    return _with_dropped(documents, batches).select(row.alias("row")).select("row.*")


def _with_dropped(documents: DataFrame, batches: int) -> DataFrame:
    """Each row of ``documents`` as a struct, with the numbers of its lines to drop (null: none)."""
    spark = documents.sparkSession
    folder = scratch_folder(spark, "line-dedup")
    lines = materialise(_keyed_lines(documents.select("doc_id", "text")), f"{folder}/lines")
    bounds = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(b) for b in bounds}), None]
    runs = LineRuns(spark, folder)
    for low, high in zip(edges, edges[1:]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        runs.add(batch)
    repeats = lines.join(runs.owners().withColumnRenamed("owner", "doc_id"), ["h1", "h2", "doc_id"], "left_anti")
    dropped = materialise(repeats.groupBy("doc_id", "version").agg(F.collect_set("line").alias("dropped")),
                          f"{folder}/dropped")
    runs.drop()
    rows = documents.select(F.struct("*").alias("row")).select("row", "row.doc_id", _version(F.col("row.text")).alias("version"))
    return rows.join(dropped, ["doc_id", "version"], "left").select("row", "dropped")


def _version(text: Column) -> Column:
    """Tells texts of one document id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _kept() -> Column:
    """The text of ``row`` without the lines numbered in ``dropped``."""
    lines = F.split("row.text", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n"))


def _keyed_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, version, line number, h1, h2) of the lines long enough to count; two hashes make 128 bits."""
    lines = documents.where("doc_id IS NOT NULL").select(
        "doc_id", _version(F.col("text")).alias("version"), F.posexplode_outer(F.split("text", "\n")).alias("line", "content"))
    keys = lines.select("doc_id", "version", "line", fold_case(F.btrim("content", F.lit(WHITESPACE))).alias("key"))
    return keys.where(F.length("key") >= MIN_LENGTH).select(
        "doc_id", "version", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
