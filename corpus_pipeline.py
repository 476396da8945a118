"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and is written to shared storage before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servstar.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash_dedup
from servstar.llm.jobs import _table, _vocabulary
from servstar.session import materialise, scratch_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality policy rejects."""
    return quality_rules.keep_good(docs, "prose-2")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier document has; the character count follows the text."""
    return line_dedup.without_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest document id of each group of near duplicates."""
    found = simhash_dedup.near_duplicates(docs, shingle=3, max_bits=2)
    return _without(docs, found.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain a test item."""
    return _without(docs, decontaminate.contained_items(docs, _table(spark, tables_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each remaining document."""
    return byte_bpe.encode_texts(docs, _vocabulary("byte_bpe_multi_50k.tiktoken", None))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = _table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` less those whose doc_id is in ``found``; the ids are written first, so that Spark knows their size."""
    ids = materialise(found.select("doc_id").distinct(), scratch_folder(docs.sparkSession, "dropped"))
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
