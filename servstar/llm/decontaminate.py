"""Finding test items inside training documents by MinHash containment search.

An item counts as contained when a document holds at least 80 % of its
five-word shingles, however long the document is. The items are partitioned by
size. In a partition whose largest item may lack m shingles, every item is
represented by its m + 1 smallest shingle hashes: a document with enough of the
item must have one of them, so the search misses nothing. Items are few and
short, hence this index is small; it is broadcast if Spark finds it so, and
joined by shuffle otherwise. Documents that meet the index are then compared by
all shingles. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.llm.text import shingle_hashes
from servstar.session import materialise, scratch_folder

SHINGLE = 5
CONTAINMENT = 0.8


def contained_items(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment) per document and test item it contains.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are runs of letters and digits in lower case, so
    punctuation and line breaks do not hide a passage. Items of fewer than five
    words, null texts and null ids match nothing; repeated rows count once.
    """
    folder = scratch_folder(documents.sparkSession, "containment")
    items = materialise(
        _shingles(benchmark.where("item_id IS NOT NULL"), "item_id").distinct(), f"{folder}/items")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.sort_array(F.collect_list("h")).alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1
    probes = F.slice("hashes", F.lit(1), (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int"))
    sizes = materialise(sizes.select("item_id", "n_shingles", F.explode(probes).alias("h")), f"{folder}/index")
    index = materialise(sizes.select("h").distinct(), f"{folder}/probes")

    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    met = materialise(_shingles(texts, "doc_id").join(index, "h", "left_semi").select("doc_id").distinct(), f"{folder}/met")
    shared = (_shingles(texts.join(met, "doc_id", "left_semi"), "doc_id").join(items, "h").distinct()
              .groupBy("doc_id", "item_id").agg(F.count("*").alias("n_shared")))
    total = sizes.select("item_id", "n_shingles").distinct()
    return (shared.join(total, "item_id").withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= containment)
            .select("doc_id", "item_id", "n_shared", "n_shingles", "containment"))


def _shingles(texts: DataFrame, key: str) -> DataFrame:
    """(key, h): the hashes of the five-word shingles of each text, repeats included."""
    tokens = texts.select(key, F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words"))
    hashed = tokens.select(key, F.transform(F.array_remove("words", ""), lambda w: F.xxhash64(w)).alias("hashes"))
    # The outer form keeps the optimiser from testing the array's size beforehand, which would build it twice.
    spread = hashed.select(key, F.explode_outer(shingle_hashes(F.col("hashes"), SHINGLE)).alias("h"))
    return spread.where("h IS NOT NULL")
