"""The corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``documents``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations`` as ``<table>.parquet``. Vocabulary files are looked up in the
folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.llm import (byte_bpe, chat_format, collocations, decontaminate, language_id, line_dedup, nearest_vectors,
                          quality_rules, simhash_dedup, substring_dedup, vector_codes)
from servstar.llm import token_files as binary_tokens
from servstar.llm.personal_data import KINDS, find_personal_data, of_kind
from servstar.session import materialise, scratch_folder, shuffles_freed
from servstar.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many repeat an earlier document, and a digest of the rest."""
    kept = line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str, policy: str = "prose-2") -> DataFrame:
    """Quality measurements of each document and whether a policy keeps it."""
    judged = quality_rules.apply_policy(quality_rules.quality_ledger(_table(spark, tables_dir, "documents")), policy)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failures")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test items found inside documents."""
    return decontaminate.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def byte_bpe_tokens(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"),
                                       _vocabulary("byte_bpe_multi_50k.tiktoken", vocabulary_dir))


def personal_data_spans(spans):
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind by format, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [F.size(of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data_spans("base"), 256).alias("base_sha256"),
                        personal_data_spans("found").alias("spans"))


def token_files(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to compressed files and report each document as read back."""
    with open(_vocabulary("word_bpe_49k.json", vocabulary_dir), encoding="utf-8") as file:
        vocabulary = file.read()
    folder = scratch_folder(spark, "token-files")
    with shuffles_freed(spark):
        tokens = materialise(binary_tokens.tokenize(_table(spark, tables_dir, "documents"), vocabulary), f"{folder}/tokens")
        files = binary_tokens.write_token_files(tokens, f"{folder}/files")
    back = binary_tokens.read_token_files(files)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation (conv_id, turn, role, text) formatted for training and read back.

    Reports the turns, the text that counts for the loss, and the formatted length.
    """
    messages = conversations.select("conv_id", "turn", "role", chat_format.text_parts(F.col("text")).alias("parts"))
    done = chat_format.format_conversations(messages).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    loss = F.array_join(F.transform("loss", lambda s: chat_format.unescape(
        F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, with a model fitted on labelled documents."""
    model = language_id.fit_trigrams(_table(spark, tables_dir, "documents"))
    return language_id.identify(_table(spark, tables_dir, "pages"), model)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document has too, exactly or nearly."""
    return substring_dedup.shared_passages(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together far more often than chance."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error, the error of its label, and a digest of the codebooks."""
    vectors, length = vector_codes.codable_vectors(_table(spark, tables_dir, "embeddings"))
    codebooks = vector_codes.fit_codebooks(vectors, length)
    codes = materialise(vector_codes.encode_vectors(vectors.select("vec_id", "label", "embedding"), codebooks),
                        scratch_folder(spark, "vector-codes"))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"]), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
