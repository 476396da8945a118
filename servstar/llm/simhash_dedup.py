"""Near duplicates by SimHash, found with Golay-code fuzzy hashing.

Texts are reduced to 64-bit fingerprints; equal fingerprints become one row.
The binary Golay code corrects three errors in 23 bits, so every 23-bit vector
lies in the sphere of exactly one codeword. Decoding a segment and the vectors
one bit away gives one or six codeword indices, and two segments at most two
bits apart always share one of them. A fingerprint is cut into three parts. By
the pigeonhole principle, of two errors at least one part is free; the exact
part together with the codeword indices of the part after it are the search
keys. Fingerprints that meet another under some key are candidates.

A group of near copies may be huge, so candidates are verified without forming
pairs: two fingerprints are at most two bits apart exactly if some vector is
at most one bit from both. At most 65 fingerprints surround a vector, so each
vector links its few neighbours to the smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.operators.components import connected_components
from servstar.session import materialise, scratch_folder

#: Generator polynomial of the binary Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY = 0b101011100011
#: First bits of the three parts of a fingerprint, and where the last one ends.
PARTS = (0, 21, 42, 64)
CHUNK = 1 << 15


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``documents`` (doc_id, text).

    Words are runs without ASCII white space, A-Z lower-cased. Each run of
    ``shingle`` words, repeats included, is hashed with XXH64 (seed 42); shorter
    texts are one shingle. A bit is set if over half the hashes have it. Null
    and blank texts have fingerprint 0.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_simhash(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, f"doc_id {kind}, fingerprint bigint")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Fingerprints at most ``max_bits`` (0 to 2) apart are linked; the component
    is the smallest doc_id that links lead to. All blank texts are thus one
    group. Rows without a doc_id carry the component of their text, which no
    null can name. Other columns are ignored.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("the code finds fingerprints up to two bits apart")
    folder = scratch_folder(documents.sparkSession, "simhash")
    prints = materialise(fingerprints(documents, shingle), f"{folder}/fingerprints")
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    if max_bits == 0:
        classes = distinct.withColumnRenamed("first", "component_id")
    else:
        links = _links(_candidates(distinct.select("fingerprint")), max_bits)
        found = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
        placed = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
        placed = materialise(placed, f"{folder}/placed")
        ids = materialise(placed.groupBy("component").agg(F.min("first").alias("component_id")), f"{folder}/ids")
        classes = placed.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _simhash(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in range(start, min(n, start + CHUNK))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


@lru_cache(1)
def _codeword_of_syndrome() -> np.ndarray:
    """The error pattern of up to three bits behind each of the 2048 remainders."""
    bits = [1 << i for i in range(23)]
    errors = np.array([0, *bits, *(a | b for a in bits for b in bits if a < b),
                       *(a | b | c for a in bits for b in bits if a < b for c in bits if b < c)], np.int64)
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def _remainder(vectors: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit vectors, as polynomials, by the generator."""
    rest = vectors.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY << (bit - 11))
    return rest


def codeword_indices(segments: np.ndarray) -> np.ndarray:
    """24 codeword indices per 23-bit segment, from itself and its one-bit neighbours; one or six differ."""
    near = segments[:, None] ^ np.array([0, *(1 << i for i in range(23))], np.int64)
    return (near ^ _codeword_of_syndrome()[_remainder(near)]) >> 11


def _candidates(distinct: DataFrame) -> DataFrame:
    """The fingerprints that share a search key with another one."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            unsigned = values.view(np.uint64)
            for part, (low, high) in enumerate(zip(PARTS, PARTS[1:])):
                exact = (unsigned >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
                after = PARTS[(part + 1) % 3]
                turned = (unsigned >> np.uint64(after)) | (unsigned << np.uint64((64 - after) % 64)) if after else unsigned
                index = np.sort(codeword_indices((turned & np.uint64((1 << 23) - 1)).astype(np.int64)), axis=1)
                new = np.concatenate([np.ones((len(index), 1), bool), index[:, 1:] != index[:, :-1]], axis=1)
                row, column = np.nonzero(new)
                keys = (exact[row].astype(np.int64) << 14) | (index[row, column] << 2) | part
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values[row])], ["key", "fingerprint"])

    keys = distinct.mapInArrow(keyed, "key bigint, fingerprint bigint")
    shared = (keys.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
              .where("a <> b").select("key"))
    return keys.join(shared, "key", "left_semi").select("fingerprint").distinct()


def _links(candidates: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) edges that connect exactly the fingerprints at most ``max_bits`` apart.

    For two bits the meeting points are the vectors at most one bit away; for
    one bit, the fingerprint without one of its bits and the bit's number.
    """
    if max_bits == 2:
        points = "transform(sequence(0, 64), i -> struct(0 AS bit, if(i = 64, fingerprint, fingerprint ^ shiftleft(1L, i)) AS at))"
    else:
        points = "transform(sequence(0, 63), i -> struct(i AS bit, fingerprint & ~shiftleft(1L, i) AS at))"
    met = (candidates.select("fingerprint", F.inline(F.expr(points))).groupBy("bit", "at")
           .agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    return met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b").distinct()
