"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of whole
numbers. Distances are exact: for every dimension, the squared differences between
each distinct component and all entries are tabulated once, and a part's distances
are then rows of these tables added up. Only codebooks and their sums pass through
the driver; their size does not depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.llm.vectors import as_matrix, usable_vectors

#: Components become whole numbers of this fraction.
SCALE = 1024
#: Larger components have no exact 64-bit distances.
LARGEST = 2 ** 17
#: Vectors worked on at once.
ROWS = 4096


def whole_numbers(matrix: np.ndarray) -> np.ndarray:
    """Components times :data:`SCALE`, rounded down."""
    return np.floor(matrix.astype(np.float64) * SCALE).astype(np.int64)


def nearest_entries(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``codebook`` for each row of ``values`` (ties to the lower number), and its squared distance."""
    spread = max(int(codebook.max()), int(values.max())) - min(int(codebook.min()), int(values.min()))
    kind = np.int32 if spread ** 2 * values.shape[1] < 2 ** 31 else np.int64
    total = np.zeros((len(values), len(codebook)), kind)
    for dimension in range(values.shape[1]):
        known, codes = np.unique(values[:, dimension], return_inverse=True)
        table = (known[:, None] - codebook[None, :, dimension]) ** 2
        total += table.astype(kind)[codes]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(best)), best].astype(np.int64)


def _slices(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            yield rows, whole_numbers(as_matrix(rows["embedding"], length))


def _part_sums(codebooks: np.ndarray, length: int):
    """Per task: how many parts each entry is nearest to, and their sum."""
    parts, size, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for _, values in _slices(batches, length):
            for part in range(parts):
                own = values[:, part * width:(part + 1) * width]
                best, _ = nearest_entries(own, codebooks[part])
                counts[part] += np.bincount(best, minlength=size)
                np.add.at(sums[part], best, own)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    return run


def fit_codebooks(vectors: DataFrame, length: int, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for usable ``vectors`` of one ``length``, as whole numbers by part, entry and position.

    They start as the parts of the ``entries`` vectors with the smallest ids (of repeated
    ids, by components). In each round every part joins its nearest entry, and an entry
    becomes the mean of its parts, rounded down; an entry without parts stays.
    """
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    width = length // parts
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    codebooks = whole_numbers(np.array([row.embedding for row in first])).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_part_sums(codebooks, length), "part bigint, entry bigint, n bigint, sums array<bigint>")
        totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        for row in totals.collect():  # at most parts * entries rows
            codebooks[row.part, row.entry] = [total // row.n for total in row.sums]
    return codebooks


def codable_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """The usable vectors of ``table`` whose components all lie within :data:`LARGEST`, and their length."""
    rows, length = usable_vectors(table)
    return rows.where(F.forall("embedding", lambda x: F.abs(x) <= LARGEST)), length


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Every row's ``code`` (one byte for each part) and ``error``, the squared distance to what the code stands for."""
    parts, _, width = codebooks.shape
    kept = [name for name in vectors.columns if name not in ("embedding", "code", "error")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _slices(batches, parts * width):
            found = [nearest_entries(values[:, i * width:(i + 1) * width], codebooks[i]) for i in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*[rows[name] for name in kept], pa.array([code.tobytes() for code in codes], pa.binary()),
                 pa.array(sum(distance for _, distance in found))], [*kept, "code", "error"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in vectors.dtypes if name in kept)
    return vectors.select(*kept, "embedding").mapInArrow(run, f"{kinds}, code binary, error bigint")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with ``approximate``, the vector that each code stands for."""
    parts = len(codebooks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
            vectors = np.concatenate([codebooks[i][code[:, i]] for i in range(parts)], axis=1) / SCALE
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vectors.tolist(), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "approximate"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in codes.dtypes)
    return codes.mapInArrow(run, f"{kinds}, approximate array<double>")
