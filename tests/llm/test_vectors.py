"""Vector codes and nearest-neighbour search against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from servstar.llm import nearest_vectors, vector_codes

ODD = [(9001, None), (9002, [None] * 8), (9003, [float("nan")] * 8), (9004, [float("inf")] * 8), (9005, []), (9006, [1.0, 2.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], i % 3, "x") for i, v in rows],
                                 "vec_id bigint, embedding array<float>, label int, code string")


def plain_codes(values, parts, entries, rounds):
    codes, errors, books, width = [], 0, [], values.shape[1] // parts
    for part in range(parts):
        own = values[:, part * width:(part + 1) * width]
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            distances = ((own[:, None, :] - book[None]) ** 2).sum(axis=2)
            best = distances.argmin(axis=1)
            for entry in set(best.tolist()) if turn < rounds else ():
                book[entry] = own[best == entry].sum(axis=0) // (best == entry).sum()
        codes.append(best)
        errors = errors + distances.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), errors, np.stack(books)


def test_codes_match_plain_clustering(spark):
    numbers = np.random.default_rng(2).normal(0, 0.3, (400, 8)).astype(np.float32)
    numbers[50:90] = numbers[10]  # copies: ties go to the lower entry
    rows = list(enumerate(numbers.tolist()))
    vectors, length = vector_codes.codable_vectors(table(spark, rows[::-1] + ODD))
    books = vector_codes.fit_codebooks(vectors, length, parts=4, entries=64, rounds=3)
    codes, errors, expected = plain_codes(np.floor(numbers.astype(float) * 1024).astype(np.int64), 4, 64, 3)
    assert length == 8 and np.array_equal(books, expected)
    got = {r.vec_id: (bytes(r.code), r.error, r.label) for r in vector_codes.encode_vectors(vectors, books).collect()}
    assert got == {i: (codes[i].astype(np.uint8).tobytes(), errors[i], i % 3) for i in range(400)}
    back = vector_codes.decode_vectors(vector_codes.encode_vectors(vectors, books), books).where("vec_id = 7").first()
    away = np.floor(numbers[7].astype(float) * 1024) - np.array(back.approximate) * 1024
    assert (away ** 2).sum() == back.error


def test_vectors_without_equal_parts_are_refused(spark):
    vectors, length = vector_codes.codable_vectors(table(spark, [(1, [1, 2, 3])]))
    with pytest.raises(ValueError, match="3 components"):
        vector_codes.fit_codebooks(vectors, length)


def test_no_vectors(spark):
    vectors, length = vector_codes.codable_vectors(table(spark, ODD[:5]))
    assert length == 0 and vector_codes.encode_vectors(vectors, vector_codes.fit_codebooks(vectors, length)).count() == 0
    assert nearest_vectors.nearest_vectors(table(spark, ODD[:5]), F.lit(True)).count() == 0


def test_search_finds_the_nearest(spark):
    pick = np.random.default_rng(5)
    numbers = pick.normal(0, 1, (1500, 8)) + 3 * np.eye(8)[pick.integers(0, 8, 1500)]
    numbers = (numbers / np.linalg.norm(numbers, axis=1, keepdims=True)).astype(np.float32)
    numbers[600:1100] = numbers[3]  # a third are copies of one vector
    rows = [*enumerate(numbers.tolist()), *ODD, (9007, [0] * 8), (2, numbers[2].tolist())]
    found = nearest_vectors.nearest_vectors(table(spark, rows), F.col("vec_id") % 10 == 0, n=10, k=12, block=256, projections=3)
    got = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    assert sorted(got) == list(range(0, 1500, 10))
    exact, right = numbers.astype(float), 0
    for query, answer in got.items():
        scores = exact @ exact[query]
        assert all(abs(scores[i] - score) < 1e-12 for i, score in answer) and query not in dict(answer)
        assert answer == sorted(answer, key=lambda pair: (-pair[1], pair[0]))
        best = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 12))) if i != query][:10]
        right += len(set(best) & set(dict(answer)))
    assert right >= 0.95 * 10 * len(got)
    assert [i for i, _ in got[610]] == [3, *range(600, 609)]


def test_few_vectors_find_all_others(spark):
    found = nearest_vectors.nearest_vectors(table(spark, [(1, [1, 0]), (2, [0, 5]), (3, [1, 1])]), F.col("vec_id") == 1)
    assert [(r.vec_id, r.rank, r.score) for r in found.orderBy("rank").collect()] == [(3, 1, 1.0), (2, 2, 0.0)]
