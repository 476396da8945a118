"""Approximate nearest neighbours with a neighbour graph.

The graph links each vector to the ones nearest in direction. It starts from
blocks of vectors that lie on the same side of random planes, and then improves
by joins: vectors that share a neighbour are compared, and each keeps the best it
has met, until the lists hardly change (NN-descent). A search walks the graph
greedily: it keeps the best vectors found so far and compares their neighbours,
until no better one turns up.

Equal vectors are one node of the graph, so a vector with any number of copies
costs as much as one. While the graph is built, components are single bytes; the
search compares the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servstar.llm.vectors import as_matrix, usable_vectors
from servstar.session import materialise, scratch_folder, shuffles_freed

#: Planes per projection; vectors on the same side of all of them share a code.
PLANES = 24
#: Members of one node that are compared at once. Larger groups are taken in runs of this size.
MEMBERS = 128


def _distinct_vectors(vectors: DataFrame, length: int, projections: int, copies: int) -> DataFrame:
    """One row per distinct vector: its number, first ids, bytes, length and code in each projection."""
    by_vector = Window.partitionBy("embedding").orderBy("vec_id")
    rows = vectors.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(by_vector))
    nodes = rows.where(F.col("place") <= copies).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("node", F.monotonically_increasing_id())

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(0).standard_normal((length, projections * PLANES)).astype(np.float32)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = as_matrix(batch["embedding"], length).astype(np.float64)
            largest = np.abs(rows).max(axis=1, keepdims=True)
            unit = rows / np.where(largest > 0, largest, 1)
            norm = np.sqrt((unit * unit).sum(axis=1, keepdims=True))
            unit /= np.where(norm > 0, norm, 1)
            # directions of equal length, so that products of the bytes compare as cosines do
            small = np.clip(np.rint(unit * (127 / min(1.0, 4 / np.sqrt(length)))), -127, 127).astype(np.int8)
            sides = ((unit.astype(np.float32) @ planes) > 0).reshape(len(rows), projections, PLANES)
            codes = (sides * (1 << np.arange(PLANES))).sum(axis=2)
            yield pa.RecordBatch.from_arrays([
                batch["node"], batch["ids"], batch["embedding"], pa.array((norm * largest).ravel()),
                pa.array([row.tobytes() for row in small], pa.binary()), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                ["node", "ids", "embedding", "norm", "small", "codes"])

    kind = dict(vectors.dtypes)["embedding"]
    return nodes.mapInArrow(describe, f"node bigint, ids array<{dict(vectors.dtypes)['vec_id']}>, embedding {kind}, "
                                      "norm double, small binary, codes array<bigint>").where("norm > 0")


def _bytes_matrix(column: pa.Array) -> np.ndarray:
    """Equally long binary values as a matrix of numbers."""
    joined = np.frombuffer(b"".join(column.to_pylist()), np.int8)
    return joined.reshape(len(column), -1).astype(np.float32)


_LISTS = "node bigint, others array<bigint>, scores array<int>, fresh array<int>"


def _lists(nodes: np.ndarray, others: np.ndarray, scores: np.ndarray, fresh: int) -> pa.RecordBatch:
    """Neighbour lists as rows; ``others`` and ``scores`` have one row per node, and -1 stands for none."""
    kept = others >= 0
    offsets = pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32))
    flags = np.full(int(kept.sum()), fresh, np.int32)
    columns = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (
        others[kept], scores[kept].astype(np.int32), flags)]
    return pa.RecordBatch.from_arrays([pa.array(nodes), *columns], ["node", "others", "scores", "fresh"])


def _within_blocks(size: int, k: int):
    """Each node's nearest ``k`` among the ``size`` rows around it in the order of codes."""

    def nearest(nodes: np.ndarray, small: np.ndarray) -> Iterator[pa.RecordBatch]:
        most = min(k + 2, len(nodes))
        for start in range(0, len(nodes), 512):
            own = nodes[start:start + 512]
            scores = small[start:start + 512] @ small.T
            scores[own[:, None] == nodes[None, :]] = -np.inf
            best = np.argpartition(scores, len(nodes) - most, axis=1)[:, -most:]
            found = np.take_along_axis(scores, best, axis=1)
            yield _lists(own, np.where(np.isfinite(found), nodes[best], -1), np.where(np.isfinite(found), found, 0), 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch["node"].to_numpy(), _bytes_matrix(batch["small"])
            rest = rows if rest is None else tuple(map(np.concatenate, zip(rest, rows)))
            while len(rest[0]) >= size:
                last, rest = tuple(x[:size] for x in rest), tuple(x[size:] for x in rest)
                yield from nearest(*last)
        if rest is not None and len(rest[0]):
            if last is not None:  # fill the last block with the rows before it
                rest = tuple(np.concatenate(pair)[-size:] for pair in zip(last, rest))
            yield from nearest(*rest)

    return run


def _best(k: int):
    """Merge the lists gathered for each node into its best ``k`` different neighbours."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["others"].offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), lengths)
            other, score, fresh = (batch[name].flatten().to_numpy() for name in ("others", "scores", "fresh"))
            order = np.lexsort((fresh, other, -score.astype(np.int64), row))
            row, other, score, fresh = row[order], other[order], score[order], fresh[order]
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (other[1:] != other[:-1])
            row, other, score, fresh = row[first], other[first], score[first], fresh[first]
            starts = np.searchsorted(row, np.arange(batch.num_rows))
            kept = np.arange(len(row)) - starts[row] < k
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=batch.num_rows))]).astype(np.int32))
            columns = [pa.ListArray.from_arrays(offsets, pa.array(values[kept])) for values in (other, score, fresh)]
            yield pa.RecordBatch.from_arrays([batch["node"], *columns], ["node", "others", "scores", "fresh"])

    return run


def _merge(lists: DataFrame, k: int) -> DataFrame:
    gathered = lists.groupBy("node").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("others", "scores", "fresh")])
    return gathered.mapInArrow(_best(k), _LISTS)


def _compare_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each owner with each other; report those better than a member's last neighbour.

    Rows come sorted by owner. A group that reaches into the next batch is finished there,
    unless it fills a run already.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        owners = batch["owner"].to_numpy()
        start = int(np.searchsorted(owners, owners[-1]))
        cut = start if len(owners) - start < MEMBERS else len(owners)
        yield _better_pairs(batch.slice(0, cut))
        rest = batch.slice(cut) if cut < len(owners) else None
    if rest is not None:
        yield _better_pairs(rest)


def _better_pairs(rows: pa.RecordBatch) -> pa.RecordBatch:
    owners, members, floors = (rows[name].to_numpy() for name in ("owner", "member", "floor"))
    small = _bytes_matrix(rows["small"]) if rows.num_rows else np.empty((0, 1), np.float32)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))]
    edges = np.append(np.flatnonzero(np.diff(owners, prepend=owners[0] - 1)), len(owners)) if len(owners) else []
    for start, end in zip(edges[:-1], edges[1:]):
        for first in range(start, end, MEMBERS):
            ids, group = members[first:min(end, first + MEMBERS)], small[first:min(end, first + MEMBERS)]
            scores = group @ group.T
            one, other = np.nonzero((scores > floors[first:first + len(ids), None]) & (ids[:, None] != ids[None, :]))
            found.append((ids[one], ids[other], scores[one, other].astype(np.int32)))
    node, other, score = map(np.concatenate, zip(*found))
    order = np.lexsort((other, node))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(node[order]) != 0) | (np.diff(other[order]) != 0)
    order = order[new]
    return _lists(node[order], other[order, None], score[order, None], 1)


def _improve(nodes: DataFrame, lists: DataFrame, k: int, through: int) -> DataFrame:
    """One round: members of a node are the ``through`` best of its list and the nodes that list it so."""
    near = lists.select("node", F.explode(F.slice("others", 1, through)).alias("other"))
    pairs = near.select(F.col("node").alias("owner"), F.col("other").alias("member")).union(
        near.select(F.col("other").alias("owner"), F.col("node").alias("member"))).distinct()
    known = nodes.select("node", "small").join(lists.select("node", F.when(
        F.size("scores") >= k, F.element_at("scores", -1)).otherwise(F.lit(-2 ** 31)).alias("floor")), "node")
    members = pairs.join(known.withColumnRenamed("node", "member"), "member").select("owner", "member", "small", "floor")
    better = members.repartition("owner").sortWithinPartitions("owner").mapInArrow(_compare_members, _LISTS)
    old = lists.withColumn("fresh", F.transform("fresh", lambda _: F.lit(0)))
    return _merge(old.unionByName(better), k)


def neighbour_graph(vectors: DataFrame, k: int = 30, projections: int = 8, block: int = 4096, through: int = 12,
                    settled: float = 0.05, copies: int = 21) -> tuple[DataFrame, DataFrame] | None:
    """The distinct vectors of ``vectors`` (vec_id, embedding), and each one's list of near ones.

    ``projections`` and ``block`` set how much the first lists see. Rounds go on until
    fewer than the share ``settled`` of all entries is new. Each node keeps its
    ``copies`` smallest ids. Returns None if no vector is usable.
    """
    spark = vectors.sparkSession
    usable, length = usable_vectors(vectors)
    if not length:
        return None
    folder = scratch_folder(spark, "neighbours")
    nodes = materialise(_distinct_vectors(usable, length, projections, copies), f"{folder}/nodes")
    coded = nodes.select("node", "small", F.posexplode("codes").alias("projection", "code"))
    ordered = coded.repartitionByRange("projection", "code", "node").sortWithinPartitions("projection", "code", "node")
    lists = materialise(_merge(ordered.mapInArrow(_within_blocks(block, k), _LISTS), k), f"{folder}/lists-0")
    new, number = 1.0, 0
    while new > settled:
        number += 1
        lists = materialise(_improve(nodes, lists, k, through), f"{folder}/lists-{number}")
        counts = lists.agg(F.sum(F.aggregate("fresh", F.lit(0), lambda n, x: n + x)).alias("new"),
                           F.sum(F.size("fresh")).alias("all")).first()
        new = (counts["new"] or 0) / (counts["all"] or 1)
    return nodes, lists


def inner_product(a: Column, b: Column) -> Column:
    """The sum of products of components, added up in order in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda n, x: n + x)


def _scored(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``pairs`` (start, node, visited) with the inner product of the two original vectors."""
    vectors = nodes.select("node", "embedding")
    starts = vectors.select(F.col("node").alias("start"), F.col("embedding").alias("_start"))
    return pairs.join(vectors, "node").join(starts, "start").select(
        "start", "node", "visited", inner_product(F.col("_start"), F.col("embedding")).alias("score"))


def _nearest_first(rows: DataFrame, most: int, name: str = "node") -> DataFrame:
    order = Window.partitionBy("start").orderBy(F.desc("score"), name)
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)


def nearest_vectors(vectors: DataFrame, queries: Column, n: int = 20, width: int = 100, degree: int = 20,
                    **graph) -> DataFrame:
    """The ``n`` vectors with the largest inner product for each row that ``queries`` selects, as found by a search.

    Takes (vec_id, embedding) and returns query_id, rank (from 1), vec_id and score, nearest
    first, ties to the smaller vec_id; a row never finds its own vec_id. Every search starts
    from its own vector's neighbours and from the ``n`` longest vectors, keeps the best
    ``width``, and goes on from all of them at once over ``degree`` links each way.
    Rows without a usable vector (see :func:`usable_vectors`; also zero vectors) are neither
    queries nor results. Repeated rows count once. ``graph`` goes to :func:`neighbour_graph`.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    with shuffles_freed(spark):
        built = neighbour_graph(vectors, copies=n + 1, **graph)
        if built is None:
            none = vectors.where(F.lit(False))
            return none.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
        nodes, lists = built
        folder = scratch_folder(spark, "graph-search")
        near = lists.select("node", F.explode(F.slice("others", 1, degree)).alias("other"))
        links = materialise(near.union(near.select("other", "node")).distinct(), f"{folder}/links")
        asked = materialise(vectors.where(queries).distinct().join(nodes.select("node", "embedding"), "embedding").select(
            F.col("vec_id").alias("query_id"), F.col("node").alias("start")), f"{folder}/queries")
        starts = asked.select("start").distinct()
        longest = F.broadcast(nodes.orderBy(F.desc("norm"), "node").limit(n).select("node"))
        first = starts.select("start", F.col("start").alias("node")).union(
            starts.join(lists, starts["start"] == lists["node"]).select("start", F.explode("others"))).union(
            starts.crossJoin(longest)).distinct().withColumn("visited", F.lit(False))
        best, step = materialise(_nearest_first(_scored(first, nodes), width).drop("place"), f"{folder}/best-0"), 0
        while True:
            visits = best.where("NOT visited").select("start", "node")
            if visits.isEmpty():
                break
            step += 1
            met = visits.join(links, "node").select("start", F.col("other").alias("node")).distinct()
            met = met.join(best, ["start", "node"], "left_anti").withColumn("visited", F.lit(False))
            best = materialise(_nearest_first(best.withColumn("visited", F.lit(True)).unionByName(_scored(met, nodes)), width).drop("place"),
                               f"{folder}/best-{step}")
        ids = best.join(nodes.select("node", "ids"), "node").select("start", "score", F.explode("ids").alias("vec_id"))
        ids = _nearest_first(ids.groupBy("start", "vec_id").agg(F.max("score").alias("score")), n + 1, "vec_id")
        answer = asked.join(ids.drop("place"), "start").where("vec_id != query_id")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
        answer = answer.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= n)
        return materialise(answer, f"{folder}/answer")
