"""Connected components of an undirected graph given as a table of edges.

Every round replaces each node's edges by edges to the smallest node it can
see, first from the larger neighbours (large star), then from the smaller ones
(small star). Chains halve in length each time, so the rounds grow with the
logarithm of the longest chain; they end when a round changes nothing. A node
with millions of neighbours is no burden: its smallest neighbour comes from a
map-side aggregate written before the join, so that adaptive execution can
split the node's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.session import materialise, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (its first two columns, of one type).

    The component is the smallest node reachable, the node itself included.
    Edges with a null end are ignored; a node whose only edge is a loop is its
    own component; repeated edges count once.
    """
    spark = edges.sparkSession
    folder = scratch_folder(spark, "components")
    first, second = edges.columns[:2]
    pairs = edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    loops = pairs.where("u = v").select("u", "v")
    links = materialise(pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), f"{folder}/edges")
    state, turn = _fingerprint(links), 0
    while state[0]:
        turn += 1
        links = materialise(_large_star(links, f"{folder}/large-{turn}"), f"{folder}/half-{turn}")
        links = materialise(_small_star(links, f"{folder}/small-{turn}"), f"{folder}/round-{turn}")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select("v", "v").union(loops).toDF("node", "component")
    return members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(links: DataFrame, folder: str) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(materialise(smallest, folder), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame, folder: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = materialise(links.groupBy("u").agg(F.min("v").alias("m")), folder)
    moved = links.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash of the edges: equal when no edge changed."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
