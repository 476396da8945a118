"""Connected components agree with a union-find over the same edges."""

from __future__ import annotations

import pytest

from servstar import jobs
from servstar.operators.graph import supplier_customer_components
from tests.conftest import tables_dir


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, s in edges:
        a, b = find(("cliente", c)), find(("fornitore", s))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        least = min(i for t, i in members if t == "cliente")
        for node in members:
            out[node] = least
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, folder):
    base = tables_dir(folder)
    facts = jobs.fact_requests(spark, base)
    edges = [(r.cliente_id, r.fornitore_id) for r in facts.where(
        "cliente_id IS NOT NULL AND fornitore_id IS NOT NULL").collect()]
    got = {(r.tipo, r.id): r.componente for r in jobs.supplier_customer_components(spark, base).collect()}
    assert got == union_find_components(edges)


def test_components_of_small_graph(spark):
    # made-up ids for the test: two chains and one isolated pair
    rows = [("c3", "s1"), ("c2", "s1"), ("c2", "s2"), ("c1", "s2"), ("c9", "s9"), ("c5", "s7"),
            ("c4", "s7"), (None, "s8")]
    facts = spark.createDataFrame(rows, "cliente_id string, fornitore_id string")
    got = {(r.tipo, r.id): r.componente for r in supplier_customer_components(facts).collect()}
    assert got == union_find_components([r for r in rows if r[0]])


def test_long_chain(spark):
    # made-up ids: one chain through 300 customers
    rows = [(f"c{i:03d}", f"s{j:03d}") for i in range(300) for j in (i, i + 1)]
    facts = spark.createDataFrame(rows, "cliente_id string, fornitore_id string")
    found = supplier_customer_components(facts)
    assert [tuple(r) for r in found.groupBy("componente").count().collect()] == [("c000", 601)]
