"""Recommended suppliers are new to the customer, complete, and ranked as well as by popularity alone or better."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from servstar.operators import fact
from servstar.operators.recommendations import supplier_recommendations
from servstar.schemas import RAW_SCHEMAS
from servstar.sources.tables import RawTables
from tests.conftest import tables_dir


def test_recommendations_find_later_bookings(spark):
    for folder in ("odd", "sf0.01"):
        tables = RawTables(spark, tables_dir(folder))
        facts = fact.fact_requests(tables.richieste)
        rows = [(r.tempo_id[:6], r.cliente_id, r.fornitore_id) for r in facts.collect() if None not in (r.tempo_id, r.cliente_id, r.fornitore_id)]
        last = max(rows)[0]
        popular = Counter(supplier for month, _, supplier in rows if month < last)
        ranking = sorted(popular, key=lambda supplier: (-popular[supplier], supplier))
        used, booked = defaultdict(set), set()
        for month, customer, supplier in rows:
            used[customer].add(supplier) if month < last else booked.add((customer, supplier))
        got = defaultdict(dict)
        for row in supplier_recommendations(facts, tables.clienti).collect():
            assert row.posizione not in got[row.cliente_id]
            got[row.cliente_id][row.posizione] = row.fornitore_id
        hits = plain = 0
        for customer, own in used.items():
            places = got.pop(customer, {})
            offered = set(places.values())
            assert sorted(places) == list(range(1, min(5, len(ranking) - len(own)) + 1)) and len(offered) == len(places)
            assert offered <= popular.keys() - own
            hits += sum((customer, supplier) in booked for supplier in offered)
            plain += sum((customer, supplier) in booked for supplier in [s for s in ranking if s not in own][:5])
        assert not got and hits >= 0.95 * plain


def test_zones_have_their_own_favourites(spark):
    # made-up customers: each zone prefers other suppliers
    rows = [(f"R{i}", f"C{i}", f"{'NS'[i % 2]}{i // 2 % 3}", "O", f"20250{1 + i // 600}0110", 1.0, 1.0, "Completata") for i in range(601)]
    facts = spark.createDataFrame(rows, "richiesta_id string, cliente_id string, fornitore_id string, operatore_id string, "
                                        "tempo_id string, importo double, tempo_erogazione_minuti double, stato string")
    zones = spark.createDataFrame([(f"C{i}", ("Nord", " sud")[i % 2], None) for i in range(601)], RAW_SCHEMAS["clienti"])
    got = supplier_recommendations(facts, zones, each=2).where("cliente_id IN ('C0', 'C1')").orderBy("cliente_id", "posizione").collect()
    assert [tuple(row) for row in got] == [("C0", 1, "N1"), ("C0", 2, "N2"), ("C1", 1, "S1"), ("C1", 2, "S2")]
    assert supplier_recommendations(facts.where("false"), zones).isEmpty()


def test_requests_are_read_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(supplier):
        seen.add(1)
        return supplier

    rows = [(f"C{i % 20}", f"F{i % 7}", f"20250{1 + i // 30}0110") for i in range(90)]
    facts = spark.createDataFrame(rows, "cliente_id string, fornitore_id string, tempo_id string").withColumn(
        "fornitore_id", F.udf(counted).asNondeterministic()("fornitore_id"))
    zones = spark.createDataFrame([(f"C{i}", "Nord", None) for i in range(20)], RAW_SCHEMAS["clienti"])
    assert not supplier_recommendations(facts, zones, each=2).isEmpty()
    assert seen.value == len(rows)
