"""Generated data is repeatable, keyed to its dimensions and close to its distributions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from servstar.operators import generate


def test_same_rows_under_any_partitioning(spark):
    a = generate.generate_service_data(spark, 40, 5, 8, 300, seed=7)["richieste"].collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_service_data(spark, 40, 5, 8, 300, seed=7)["richieste"].collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_requests_follow_distributions(spark):
    n = 20000
    data = generate.generate_service_data(spark, 350, 50, 80, n, seed=42)
    req = data["richieste"]
    rows = req.collect()
    assert len({r.richiesta_id for r in rows}) == n
    ordered = sorted(rows, key=lambda r: int(r.richiesta_id[4:]))
    assert [r.data_ora for r in ordered] == sorted(r.data_ora for r in rows)
    assert ordered[0].richiesta_id == "REQ_00001" and ordered[-1].richiesta_id == f"REQ_{n:05d}"
    for status, share in zip(generate.STATUSES, generate.STATUS_WEIGHTS):
        k = sum(r.stato == status for r in rows)
        assert abs(k / n - share) <= 4 * math.sqrt(share * (1 - share) / n)
    done = [r for r in rows if r.stato == "Completata"]
    amounts = [r.importo - 15 for r in done]
    assert abs(sum(amounts) / len(amounts) - 45) <= 4 * 45 / math.sqrt(len(amounts))
    assert all(r.tempo_erogazione_minuti >= 15 for r in done)
    assert all(r.tempo_erogazione_minuti is None for r in rows if r.stato != "Completata")
    assert all(r.importo == 0.0 for r in rows if r.stato == "Annullata")
    hours = [r.data_ora.hour for r in rows]
    for h, w in zip(generate.HOURS, generate.HOUR_WEIGHTS):
        p = w / 100
        assert abs(sum(x == h for x in hours) / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    for dim, key in ((data["clienti"], "cliente_id"), (data["fornitori"], "fornitore_id"),
                     (data["operatori"], "operatore_id")):
        assert req.join(dim, key, "left_anti").count() == 0


def test_wide_ids_are_not_truncated(spark):
    customers = generate.generate_customers(spark, 10050)
    top = customers.agg(F.max(F.length("cliente_id"))).first()[0]
    assert top == len("CLI_10050")
    assert customers.select("cliente_id").distinct().count() == 10050
