"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

import pytest

from servstar import jobs
from servstar.operators.dimensions import STAR_CTE_SQL
from servstar.operators.fact import FACT_CTE_SQL
from tests.compare import duckdb_rows
from tests.conftest import tables_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_by_month_within_tolerance(spark, folder):
    base = tables_dir(folder)
    got = {(r.anno, r.mese): r.clienti_stimati
           for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    _, exact = duckdb_rows(base, f"""WITH {FACT_CTE_SQL}
        SELECT CAST(substr(tempo_id,1,4) AS INT), CAST(substr(tempo_id,5,2) AS INT),
               count(DISTINCT cliente_id) FROM fact_requests
        WHERE tempo_id IS NOT NULL AND cliente_id IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(a, m) for a, m, _ in exact}
    for a, m, true in exact:
        if true < 100:
            assert got[(a, m)] == true
        else:
            assert abs(got[(a, m)] - true) <= math.ceil(0.03 * true)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_customers(spark, folder):
    base = tables_dir(folder)
    got = {r.cliente_id: r.righe_stimate for r in jobs.approx_heavy_customers(spark, base).collect()}
    _, rows = duckdb_rows(base, f"""WITH {FACT_CTE_SQL}
        SELECT cliente_id, count(*), (SELECT count(*) FROM fact_requests) FROM fact_requests
        WHERE cliente_id IS NOT NULL GROUP BY 1""")
    for cliente, n, total in rows:
        if n >= 0.01 * total:
            assert cliente in got and abs(got[cliente] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert cliente not in got


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_time_percentiles_rank(spark, folder):
    base = tables_dir(folder)
    got = {r.categoria_servizio: r for r in jobs.approx_service_time_percentiles(spark, base).collect()}
    _, rows = duckdb_rows(base, f"""WITH {STAR_CTE_SQL}
        SELECT categoria_servizio, list(tempo_erogazione_minuti ORDER BY tempo_erogazione_minuti)
        FROM star WHERE stato = 'Completata' AND tempo_erogazione_minuti >= 0 GROUP BY 1""")
    assert set(got) == {c for c, _ in rows}
    for cat, values in rows:
        n = len(values)
        assert got[cat].n == n
        for p, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_sample(spark, folder):
    base = tables_dir(folder)
    sample = jobs.sample_requests_by_status(spark, base)
    rows = sample.collect()
    again = jobs.sample_requests_by_status(spark, base).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    ids = [r.richiesta_id for r in rows]
    assert len(ids) == len(set(ids))
    facts = {tuple(r) for r in jobs.fact_requests(spark, base).collect()}
    assert {tuple(r) for r in rows} <= facts
    per_status = {}
    for r in facts:
        per_status[r[7]] = per_status.get(r[7], 0) + 1
    got = {}
    for r in rows:
        got[r.stato] = got.get(r.stato, 0) + 1
    for status, n in per_status.items():
        k = got.get(status, 0)
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
