"""Loading the star: the golden example, rejections, quarantine, views, exports and refreshes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from servstar.operators import fact, kpis
from servstar.plans import views
from servstar.schemas import CLIENTI, FORNITORI, OPERATORI, RICHIESTE
from tests.conftest import tables_dir

# The golden example, made up for the test: eight requests with a null customer,
# a lower-case status, a negative amount, a missing amount, and a time in a
# daylight-saving gap; customers, suppliers and operators are invented too.
GOLDEN_REQUESTS = [
    ("REQ_00001", "CLI_0001", "FOR_001", "OPE_001", "2025-06-01 12:45:00", 100.0, 90.0, "Completata"),
    ("REQ_00002", "CLI_0001", "FOR_002", "OPE_002", "2025-06-01 12:05:00", 50.25, 60.0, "Completata"),
    ("REQ_00003", "CLI_0002", "FOR_001", "OPE_001", "2025-06-02 08:00:00", 0.0, None, "Annullata"),
    ("REQ_00004", "CLI_0002", "FOR_001", "OPE_002", "2025-06-02 09:30:00", 40.0, None, "In Corso"),
    ("REQ_00005", "CLI_0003", "FOR_002", "OPE_001", "2025-12-31 23:59:00", None, 0.0, "Completata"),
    ("REQ_00006", "CLI_0004", "FOR_002", "OPE_001", "2026-01-01 00:00:00", 30.0, None, "Completata"),
    ("REQ_00007", None, "FOR_001", "OPE_002", "2026-03-29 02:30:00", -10.0, -5.0, "Completata"),
    ("REQ_00008", None, "FOR_002", "OPE_002", "2026-03-29 02:50:00", 20.0, 45.0, "completata"),
]
ARRIVAL = dt.datetime(2026, 4, 1, 8, 0)


def golden(spark, requests=None, customers=None):
    reqs = [(*r, ARRIVAL) for r in (requests or GOLDEN_REQUESTS)]
    clienti = spark.createDataFrame(customers or [
        ("CLI_0001", "Centro", dt.date(2025, 1, 5)), ("CLI_0002", "Sud", dt.date(2025, 2, 1)),
        ("CLI_0003", "Centro", dt.date(2025, 3, 1)), ("CLI_0004", "Isole", dt.date(2025, 4, 1)),
        ("CLI_0005", "Nord-Est", dt.date(2025, 5, 1))], CLIENTI)
    fornitori = spark.createDataFrame([("FOR_001", "Alpha Servizi #1", "Consegne Rapide", "Sud"),
                                       ("FOR_002", "EasyHome #2", "Manutenzione Casa", "Centro")],
                                      FORNITORI)
    operatori = spark.createDataFrame([("OPE_001", "Centro", "Standard"),
                                       ("OPE_002", "Isole", "Premium")], OPERATORI)
    return clienti, fornitori, operatori, spark.createDataFrame(reqs, RICHIESTE)


def test_golden_summary(spark):
    *_, richieste = golden(spark)
    row = kpis.kpi_summary(fact.fact_requests(richieste)).first()
    assert tuple(row) == (8, 170.25, 50.0, 60.0)


def test_golden_time_dimension(spark):
    *_, richieste = golden(spark)
    rows = {r.tempo_id: r for r in fact.time_dimension(fact.fact_with_time(richieste)).collect()}
    assert sorted(rows) == ["2025060112", "2025060208", "2025060209", "2025123123", "2026010100",
                            "2026032902"]
    gap = rows["2026032902"]
    assert (gap.anno, gap.mese, gap.giorno, gap.ora, gap.giorno_settimana) == (2026, 3, 29, 2, "Sunday")
    assert rows["2025123123"].giorno_settimana == "Wednesday"
    for key, r in rows.items():
        assert r.data_ora.strftime("%Y%m%d%H") == key


def test_golden_time_dimension_in_another_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        test_golden_time_dimension(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_golden_by_zone(spark):
    clienti, _, _, richieste = golden(spark)
    from servstar.operators.dimensions import dimension_lookup
    got = {r.zona: tuple(r)[1:] for r in kpis.kpi_slices(
        dimension_lookup(fact.fact_requests(richieste), clienti), ["zona"]).collect()}
    assert got == {"Centro": (3, 150.25, 50.0, 50.0), "Isole": (1, 30.0, None, 0.0),
                   "Sud": (2, None, None, 100.0), None: (2, -10.0, None, 100.0)}


def test_empty_summary(spark):
    *_, richieste = golden(spark)
    empty = fact.fact_requests(richieste.limit(0))
    assert tuple(kpis.kpi_summary(empty).first()) == (0, None, None, None)
    assert tuple(kpis.kpi_defaults(kpis.kpi_summary(empty)).first()) == (0, 0.0, 0.0, 0.0)


def _records(spark, *rows):
    # made-up requests: id, request time, arrival time
    from servstar.schemas import RICHIESTE
    values = [(i, "CLI_1", "FOR_1", "OPE_1", at, 10.0, 30.0, "Completata", dt.datetime.fromisoformat(got)) for i, at, got in rows]
    return spark.createDataFrame(values, "richiesta_id string, cliente_id string, fornitore_id string, operatore_id string, "
                                 "data_ora string, importo double, tempo_erogazione_minuti double, stato string, "
                                 "ricevuto_il timestamp_ntz").select(*[F.col(f.name).cast(f.dataType) for f in RICHIESTE.fields])
