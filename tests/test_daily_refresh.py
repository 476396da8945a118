"""The published star and the KPI tables after daily refreshes equal a rebuild, whatever order records land in."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servstar.operators import fact, kpis
from servstar.operators.dimensions import dimension_lookup, resolve_dimension
from servstar.plans.star_refresh import refresh_published_star, refresh_star_with_checks
from servstar.sources.tables import RawTables
from tests.conftest import tables_dir


def same(got, expected) -> bool:
    expected = expected.select(*got.columns)
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, tables_dir("odd"))


@pytest.fixture(scope="module")
def earlier(tables):
    """The feed up to autumn, without a tenth of the records, which land later."""
    late = F.xxhash64("richiesta_id", "ricevuto_il") % 10 == 0
    return tables.richieste.where((F.col("ricevuto_il") < "2025-10-01") & ~late)


def test_log_tells_what_each_day_changed(spark, tables, scratch_dir):
    log = refresh_published_star(spark, scratch_dir, tables.clienti, tables.fornitori, tables.operatori, tables.richieste)
    for day in (dt.date(2025, 4, 2), dt.date(2025, 8, 15), dt.date(2026, 1, 7)):
        row = log.where(F.col("giorno_arrivo") == day).first()
        arrived = F.to_date("ricevuto_il")
        before = fact.fact_requests(tables.richieste.where(arrived < day))
        after = fact.fact_requests(tables.richieste.where(arrived <= day))
        assert row.record_distinti == tables.richieste.where(arrived == day).distinct().count()
        assert row.richieste_nuove == after.join(before, "richiesta_id", "left_anti").count()
        assert row.richieste_cambiate == after.exceptAll(before).join(before, "richiesta_id", "left_semi").count()
        total = kpis.kpi_summary(after).first()
        assert (row.numero_richieste, row.importo_totale) == (total.numero_richieste, total.importo_totale)
