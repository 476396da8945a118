"""The refreshed operator history and its log equal histories built anew for every registration date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servstar.operators import fact, staff
from servstar.operators.versions import current_requests
from servstar.plans.history_refresh import Timeline, refresh_operator_history
from servstar.schemas import RAW_SCHEMAS
from servstar.sources.tables import RawTables
from tests.conftest import tables_dir


def same(got, expected) -> bool:
    expected = expected.select(*got.columns)
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, tables_dir("odd"))


def states(rows):
    """Periods and their ends by start, from states by moment: the plain way."""
    periods, last = [], None
    for moment in sorted(rows):
        if not periods or rows[moment] != last:
            periods.append(moment)
        last = rows[moment]
    return {start: (rows[start], end) for start, end in zip(periods, [*periods[1:], None])}


def test_timeline_counts_what_each_date_changes():
    import random
    pick = random.Random(4)
    for _ in range(300):
        timeline, known = Timeline(), {}
        for _ in range(12):
            new = {str(pick.randrange(10)): (pick.choice("ab"), None) for _ in range(pick.randrange(1, 4))}
            before, known = states(known), known | new
            after = states(known)
            both = before.keys() & after.keys()
            counts, _ = timeline.apply(new)
            assert counts == [len(after.keys() - before), len(before.keys() - after), sum(before[k] != after[k] for k in both)]


def test_log_equals_histories_built_anew(spark, tables, scratch_dir):
    history, richieste = tables.variazioni_operatori, tables.richieste
    log = refresh_operator_history(spark, scratch_dir, history, richieste)
    rows = {row.giorno_registrazione: row for row in log.collect()}
    day = F.to_date("registrato_il")
    assert set(rows) == {row[0] for row in history.select(day).distinct().collect()}
    periods = staff.operator_history_scd2(history)
    assert sum(row.periodi_nuovi - row.periodi_tolti for row in rows.values()) == periods.count()

    received = fact.fact_from_current(current_requests(richieste), "ricevuto_il").where("istante IS NOT NULL")
    most = sorted(rows.values(), key=lambda row: (-row.richieste_corrette, row.giorno_registrazione))
    for row in most[:3]:
        date, earlier = row.giorno_registrazione, received.where(F.to_date("ricevuto_il") < row.giorno_registrazione)
        old, new = (staff.operator_history_scd2(history.where(which)) for which in (day < date, day <= date))
        shown = [staff.requests_with_operator_as_of(earlier, each) for each in (old, new)]
        assert row.richieste_corrette == shown[0].exceptAll(shown[1]).count() > 0
        keys = ["operatore_id", "valido_dal"]
        assert row.periodi_nuovi == new.join(old, keys, "left_anti").count()
        assert row.periodi_tolti == old.join(new, keys, "left_anti").count()
        assert row.periodi_cambiati == new.drop("corrente").exceptAll(old.drop("corrente")).join(old, keys, "left_semi").count()


def test_empty_inputs(spark, scratch_dir):
    none = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ("variazioni_operatori", "richieste")}
    assert refresh_operator_history(spark, scratch_dir, none["variazioni_operatori"], none["richieste"]).isEmpty()
