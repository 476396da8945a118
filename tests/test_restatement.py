"""Past states of the request feed, on rows whose results are written out by hand."""

from __future__ import annotations

import datetime as dt

from servstar.operators.restatement import open_requests_by_day, revenue_restatement_by_month
from servstar.schemas import RICHIESTE


def feed(spark, *rows):
    """Records made up for the test, from (id, request time, amount, status, arrival)."""
    return spark.createDataFrame(
        [(i, None, None, None, time, amount, None, status, dt.datetime.fromisoformat(arrival))
         for i, time, amount, status, arrival in rows], RICHIESTE)


def test_backlog_follows_late_and_reopened_requests(spark):
    table = feed(
        spark, ("a", "2025-01-01 10:00:00", 10.0, "In Corso", "2025-01-01T12:00"),
        ("a", "2025-01-01 10:00:00", 10.0, "In Corso", "2025-01-01T12:00"),  # repeated
        ("b", None, None, "In Corso", "2025-01-01T13:00"),
        ("b", None, 5.0, "Completata", "2025-01-01T14:00"),  # closed on the same day
        ("a", "2025-01-01 10:00:00", 12.5, "In Corso", "2025-01-03T00:00"),  # new amount, still open
        ("c", "n/d", float("nan"), "In Corso", "2025-01-03T23:59:59"),
        ("a", "2025-01-01 10:00:00", 12.5, None, "2025-01-04T09:00"))
    rows = [(r.giorno_data.day, *tuple(r)[1:]) for r in open_requests_by_day(table).orderBy("giorno_data").collect()]
    assert rows == [(1, 1, 1, 0, 10.0), (2, 1, 0, 0, 10.0), (3, 2, 1, 0, 12.5), (4, 1, 0, 1, 0.0)]
    assert open_requests_by_day(table.where("false")).count() == 0


def test_revenue_is_restated_by_late_records(spark):
    table = feed(
        spark, ("a", "2025-01-31 23:00:00", 10.0, "Completata", "2025-01-31T23:30"),
        ("b", "2025-01-15 10:00:00", 7.0, "In Corso", "2025-01-16T00:00"),
        ("b", "2025-01-15 10:00:00", 7.25, "Completata", "2025-03-02T00:00"),
        ("c", "2025-02-01 08:00:00", 4.0, "Completata", "2025-01-30T00:00"),  # arrived before its month
        ("d", "2025-09-01 08:00:00", 4.0, "Completata", "2025-03-01T00:00"),  # its month is not known yet
        ("e", None, 99.0, "Completata", "2025-02-01T00:00"))
    rows = [(r.mese_richiesta.month, r.mese_noto.month, r.incasso, r.variazione)
            for r in revenue_restatement_by_month(table).orderBy("mese_richiesta", "mese_noto").collect()]
    assert rows == [(1, 1, 10.0, None), (1, 2, 10.0, 0.0), (1, 3, 17.25, 7.25), (2, 2, 4.0, None), (2, 3, 4.0, 0.0)]
    assert revenue_restatement_by_month(table.where("false")).count() == 0
