"""Models meet their calibration and fit targets; k-means is a fixed point."""

from __future__ import annotations

import math

import pytest

from servstar import jobs
from servstar.operators import customers, fact, models
from servstar.operators.dimensions import star_join
from servstar.sources.tables import RawTables
from tests.compare import counting
from tests.conftest import tables_dir


def _star(spark, base):
    t = RawTables(spark, base)
    return star_join(fact.fact_with_time(t.richieste).drop("istante"), t.clienti, t.fornitori,
                     t.operatori)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cancellation_model_is_calibrated(spark, folder):
    base = tables_dir(folder)
    star = _star(spark, base)
    labels = {r.richiesta_id: r.label for r in
              models.cancellation_training_rows(star).select("richiesta_id", "label").collect()}
    scores = {r.richiesta_id: r.probabilita_annullamento
              for r in models.cancellation_model(star).collect()}
    assert set(scores) == set(labels)
    n = len(labels)
    mean_label = sum(labels.values()) / n
    assert abs(sum(scores.values()) / n - mean_label) <= 0.005

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(scores[k], y) for k, y in labels.items()) / n
    base_loss = sum(loss(mean_label, y) for y in labels.values()) / n
    assert model_loss <= base_loss + 0.001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_service_time_model_fits(spark, folder):
    base = tables_dir(folder)
    star = _star(spark, base)
    target = {r.richiesta_id: r.label for r in
              models.service_time_training_rows(star).select("richiesta_id", "label").collect()}
    pred = {r.richiesta_id: r.minuti_previsti for r in models.service_time_model(star).collect()}
    assert set(pred) == set(target)
    n = len(target)
    mean = sum(target.values()) / n
    assert abs(sum(pred.values()) / n - mean) <= 0.01 * abs(mean)
    rmse = math.sqrt(sum((pred[k] - y) ** 2 for k, y in target.items()) / n)
    base_rmse = math.sqrt(sum((mean - y) ** 2 for y in target.values()) / n)
    assert rmse <= 1.001 * base_rmse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kmeans_is_a_fixed_point(spark, folder):
    base = tables_dir(folder)
    rows = jobs.customer_segments_kmeans(spark, base).collect()
    values = {r.cliente_id: r for r in customers.customer_value(
        fact.fact_requests(RawTables(spark, base).richieste)).collect()}
    assert set(r.cliente_id for r in rows) == set(values)
    centers = {r.segmento: (r.c1, r.c2) for r in rows}
    assert sorted(centers) == [0, 1, 2, 3]
    members = {s: [] for s in centers}
    for r in rows:
        v = values[r.cliente_id]
        x = (math.log1p(v.richieste), math.log1p(max(v.incasso, 0.0)))
        members[r.segmento].append(x)
        own = (x[0] - r.c1) ** 2 + (x[1] - r.c2) ** 2
        assert all(own <= (x[0] - c[0]) ** 2 + (x[1] - c[1]) ** 2 + 1e-9 for c in centers.values())
    for s, xs in members.items():
        assert abs(sum(x[0] for x in xs) / len(xs) - centers[s][0]) <= 1e-9
        assert abs(sum(x[1] for x in xs) / len(xs) - centers[s][1]) <= 1e-9


def test_churn_scores_every_customer(spark):
    base = tables_dir("sf0.01")
    rows = jobs.churn_model(spark, base).collect()
    facts = fact.fact_with_time(RawTables(spark, base).richieste)
    expected = facts.where("cliente_id IS NOT NULL AND istante IS NOT NULL").select(
        "cliente_id").distinct().count()
    assert len(rows) == expected
    assert all(0.0 <= r.probabilita_abbandono <= 1.0 for r in rows)
    # customers silent for long should look likelier to leave than recent ones
    recent = [r.probabilita_abbandono for r in rows if r.giorni_dall_ultima < 30]
    silent = [r.probabilita_abbandono for r in rows if r.giorni_dall_ultima > 120]
    assert sum(silent) / len(silent) > sum(recent) / len(recent)


def test_forecast_beats_zero_on_held_out_weeks(spark):
    base = tables_dir("sf0.01")
    t = RawTables(spark, base)
    star = star_join(fact.fact_requests(t.richieste), t.clienti, with_time=False)
    daily = models.daily_requests_by_zone(star)
    last = daily.agg({"giorno_data": "max"}).first()[0]
    import datetime as dt
    cut = last - dt.timedelta(days=28)
    train = daily.where(daily.giorno_data <= cut)
    forecast = {(r.zona, r.giorno_data): r.richieste_previste
                for r in models.daily_demand_forecast(train).collect()}
    actual = {(r.zona, r.giorno_data): r.richieste for r in daily.where(daily.giorno_data > cut).collect()}
    zones = {z for z, _ in forecast}
    days = [cut + dt.timedelta(days=i) for i in range(1, 29)]
    assert {d for _, d in forecast} == set(days)
    err = sum(abs(forecast[(z, d)] - actual.get((z, d), 0)) for z in zones for d in days)
    zero = sum(actual.get((z, d), 0) for z in zones for d in days)
    assert err < zero


def test_forecast_is_zero_for_zones_with_only_old_requests(spark):
    daily = spark.sql("SELECT * FROM VALUES ('Nord', DATE'2024-06-30', 8L), ('Sud', DATE'2024-01-10', 5L) AS t(zona, giorno_data, richieste)")
    forecast = models.daily_demand_forecast(daily).where("zona = 'Sud'").collect()
    assert [r.richieste_previste for r in forecast] == [0.0] * 28


@pytest.mark.parametrize("model", [models.service_time_model, models.cancellation_model])
def test_booking_models_compute_the_star_once(spark, model):
    star = _star(spark, tables_dir("sf0.001")).localCheckpoint()
    counted, computed = counting(star, "zona")
    assert model(counted).count() > 0
    assert 0 < computed.value <= star.count()


def test_cancellation_model_counts_alike_requests_once(spark, monkeypatch):
    """The requests are read for the encoding, for counting those alike and for scoring, whatever the passes of the fit."""
    counters, write = [], models.materialise

    def counted_when_read(df, folder):
        written = write(df, folder)
        if "richiesta_id" not in df.columns:
            return written
        written, computed = counting(written, "_zona")
        counters.append((computed, df.count()))
        return written

    monkeypatch.setattr(models, "materialise", counted_when_read)
    assert models.cancellation_model(_star(spark, tables_dir("sf0.001"))).collect()
    (computed, requests), = counters
    assert 0 < computed.value <= 3 * requests


def test_churn_model_computes_the_facts_once(spark):
    facts = fact.fact_with_time(RawTables(spark, tables_dir("sf0.001")).richieste).localCheckpoint()
    counted, computed = counting(facts, "stato")
    assert models.churn_model(counted).count() > 0
    assert 0 < computed.value <= facts.count()


def test_forecast_computes_the_daily_counts_once(spark):
    daily = models.daily_requests_by_zone(_star(spark, tables_dir("sf0.001"))).localCheckpoint()
    counted, computed = counting(daily, "zona")
    assert models.daily_demand_forecast(counted).count() > 0
    assert 0 < computed.value <= daily.count()
