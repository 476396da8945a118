"""Ready-to-run jobs: each reads the raw tables under one folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per raw input (``richieste.parquet``, ``clienti.parquet``,
``fornitori.parquet``, ``operatori.parquet``, ``variazioni_operatori.parquet``).
They are thin compositions of the operators in :mod:`servstar.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.functions.time import key_date, time_attributes
from servstar.operators import (approx, checks, concurrency, customers, demand, dimensions, fact, generate, graph, kpis,
                                models, ordering, planning, recommendations, restatement, revenue, staff, versions)
from servstar.plans import history_refresh, incremental, kpi_refresh, standardise, star_refresh, views, warehouse
from servstar.plans.store import StarStore
from servstar.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from servstar.session import scratch_folder
from servstar.sources.tables import RawTables


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.fact_requests(RawTables(spark, tables_dir).richieste)


def _facts_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.fact_with_time(RawTables(spark, tables_dir).richieste)


def _star(spark: SparkSession, tables_dir: str, clienti=False, fornitori=False,
          operatori=False, time=True, keep_time=False) -> DataFrame:
    t = RawTables(spark, tables_dir)
    facts = fact.fact_with_time(t.richieste)
    if not keep_time:
        facts = facts.drop("istante")
    return dimensions.star_join(facts, t.clienti if clienti else None,
                                t.fornitori if fornitori else None,
                                t.operatori if operatori else None, with_time=time)


# Versions of request records

def current_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.current_requests(RawTables(spark, tables_dir).richieste)


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.dedup_keep_first(RawTables(spark, tables_dir).richieste)


def conflicting_request_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.conflicting_request_versions(RawTables(spark, tables_dir).richieste)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.status_transitions(RawTables(spark, tables_dir).richieste)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.late_arrivals(RawTables(spark, tables_dir).richieste)


# Fact, time dimension and star

def fact_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


def time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact.time_dimension(_facts_with_time(spark, tables_dir))


def dimension_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return dimensions.dimension_lookup(fact.fact_requests(t.richieste), t.clienti, "clienti")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.star_columns(_star(spark, tables_dir, True, True, True))


# Headline KPIs

def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_summary(_facts(spark, tables_dir))


def kpi_total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_total_requests(_facts(spark, tables_dir))


def kpi_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_total_revenue(_facts(spark, tables_dir))


def kpi_avg_service_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_avg_service_time(_facts(spark, tables_dir))


def kpi_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_retention(_facts(spark, tables_dir))


def requests_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.requests_per_customer(_facts(spark, tables_dir))


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.format_kpis(kpis.kpi_summary(_facts(spark, tables_dir)))


# KPIs per slice

def kpi_by_dimension(spark: SparkSession, tables_dir: str,
                     attributes=("zona", "categoria_servizio")) -> DataFrame:
    """The four KPIs per combination of star attributes; joins only the dimensions they need."""
    t = RawTables(spark, tables_dir)
    dims = {name: getattr(t, name) for name, (_, known) in dimensions.DIMENSIONS.items() if set(known) & set(attributes)}
    facts = _facts(spark, tables_dir).select("*", *time_attributes(F.col("tempo_id")))
    return kpis.kpi_by_attributes(facts, dims, list(attributes))


def kpi_by_customer_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_by_dimension(spark, tables_dir, ["zona"])


def kpi_by_supplier_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_by_dimension(spark, tables_dir, ["categoria_servizio"])


def kpi_by_operator_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_by_dimension(spark, tables_dir, ["tipo_attivita"])


def kpi_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_slices(_facts(spark, tables_dir), ["fornitore_id"])


def kpi_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_slices(_facts(spark, tables_dir), ["operatore_id"])


def kpi_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_slices(_star(spark, tables_dir), ["anno", "mese"])


def kpi_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = _facts(spark, tables_dir).withColumn("giorno_data", key_date(F.col("tempo_id")))
    return kpis.kpi_slices(facts, ["giorno_data"])


def kpi_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_slices(_star(spark, tables_dir), ["ora"])


def kpi_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_slices(_star(spark, tables_dir), ["giorno_settimana"])


def kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return kpis.kpi_cube(fact.fact_requests(t.richieste), {"clienti": t.clienti, "fornitori": t.fornitori, "operatori": t.operatori})


# Key checks and data quality

def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return checks.primary_key_violations(t.clienti, t.fornitori, t.operatori, t.richieste)


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return checks.foreign_key_violations(fact.fact_requests(t.richieste), t.clienti,
                                         t.fornitori, t.operatori)


def unparsable_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unparsable_timestamps(current_requests(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return checks.data_quality_report(versions.current_requests(t.richieste), t.clienti,
                                      t.fornitori, t.operatori)


# Customer analytics

def customer_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_activity_span(_facts_with_time(spark, tables_dir))


def customer_request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_request_gaps(_facts_with_time(spark, tables_dir))


def repeat_within_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.repeat_within_30_days(_facts_with_time(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return customers.signup_cohort_retention(
        fact.fact_with_time(t.richieste), dimensions.resolve_dimension(t.clienti, "clienti"))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value(_facts(spark, tables_dir))


def monthly_new_vs_returning_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.monthly_new_vs_returning_customers(
        _facts_with_time(spark, tables_dir))


def requests_before_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.requests_before_signup(
        _star(spark, tables_dir, clienti=True, time=False))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return customers.top_customers_by_revenue(fact.fact_requests(t.richieste), t.clienti)


# Revenue, status and supplier reports

def revenue_by_month_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_month_running(_facts(spark, tables_dir))


def rolling_7day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.rolling_7day_revenue(_facts(spark, tables_dir))


def revenue_share_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_share_by_supplier(_facts(spark, tables_dir))


def top_suppliers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return revenue.top_suppliers_by_revenue(fact.fact_requests(t.richieste), t.fornitori)


def cancellation_rate_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cancellation_rate_by_supplier(_facts(spark, tables_dir))


def cross_zone_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.cross_zone_requests(
        _star(spark, tables_dir, clienti=True, fornitori=True, time=False))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.status_breakdown(_facts(spark, tables_dir))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.weekday_hour_heatmap(_star(spark, tables_dir))


def amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.amount_outliers(_facts(spark, tables_dir))


# Operator history

def operator_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.operator_history_scd2(RawTables(spark, tables_dir).variazioni_operatori)


def requests_with_operator_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return staff.requests_with_operator_as_of(fact.fact_with_time(t.richieste),
                                              staff.operator_history_scd2(t.variazioni_operatori))


def kpi_by_operator_zone_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return staff.kpi_by_operator_zone_as_of(fact.fact_with_time(t.richieste),
                                            staff.operator_history_scd2(t.variazioni_operatori))


def operator_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return staff.operator_snapshot_drift(dimensions.resolve_dimension(t.operatori, "operatori"),
                                         staff.operator_history_scd2(t.variazioni_operatori))


def operator_rank_in_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return staff.operator_rank_in_zone(fact.fact_requests(t.richieste),
                                          dimensions.resolve_dimension(t.operatori, "operatori"))


# Ordering, approximation and sampling

def chronological_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.chronological_sort(current_requests(spark, tables_dir))


def chronological_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.chronological_ids(current_requests(spark, tables_dir))


def approx_service_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_service_time_percentiles(
        _star(spark, tables_dir, fornitori=True, time=False))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_facts(spark, tables_dir))


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(_facts(spark, tables_dir))


def sample_requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sample_requests_by_status(_facts(spark, tables_dir))


# Warehouse loads, views and exports

def _scratch(spark: SparkSession, folder: str | None, purpose: str) -> str:
    return folder if folder else scratch_folder(spark, purpose)


def build_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Strict load of the raw tables; raises LoadRejected on key or time violations."""
    t = RawTables(spark, tables_dir)
    t.require(*warehouse.LOAD_INPUTS)
    return warehouse.build_warehouse(spark, t.clienti, t.fornitori, t.operatori, t.richieste,
                                     _scratch(spark, warehouse_dir, "warehouse"))


def build_warehouse_quarantine(spark: SparkSession, tables_dir: str,
                               warehouse_dir: str | None = None) -> DataFrame:
    t = RawTables(spark, tables_dir)
    t.require(*warehouse.LOAD_INPUTS)
    return warehouse.build_warehouse_quarantine(spark, t.clienti, t.fornitori, t.operatori,
                                                t.richieste, _scratch(spark, warehouse_dir, "warehouse"))


def refresh_kpi_views(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the fact of the raw requests, publish the KPI views over it, read the summary."""
    store = StarStore(spark, _scratch(spark, warehouse_dir, "warehouse"))
    store.publish({"fact_richieste": _facts(spark, tables_dir)}, STAR_SCHEMAS)
    return views.refresh_kpi_views(spark, store)


def export_bi_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tolerant load of the raw tables, then export of the nine reporting datasets."""
    out = _scratch(spark, out_dir, "export")
    t = RawTables(spark, tables_dir)
    warehouse.build_warehouse_quarantine(spark, t.clienti, t.fornitori, t.operatori, t.richieste,
                                         f"{out}/warehouse")
    return views.export_bi_dataset(spark, StarStore(spark, f"{out}/warehouse"), f"{out}/export")


def incremental_request_refresh(spark: SparkSession, tables_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Replay the request feed by arrival day into a stored fact; return the stored fact."""
    return incremental.incremental_request_refresh(
        spark, RawTables(spark, tables_dir).richieste, _scratch(spark, state_dir, "refresh"))


def refresh_published_star(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Bring the published star up to date with the request feed; return what each arrival day changed."""
    t = RawTables(spark, tables_dir)
    return star_refresh.refresh_published_star(spark, _scratch(spark, warehouse_dir, "warehouse"), t.clienti, t.fornitori,
                                               t.operatori, t.richieste)


def refresh_star_with_checks(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Refresh the published star with sound requests only; return what each arrival day held back and released."""
    t = RawTables(spark, tables_dir)
    return star_refresh.refresh_star_with_checks(spark, _scratch(spark, warehouse_dir, "warehouse"), t.clienti, t.fornitori,
                                                 t.operatori, t.richieste)


def refresh_kpi_tables(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the stored KPI tables up to date with the request feed; return every day's KPIs per zone."""
    t = RawTables(spark, tables_dir)
    return kpi_refresh.refresh_kpi_tables(spark, _scratch(spark, state_dir, "kpi-tables"), t.clienti, t.richieste)


def refresh_operator_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the operator history and the requests' zones and tiers up to date; return what each registration date changed."""
    t = RawTables(spark, tables_dir)
    return history_refresh.refresh_operator_history(spark, _scratch(spark, state_dir, "operator-history"),
                                                    t.variazioni_operatori, t.richieste)


# Synthetic data

def generate_requests_from_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic requests keyed from the given dimensions."""
    t = RawTables(spark, tables_dir)
    return generate.generate_requests_from_dimensions(spark, t.clienti, t.fornitori, t.operatori)


def generate_service_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic tables sized like the given ones; returns the generated requests."""
    t = RawTables(spark, tables_dir)
    sizes = [getattr(t, name).select(F.count(F.lit(1))).first()[0]
             for name in ("clienti", "fornitori", "operatori", "richieste")]
    return generate.generate_service_data(spark, *sizes)["richieste"]


# Models

def cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.cancellation_model(_star(spark, tables_dir, True, True, True))


def service_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.service_time_model(_star(spark, tables_dir, True, True, True))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(customers.customer_value(_facts(spark, tables_dir)))


def churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.churn_model(_facts_with_time(spark, tables_dir))


def daily_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir, clienti=True, time=False)
    return models.daily_demand_forecast(models.daily_requests_by_zone(star))


def supplier_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return recommendations.supplier_recommendations(fact.fact_requests(t.richieste), t.clienti)


def supplier_customer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.supplier_customer_components(_facts(spark, tables_dir))


# Further reports

def kpi_by_signup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return customers.kpi_by_signup_cohort(fact.fact_requests(t.richieste), t.clienti)


def request_closing_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.request_closing_times(RawTables(spark, tables_dir).richieste)


def operator_workload_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return staff.operator_workload_by_hour(fact.fact_with_time(t.richieste),
                                           staff.operator_history_scd2(t.variazioni_operatori))


def supplier_zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.supplier_zone_coverage(
        _star(spark, tables_dir, clienti=True, fornitori=True, time=False))


def feed_latency_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.feed_latency_by_supplier(RawTables(spark, tables_dir).richieste)


def operator_zone_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return planning.operator_zone_transfers(fact.fact_with_time(t.richieste),
                                            staff.operator_history_scd2(t.variazioni_operatori))


def peak_services_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return concurrency.peak_services_by_zone(fact.fact_with_time(t.richieste),
                                             staff.operator_history_scd2(t.variazioni_operatori))


def rebooking_after_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.rebooking_after_cancellation(_star(spark, tables_dir, fornitori=True, time=False, keep_time=True))


def supplier_demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.supplier_demand_shifts(_facts(spark, tables_dir))


def category_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.category_cross_sell(_star(spark, tables_dir, fornitori=True, time=False))


def report_from_published_star(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish a tolerant load of the raw tables, then report from the published star only."""
    root = _scratch(spark, warehouse_dir, "warehouse")
    build_warehouse_quarantine(spark, tables_dir, root)
    return views.report_from_published_star(spark, StarStore(spark, root))


def open_requests_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.open_requests_by_day(RawTables(spark, tables_dir).richieste)


def revenue_restatement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restatement.revenue_restatement_by_month(RawTables(spark, tables_dir).richieste)


def standardise_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five raw tables with spelling variants corrected; list every correction."""
    t = RawTables(spark, tables_dir)
    return standardise.standardise_inputs(spark, {name: getattr(t, name) for name in RAW_SCHEMAS},
                                          _scratch(spark, out_dir, "standardised"))
