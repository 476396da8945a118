"""Revenue, status and supplier reports over the fact.

Series (per month, per day) are aggregated first; the running and
trailing windows then run over one row per period, a table bounded by the
time span rather than by the number of requests. Totals used as a
denominator are scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money, rounded_ratio
from servstar.functions.time import key_date
from servstar.operators.dimensions import resolve_dimension
from servstar.operators.kpis import completed_amount, is_completed

def _completed_revenue() -> F.Column:
    return F.coalesce(F.sum(completed_amount()), as_money(F.lit(0.0)))


def revenue_by_month_running(facts: DataFrame) -> DataFrame:
    """Monthly completed revenue, running total and change against the month before."""
    timed = facts.where(F.col("tempo_id").isNotNull())
    months = timed.groupBy(F.substring("tempo_id", 1, 4).cast("int").alias("anno"),
                           F.substring("tempo_id", 5, 2).cast("int").alias("mese")).agg(
        _completed_revenue().alias("_rev"))
    index = F.col("anno") * 12 + F.col("mese")
    ordered = Window.orderBy(index)
    series = months.select(
        "*", F.sum("_rev").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("_run"),
        F.lag("_rev").over(ordered).alias("_prev"), F.lag(index).over(ordered).alias("_prev_index"))
    previous = F.when(F.col("_prev_index") == index - 1, F.col("_prev"))
    return series.select("anno", "mese", round_money(F.col("_rev")).alias("incasso"),
                         round_money(F.col("_run")).alias("incasso_cumulato"),
                         rounded_ratio((F.col("_rev") - previous) * 100, previous)
                         .alias("variazione_percentuale"))


def rolling_7day_revenue(facts: DataFrame, days: int = 7) -> DataFrame:
    """Daily completed revenue and its total over the trailing ``days`` calendar days."""
    daily = (facts.where(F.col("tempo_id").isNotNull())
             .groupBy(key_date(F.col("tempo_id")).alias("giorno_data"))
             .agg(_completed_revenue().alias("_rev")))
    day_number = F.datediff(F.col("giorno_data"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select("giorno_data", round_money(F.col("_rev")).alias("incasso_giorno"),
                        round_money(F.sum("_rev").over(trailing)).alias("incasso_7_giorni"))


def revenue_share_by_supplier(facts: DataFrame) -> DataFrame:
    """Completed revenue per supplier with at least one completed request, and its share."""
    per = facts.groupBy("fornitore_id").agg(
        F.count(F.when(is_completed(), F.lit(1))).alias("_n"), _completed_revenue().alias("_rev"))
    per = per.where(F.col("_n") > 0)
    total = per.select(F.sum("_rev")).scalar()
    return per.select("fornitore_id", round_money(F.col("_rev")).alias("incasso"),
                      rounded_ratio(F.col("_rev") * 100, total).alias("quota_percentuale"))


def top_suppliers_by_revenue(facts: DataFrame, suppliers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` suppliers by completed revenue (ties to the lower id), with their names."""
    per = (facts.where(F.col("fornitore_id").isNotNull()).groupBy("fornitore_id")
           .agg(_completed_revenue().alias("_rev")))
    leaders = per.orderBy(F.col("_rev").desc(), F.col("fornitore_id").asc()).limit(top)
    ranked = leaders.select("*", F.row_number().over(
        Window.orderBy(F.col("_rev").desc(), F.col("fornitore_id").asc())).alias("posizione"))
    # resolve only the winners' rows; the broadcast side holds at most ``top`` ids
    wanted = suppliers.join(F.broadcast(leaders.select("fornitore_id")), "fornitore_id", "left_semi")
    names = resolve_dimension(wanted, "fornitori").select("fornitore_id", "nome")
    return (ranked.join(names, "fornitore_id", "left")
            .select(F.col("posizione").cast("int"), "fornitore_id", "nome",
                    round_money(F.col("_rev")).alias("incasso")))


def cancellation_rate_by_supplier(facts: DataFrame) -> DataFrame:
    """Share of requests whose status is exactly ``Annullata``, per supplier."""
    per = facts.groupBy("fornitore_id").agg(
        F.count(F.lit(1)).alias("righe"),
        F.count(F.when(F.col("stato") == "Annullata", F.lit(1))).alias("annullate"))
    return per.select("fornitore_id", "righe", "annullate",
                      rounded_ratio(F.col("annullate") * 100, F.col("righe"))
                      .alias("tasso_annullamento"))


def cross_zone_requests(star: DataFrame) -> DataFrame:
    """Requests per (customer zone, supplier operating zone), flagging zone mismatches."""
    per = star.groupBy("zona", "zona_operativa").agg(F.count(F.lit(1)).alias("righe"))
    same = F.when(F.col("zona").isNotNull() & F.col("zona_operativa").isNotNull(),
                  F.col("zona") == F.col("zona_operativa"))
    return per.select("zona", "zona_operativa", "righe", same.alias("stessa_zona"))


def status_breakdown(facts: DataFrame) -> DataFrame:
    """Requests and amounts per status value, with each status's share of all requests."""
    per = facts.groupBy("stato").agg(F.count(F.lit(1)).alias("righe"),
                                     F.sum(as_money(F.col("importo"))).alias("_amount"))
    total = facts.select(F.count(F.lit(1))).scalar()
    return per.select("stato", "righe", rounded_ratio(F.col("righe") * 100, total)
                      .alias("quota_percentuale"), round_money(F.col("_amount")).alias("importo"))


def weekday_hour_heatmap(star: DataFrame) -> DataFrame:
    """Requests and completed revenue per (weekday, hour of day)."""
    per = (star.where(F.col("tempo_id").isNotNull()).groupBy("giorno_settimana", "ora")
           .agg(F.count(F.lit(1)).alias("righe"), _completed_revenue().alias("_rev")))
    return per.select("giorno_settimana", "ora", "righe", round_money(F.col("_rev")).alias("incasso"))


def amount_outliers(facts: DataFrame, width: float = 3.0) -> DataFrame:
    """Completed requests whose amount lies beyond ``width`` interquartile ranges.

    Quartiles are exact (linear interpolation between neighbours); the
    percentile aggregate keeps one counter per distinct amount, so its state
    grows with the number of distinct cent values, not with the rows.
    """
    completed = facts.where(is_completed())
    quartiles = completed.agg(F.percentile(F.col("importo"), [0.25, 0.75]).alias("_q"))
    bounds = quartiles.select(
        (F.col("_q")[0] - F.lit(width) * (F.col("_q")[1] - F.col("_q")[0])).alias("lo"),
        (F.col("_q")[1] + F.lit(width) * (F.col("_q")[1] - F.col("_q")[0])).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    return (completed.select("richiesta_id", "importo", lo.alias("limite_basso"),
                             hi.alias("limite_alto"))
            .where((F.col("importo") < F.col("limite_basso"))
                   | (F.col("importo") > F.col("limite_alto"))))


# Reference SQL (DuckDB, over the raw tables) stating the same results.

def _sql(body: str) -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    return f"WITH {STAR_CTE_SQL}\n{body}"


def _m(expr: str) -> str:
    from servstar.operators.sqltext import money_sql
    return money_sql(expr)


def _r(num: str, den: str) -> str:
    from servstar.operators.sqltext import ratio_sql
    return ratio_sql(num, den)


_REV = "coalesce(sum(CASE WHEN stato = 'Completata' THEN CAST(importo AS DECIMAL(38,6)) END), 0)"

REVENUE_BY_MONTH_RUNNING_SQL = _sql(f"""SELECT anno, mese, {_m('rev')} AS incasso,
  {_m('sum(rev) OVER (ORDER BY anno * 12 + mese ROWS UNBOUNDED PRECEDING)')} AS incasso_cumulato,
  {_r('100 * (rev - prev)', 'prev')} AS variazione_percentuale
FROM (SELECT *, CASE WHEN lag(anno * 12 + mese) OVER (ORDER BY anno * 12 + mese) = anno * 12 + mese - 1
                     THEN lag(rev) OVER (ORDER BY anno * 12 + mese) END AS prev
      FROM (SELECT anno, mese, {_REV} AS rev FROM star WHERE tempo_id IS NOT NULL GROUP BY 1, 2))""")

ROLLING_7DAY_REVENUE_SQL = _sql(f"""SELECT giorno_data, {_m('rev')} AS incasso_giorno,
  {_m('sum(rev) OVER (ORDER BY giorno_data RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)')}
    AS incasso_7_giorni
FROM (SELECT make_date(anno, mese, giorno) AS giorno_data, {_REV} AS rev FROM star
      WHERE tempo_id IS NOT NULL GROUP BY 1)""")

REVENUE_SHARE_BY_SUPPLIER_SQL = _sql(f"""SELECT fornitore_id, {_m('rev')} AS incasso,
  {_r('100 * rev', 'sum(rev) OVER ()')} AS quota_percentuale
FROM (SELECT fornitore_id, {_REV} AS rev FROM fact_requests GROUP BY 1
      HAVING count(*) FILTER (WHERE stato = 'Completata') > 0)""")

TOP_SUPPLIERS_BY_REVENUE_SQL = _sql(f"""SELECT CAST(posizione AS INTEGER) AS posizione, fornitore_id,
  s.nome, {_m('rev')} AS incasso FROM (
  SELECT fornitore_id, rev, row_number() OVER (ORDER BY rev DESC, fornitore_id ASC) AS posizione
  FROM (SELECT fornitore_id, {_REV} AS rev FROM fact_requests WHERE fornitore_id IS NOT NULL
        GROUP BY 1)) LEFT JOIN res_fornitori s USING (fornitore_id)
WHERE posizione <= 10""")

CANCELLATION_RATE_BY_SUPPLIER_SQL = _sql(f"""SELECT fornitore_id, count(*) AS righe,
  count(*) FILTER (WHERE stato = 'Annullata') AS annullate,
  {_r("100 * count(*) FILTER (WHERE stato = 'Annullata')", 'count(*)')} AS tasso_annullamento
FROM fact_requests GROUP BY 1""")

CROSS_ZONE_REQUESTS_SQL = _sql("""SELECT zona, zona_operativa, count(*) AS righe,
  CASE WHEN zona IS NOT NULL AND zona_operativa IS NOT NULL THEN zona = zona_operativa END
    AS stessa_zona
FROM star GROUP BY 1, 2""")

STATUS_BREAKDOWN_SQL = _sql(f"""SELECT stato, count(*) AS righe,
  {_r('100 * count(*)', '(SELECT count(*) FROM fact_requests)')} AS quota_percentuale,
  {_m('sum(CAST(importo AS DECIMAL(38,6)))')} AS importo
FROM fact_requests GROUP BY 1""")

WEEKDAY_HOUR_HEATMAP_SQL = _sql(f"""SELECT giorno_settimana, ora, count(*) AS righe,
  {_m(_REV)} AS incasso FROM star WHERE tempo_id IS NOT NULL GROUP BY 1, 2""")

AMOUNT_OUTLIERS_SQL = _sql("""SELECT richiesta_id, importo, lo AS limite_basso, hi AS limite_alto
FROM fact_requests, (SELECT q1 - 3 * (q3 - q1) AS lo, q3 + 3 * (q3 - q1) AS hi FROM (
  SELECT quantile_cont(importo, 0.25) AS q1, quantile_cont(importo, 0.75) AS q3
  FROM fact_requests WHERE stato = 'Completata'))
WHERE stato = 'Completata' AND (importo < lo OR importo > hi)""")


def supplier_zone_coverage(star: DataFrame) -> DataFrame:
    """Per service category and supplier zone, the requests served for customers of other zones.

    ``fuori_zona`` counts requests whose customer zone is known and differs
    from the supplier's operating zone; a high share points at zones that
    need local suppliers of that category.
    """
    outside = (F.col("zona").isNotNull() & F.col("zona_operativa").isNotNull()
               & (F.col("zona") != F.col("zona_operativa")))
    per = star.groupBy("categoria_servizio", "zona_operativa").agg(
        F.count(F.lit(1)).alias("righe"), F.count(F.when(outside, F.lit(1))).alias("fuori_zona"))
    return per.select("categoria_servizio", "zona_operativa", "righe", "fuori_zona",
                      rounded_ratio(F.col("fuori_zona") * 100, F.col("righe"))
                      .alias("quota_fuori_zona"))


SUPPLIER_ZONE_COVERAGE_SQL = _sql(f"""SELECT categoria_servizio, zona_operativa, count(*) AS righe,
  count(*) FILTER (WHERE zona IS NOT NULL AND zona_operativa IS NOT NULL AND zona <> zona_operativa)
    AS fuori_zona,
  {_r("100 * count(*) FILTER (WHERE zona IS NOT NULL AND zona_operativa IS NOT NULL AND zona <> zona_operativa)", 'count(*)')}
    AS quota_fuori_zona
FROM star GROUP BY 1, 2""")
