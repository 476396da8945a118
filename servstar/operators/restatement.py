"""What was known when: figures as they stood at the end of each past day or month.

Records arrive late and replace earlier ones. Instead of rebuilding the fact
for every past date, each request is reduced to its last record per arrival
period; a change from one period to the next adds to and takes from the figures
of that period, and running sums give the state at each end. The work grows
with the records, not with records times dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money
from servstar.functions.time import parse_request_time
from servstar.operators.fact import fact_from_current
from servstar.operators.kpis import is_completed
from servstar.operators.sqltext import as_money_sql, money_sql, parsed_time_sql
from servstar.operators.versions import RECORD_COLUMNS, VERSION_ORDER_DESC_SQL, VERSION_TIE_BREAK, keep_last


def _changes(richieste: DataFrame, unit: str, state) -> DataFrame:
    """(periodo, _now, _before): each request's ``state`` after every period in which it had records.

    ``state`` maps fact rows to a column. A request has one row per period at
    most, so no window holds more rows than there are periods.
    """
    records = richieste.select(*RECORD_COLUMNS).where("ricevuto_il IS NOT NULL").withColumn(
        "periodo", F.to_date(F.date_trunc(unit, "ricevuto_il")))
    last = keep_last(records, ["richiesta_id", "periodo"], ["ricevuto_il"], VERSION_TIE_BREAK)
    earlier = Window.partitionBy("richiesta_id").orderBy("periodo")
    return fact_from_current(last, "periodo").select("richiesta_id", "periodo", state.alias("_now")).withColumn("_before", F.lag("_now").over(earlier))


def open_requests_by_day(richieste: DataFrame) -> DataFrame:
    """Requests in progress at the end of each arrival day, those that came in and went out, and their amount.

    A request is in progress while its current record says exactly ``In Corso``.
    Every calendar day from the first to the last arrival has a row.
    """
    changes = _changes(richieste, "day", F.when(F.col("stato") == "In Corso", as_money(F.col("importo"))))
    amount = lambda column: F.coalesce(column, F.lit(0))
    daily = changes.groupBy(F.col("periodo").alias("_day")).agg(
        F.count(F.when(F.expr("_now IS NOT NULL AND _before IS NULL"), 1)).alias("entrate"),
        F.count(F.when(F.expr("_now IS NULL AND _before IS NOT NULL"), 1)).alias("uscite"),
        F.sum(amount(F.col("_now")) - amount(F.col("_before"))).alias("_amount"))
    ends = richieste.agg(F.to_date(F.min("ricevuto_il")).alias("a"), F.to_date(F.max("ricevuto_il")).alias("b"))
    days = ends.select(F.explode(F.sequence("a", "b")).alias("giorno_data"))
    # One row per calendar day.
    so_far = Window.orderBy("giorno_data").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(daily, F.col("giorno_data") == F.col("_day"), "left").fillna(0, ["entrate", "uscite"])
    return joined.select(
        "giorno_data", F.sum(F.col("entrate") - F.col("uscite")).over(so_far).alias("aperte"), "entrate", "uscite",
        round_money(F.coalesce(F.sum("_amount").over(so_far), F.lit(0))).alias("importo_aperto"))


def revenue_restatement_by_month(richieste: DataFrame) -> DataFrame:
    """Completed revenue per request month as known at the end of each later month, and what that month changed."""
    month = F.to_date(F.date_trunc("month", "istante"))
    changes = _changes(richieste, "month", F.when(
        is_completed() & F.col("istante").isNotNull(),
        F.struct(month.alias("mese"), as_money(F.col("importo")).alias("importo"))))
    moved = changes.select("periodo", F.inline(F.array(
        F.struct(F.col("_now.mese").alias("mese"), F.col("_now.importo").alias("importo")),
        F.struct(F.col("_before.mese").alias("mese"), (-F.col("_before.importo")).alias("importo"))))).where("mese IS NOT NULL")
    # What was known before a request month began counts from its first month on.
    monthly = moved.groupBy(F.col("mese").alias("_m"), F.greatest("mese", "periodo").alias("_k")).agg(F.sum("importo").alias("_change"))
    last = richieste.agg(F.to_date(F.date_trunc("month", F.max("ricevuto_il"))).alias("_last"))
    months = (richieste.select(parse_request_time(F.col("data_ora")).alias("istante")).where("istante IS NOT NULL")
              .select(month.alias("mese_richiesta")).distinct())
    # ``last`` is a single row.
    grid = months.join(F.broadcast(last), F.col("mese_richiesta") <= F.col("_last")).select(
        "mese_richiesta", F.explode(F.expr("sequence(mese_richiesta, _last, interval 1 month)")).alias("mese_noto"))
    known = grid.join(monthly, (F.col("mese_richiesta") == F.col("_m")) & (F.col("mese_noto") == F.col("_k")), "left")
    change = F.coalesce("_change", F.lit(0))
    so_far = Window.partitionBy("mese_richiesta").orderBy("mese_noto")
    return known.select(
        "mese_richiesta", "mese_noto", round_money(F.sum(change).over(so_far)).alias("incasso"),
        F.when(F.col("mese_noto") > F.col("mese_richiesta"), round_money(change)).alias("variazione"))


# Reference SQL (DuckDB, over the raw table ``richieste``): the fact is rebuilt for every past date.

def _known_sql(unit: str) -> str:
    return f"""periods AS (
  SELECT CAST(unnest(generate_series(date_trunc('{unit}', min(ricevuto_il))::TIMESTAMP, max(ricevuto_il)::TIMESTAMP,
                                     INTERVAL 1 {unit})) AS DATE) AS p FROM richieste),
known AS (
  SELECT p, stato, {parsed_time_sql('data_ora')} AS istante,
         {as_money_sql('CASE WHEN importo IS NULL OR isnan(importo) THEN 0.0 ELSE importo END')} AS importo, richiesta_id
  FROM (SELECT p, r.*, row_number() OVER (PARTITION BY p, richiesta_id ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
        FROM periods JOIN richieste r ON r.ricevuto_il < p + INTERVAL 1 {unit}) WHERE rn = 1)"""


OPEN_REQUESTS_BY_DAY_SQL = f"""WITH {_known_sql('day')},
opened AS (SELECT * FROM known WHERE stato = 'In Corso'),
moves AS (
  SELECT coalesce(a.p, b.p + 1) AS p, count(*) FILTER (WHERE b.p IS NULL) AS entrate,
         count(*) FILTER (WHERE a.p IS NULL) AS uscite
  FROM opened a FULL JOIN opened b ON a.richiesta_id = b.richiesta_id AND a.p = b.p + 1 GROUP BY 1),
totals AS (SELECT p, count(*) AS n, sum(importo) AS importo FROM opened GROUP BY p)
SELECT p AS giorno_data, coalesce(n, 0) AS aperte, coalesce(entrate, 0) AS entrate, coalesce(uscite, 0) AS uscite,
       coalesce({money_sql('importo')}, 0.0) AS importo_aperto
FROM periods LEFT JOIN totals USING (p) LEFT JOIN moves USING (p)"""

REVENUE_RESTATEMENT_BY_MONTH_SQL = f"""WITH {_known_sql('month')},
months AS (SELECT DISTINCT CAST(date_trunc('month', {parsed_time_sql('data_ora')}) AS DATE) AS m FROM richieste),
grid AS (
  SELECT m, CAST(unnest(generate_series(m::TIMESTAMP, (SELECT max(p) FROM periods)::TIMESTAMP, INTERVAL 1 month)) AS DATE) AS p
  FROM months WHERE m IS NOT NULL),
totals AS (SELECT CAST(date_trunc('month', istante) AS DATE) AS m, p, sum(importo) AS importo
           FROM known WHERE stato = 'Completata' GROUP BY 1, 2),
filled AS (SELECT m, p, coalesce(importo, 0) AS importo FROM grid LEFT JOIN totals USING (m, p))
SELECT m AS mese_richiesta, p AS mese_noto, {money_sql('importo')} AS incasso,
       {money_sql('importo - lag(importo) OVER (PARTITION BY m ORDER BY p)')} AS variazione FROM filled"""
