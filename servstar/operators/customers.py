"""Customer analytics over current requests and the fact.

Inputs are the fact rows with ``istante`` (the parsed request time, see
:func:`servstar.operators.fact.fact_with_time`). Everything aggregates per
customer first, so the account holding a large share of all requests is
reduced on the map side before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money, rounded_ratio
from servstar.functions.time import key_date, whole_minutes_between
from servstar.operators.dimensions import dimension_lookup
from servstar.operators.kpis import completed_amount, is_completed, kpi_by_attributes
from servstar.operators.windows import previous_in_group


def timed_requests(facts: DataFrame) -> DataFrame:
    """Requests with a customer and a parsable request time."""
    return facts.where(F.col("cliente_id").isNotNull() & F.col("istante").isNotNull())


def customer_activity_span(facts: DataFrame) -> DataFrame:
    """First and last request time per customer and the calendar days between them."""
    per = timed_requests(facts).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("richieste"),
        F.min("istante").alias("prima_richiesta"), F.max("istante").alias("ultima_richiesta"))
    return per.select("*", F.datediff(F.to_date("ultima_richiesta"), F.to_date("prima_richiesta"))
                      .alias("giorni_attivita"))


def customer_request_gaps(facts: DataFrame) -> DataFrame:
    """Whole minutes since the same customer's previous request, for every request.

    Order is request time, then request id; the first request has NULL.
    Each customer is split into hourly buckets, so a hot account is spread
    over many tasks.
    """
    reqs = timed_requests(facts).select("richiesta_id", "cliente_id", "istante", "tempo_id")
    prev = previous_in_group(reqs, "cliente_id", "istante", "richiesta_id", F.col("tempo_id"))
    return prev.select("richiesta_id", "cliente_id", F.col("istante").alias("data_ora"),
                       whole_minutes_between(F.col("_previous"), F.col("istante"))
                       .alias("minuti_dal_precedente"))


def repeat_within_30_days(facts: DataFrame, days: int = 30) -> DataFrame:
    """Share of customers with another request within ``days`` × 24 hours of their first.

    Requests are first counted per (customer, request time), so the join
    with each customer's first time handles one row per distinct time
    rather than every request of a hot account.
    """
    per_time = (timed_requests(facts).groupBy("cliente_id", "istante")
                .agg(F.count(F.lit(1)).alias("_n")))
    firsts = per_time.groupBy("cliente_id").agg(F.min("istante").alias("_first"))
    horizon = F.col("_first") + F.make_dt_interval(F.lit(days), F.lit(0))
    per = (per_time.join(firsts, "cliente_id")
           .groupBy("cliente_id")
           .agg(F.sum(F.when(F.col("istante") <= horizon, F.col("_n"))).alias("_within")))
    totals = per.agg(F.count(F.lit(1)).alias("clienti"),
                     F.count(F.when(F.col("_within") >= 2, F.lit(1))).alias("ritornati"))
    return totals.select("clienti", "ritornati",
                         rounded_ratio(F.col("ritornati") * 100, F.col("clienti")).alias("percentuale"))


def _month_index(col) -> F.Column:
    return F.year(col) * 12 + F.month(col)


def signup_cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per sign-up month, the share of its customers active k months later.

    ``customers`` are resolved customer rows (one per key).
    """
    cohorts = (customers.where(F.col("data_iscrizione").isNotNull())
               .select("cliente_id", F.trunc("data_iscrizione", "month").alias("coorte")))
    sizes = cohorts.groupBy("coorte").agg(F.count(F.lit(1)).alias("clienti_coorte"))
    active = (timed_requests(facts)
              .select("cliente_id", F.trunc(F.to_date("istante"), "month").alias("_mese"))
              .distinct())
    offsets = (active.join(cohorts, "cliente_id")
               .select("coorte", (_month_index(F.col("_mese")) - _month_index(F.col("coorte")))
                       .cast("int").alias("mese_offset"))
               .where(F.col("mese_offset") >= 0))
    per = offsets.groupBy("coorte", "mese_offset").agg(F.count(F.lit(1)).alias("clienti_attivi"))
    return (per.join(sizes, "coorte")
            .select("coorte", "mese_offset", "clienti_coorte", "clienti_attivi",
                    rounded_ratio(F.col("clienti_attivi") * 100, F.col("clienti_coorte"))
                    .alias("percentuale")))


def customer_value(facts: DataFrame) -> DataFrame:
    """Requests, completed requests, completed revenue, average ticket and last date."""
    per = facts.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("richieste"),
        F.count(F.when(is_completed(), F.lit(1))).alias("completate"),
        F.coalesce(F.sum(completed_amount()), as_money(F.lit(0.0))).alias("_rev"),
        F.max(key_date(F.col("tempo_id"))).alias("ultima_data"))
    return per.select("cliente_id", "richieste", "completate",
                      round_money(F.col("_rev")).alias("incasso"),
                      rounded_ratio(F.col("_rev"), F.col("completate")).alias("valore_medio"),
                      "ultima_data")


def monthly_new_vs_returning_customers(facts: DataFrame) -> DataFrame:
    """Active customers per month, split into first-time and returning."""
    months = (timed_requests(facts)
              .select("cliente_id", F.year("istante").alias("anno"), F.month("istante").alias("mese"))
              .distinct())
    # one row per active (customer, month): a customer's window is bounded by its months
    first = F.min(F.col("anno") * 12 + F.col("mese")).over(Window.partitionBy("cliente_id"))
    flagged = months.withColumn("_new", (F.col("anno") * 12 + F.col("mese")) == first)
    per = flagged.groupBy("anno", "mese").agg(F.count(F.lit(1)).alias("attivi"),
                                              F.count(F.when(F.col("_new"), F.lit(1))).alias("nuovi"))
    return per.select("anno", "mese", "attivi", "nuovi",
                      (F.col("attivi") - F.col("nuovi")).alias("di_ritorno"))


def requests_before_signup(star: DataFrame) -> DataFrame:
    """Requests dated before their customer's sign-up date, with the days between."""
    day = key_date(F.col("tempo_id"))
    return (star.where(F.col("tempo_id").isNotNull() & F.col("data_iscrizione").isNotNull()
                       & (day < F.col("data_iscrizione")))
            .select("richiesta_id", "cliente_id", day.alias("giorno_richiesta"), "data_iscrizione",
                    F.datediff(F.col("data_iscrizione"), day).alias("giorni_prima")))


def top_customers_by_revenue(facts: DataFrame, clienti: DataFrame, per_zone: int = 5) -> DataFrame:
    """The ``per_zone`` customers with the highest completed revenue in each zone.

    Ties go to the lower customer id. Revenue is added up per customer before the
    join, so a hot customer reaches it as one row. The rank filter is planned as a
    per-partition limit before the shuffle, so each zone sends only its
    local leaders across the network.
    """
    per = facts.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.coalesce(F.sum(completed_amount()), as_money(F.lit(0.0))).alias("_rev"))
    per = dimension_lookup(per, clienti, "clienti")
    w = Window.partitionBy("zona").orderBy(F.col("_rev").desc(), F.col("cliente_id").asc())
    ranked = per.withColumn("posizione", F.row_number().over(w)).where(F.col("posizione") <= per_zone)
    return ranked.select("zona", F.col("posizione").cast("int"), "cliente_id",
                         round_money(F.col("_rev")).alias("incasso"))


# Reference SQL (DuckDB, over the raw tables) stating the same results.

def _sql(body: str) -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    return f"WITH {STAR_CTE_SQL},\ntimed AS (SELECT * FROM fact_time WHERE cliente_id IS NOT NULL " \
           f"AND istante IS NOT NULL)\n{body}"


def _sql_money(expr: str) -> str:
    from servstar.operators.sqltext import money_sql
    return money_sql(expr)


def _sql_ratio(num: str, den: str) -> str:
    from servstar.operators.sqltext import ratio_sql
    return ratio_sql(num, den)


_COMPLETED_SQL = "CASE WHEN stato = 'Completata' THEN CAST(importo AS DECIMAL(38,6)) END"

CUSTOMER_ACTIVITY_SPAN_SQL = _sql("""SELECT cliente_id, count(*) AS richieste,
  min(istante) AS prima_richiesta, max(istante) AS ultima_richiesta,
  CAST(date_diff('day', CAST(min(istante) AS DATE), CAST(max(istante) AS DATE)) AS INTEGER)
    AS giorni_attivita
FROM timed GROUP BY cliente_id""")

CUSTOMER_REQUEST_GAPS_SQL = _sql("""SELECT richiesta_id, cliente_id, istante AS data_ora,
  (epoch_us(istante) - epoch_us(lag(istante) OVER (PARTITION BY cliente_id
     ORDER BY istante, richiesta_id))) // 60000000 AS minuti_dal_precedente
FROM timed""")

REPEAT_WITHIN_30_DAYS_SQL = _sql(f"""SELECT clienti, ritornati, {_sql_ratio('100 * ritornati', 'clienti')}
  AS percentuale FROM (
  SELECT count(*) AS clienti, count(*) FILTER (WHERE within >= 2) AS ritornati FROM (
    SELECT t.cliente_id, count(*) FILTER (WHERE t.istante <= f.first + INTERVAL 720 HOUR) AS within
    FROM timed t JOIN (SELECT cliente_id, min(istante) AS first FROM timed GROUP BY 1) f
      USING (cliente_id) GROUP BY t.cliente_id))""")

SIGNUP_COHORT_RETENTION_SQL = _sql(f"""SELECT coorte, mese_offset, clienti_coorte, clienti_attivi,
  {_sql_ratio('100 * clienti_attivi', 'clienti_coorte')} AS percentuale FROM (
  SELECT c.coorte, CAST((year(a.mese) * 12 + month(a.mese)) - (year(c.coorte) * 12 + month(c.coorte))
         AS INTEGER) AS mese_offset, count(*) AS clienti_attivi
  FROM (SELECT DISTINCT cliente_id, CAST(date_trunc('month', istante) AS DATE) AS mese FROM timed) a
  JOIN (SELECT cliente_id, CAST(date_trunc('month', data_iscrizione) AS DATE) AS coorte
        FROM res_clienti WHERE data_iscrizione IS NOT NULL) c USING (cliente_id)
  GROUP BY 1, 2 HAVING mese_offset >= 0) JOIN (
  SELECT CAST(date_trunc('month', data_iscrizione) AS DATE) AS coorte, count(*) AS clienti_coorte
  FROM res_clienti WHERE data_iscrizione IS NOT NULL GROUP BY 1) USING (coorte)""")

CUSTOMER_VALUE_SQL = _sql(f"""SELECT cliente_id, count(*) AS richieste,
  count(*) FILTER (WHERE stato = 'Completata') AS completate,
  {_sql_money(f'coalesce(sum({_COMPLETED_SQL}), 0)')} AS incasso,
  {_sql_ratio(f'coalesce(sum({_COMPLETED_SQL}), 0)', "count(*) FILTER (WHERE stato = 'Completata')")}
    AS valore_medio,
  max(make_date(anno, mese, giorno)) AS ultima_data
FROM star WHERE cliente_id IS NOT NULL GROUP BY cliente_id""")

MONTHLY_NEW_VS_RETURNING_CUSTOMERS_SQL = _sql("""SELECT anno, mese, count(*) AS attivi,
  count(*) FILTER (WHERE anno * 12 + mese = first) AS nuovi,
  count(*) - count(*) FILTER (WHERE anno * 12 + mese = first) AS di_ritorno
FROM (SELECT *, min(anno * 12 + mese) OVER (PARTITION BY cliente_id) AS first FROM (
  SELECT DISTINCT cliente_id, CAST(year(istante) AS INTEGER) AS anno,
         CAST(month(istante) AS INTEGER) AS mese FROM timed))
GROUP BY anno, mese""")

REQUESTS_BEFORE_SIGNUP_SQL = _sql("""SELECT richiesta_id, cliente_id,
  make_date(anno, mese, giorno) AS giorno_richiesta, data_iscrizione,
  CAST(date_diff('day', make_date(anno, mese, giorno), data_iscrizione) AS INTEGER) AS giorni_prima
FROM star WHERE tempo_id IS NOT NULL AND data_iscrizione IS NOT NULL
  AND make_date(anno, mese, giorno) < data_iscrizione""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _sql(f"""SELECT zona, posizione, cliente_id,
  {_sql_money('rev')} AS incasso FROM (
  SELECT zona, cliente_id, rev, CAST(row_number() OVER (PARTITION BY zona
         ORDER BY rev DESC, cliente_id ASC) AS INTEGER) AS posizione FROM (
    SELECT zona, cliente_id, coalesce(sum({_COMPLETED_SQL}), 0) AS rev
    FROM star WHERE cliente_id IS NOT NULL GROUP BY zona, cliente_id))
WHERE posizione <= 5""")


def kpi_by_signup_cohort(facts: DataFrame, clienti: DataFrame) -> DataFrame:
    """The four KPIs per customer sign-up month (``coorte``, NULL when unknown).

    Shows whether customers who joined recently spend and return like older
    ones; retention is counted within each cohort.
    """
    months = clienti.withColumn("data_iscrizione", F.trunc("data_iscrizione", "month"))
    return kpi_by_attributes(facts, {"clienti": months}, ["data_iscrizione"]).withColumnRenamed("data_iscrizione", "coorte")


def _cohort_sql() -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    from servstar.operators.kpis import kpi_select_sql
    return (f"WITH {STAR_CTE_SQL},\ncohort AS (SELECT *, CAST(date_trunc('month', data_iscrizione) "
            f"AS DATE) AS coorte FROM star)\n{kpi_select_sql('cohort', ['coorte'])}")


KPI_BY_SIGNUP_COHORT_SQL = _cohort_sql()
