"""What customers do next, and when demand changes: reports on booking patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money
from servstar.functions.time import key_date
from servstar.operators.dimensions import STAR_CTE_SQL
from servstar.operators.fact import FACT_CTE_SQL
from servstar.operators.kpis import COMPLETED
from servstar.operators.sqltext import as_money_sql, money_sql
from servstar.operators.windows import neighbour_in_group

CANCELLED = "Annullata"
#: Strengths closer than this count as equal.
STRENGTH_STEP = 0.000001


def rebooking_after_cancellation(star: DataFrame) -> DataFrame:
    """Per supplier, what follows its cancelled requests: the same supplier again, another one, or nothing.

    What follows is the customer's next request for the same service category, by request
    time and id, whatever became of it. ``incasso_altrove`` is what other suppliers earned
    from those requests. Takes star rows with ``istante``; rows without a customer, a category
    or a time are left out. A customer's requests are ordered within days, and days are put in
    sequence by one row each, so no task holds all requests of a hot customer.
    """
    timed = star.where("cliente_id IS NOT NULL AND categoria_servizio IS NOT NULL AND istante IS NOT NULL").select(
        F.struct("cliente_id", "categoria_servizio").alias("gruppo"), "istante", "richiesta_id", "fornitore_id", "stato", "importo")
    next_one = neighbour_in_group(timed, "gruppo", ["istante", "richiesta_id"], F.to_date("istante"),
                                  ["richiesta_id", "fornitore_id", "stato", "importo"], "seguito", previous=False)
    follows = F.col("seguito.richiesta_id").isNotNull()
    same = F.col("seguito.fornitore_id").eqNullSafe(F.col("fornitore_id"))
    elsewhere = F.when(follows & ~same & (F.col("seguito.stato") == COMPLETED), as_money(F.col("seguito.importo")))
    return next_one.where(F.col("stato") == CANCELLED).groupBy("fornitore_id").agg(
        F.count(F.lit(1)).alias("annullate"), F.count_if(follows & same).alias("stesso_fornitore"),
        F.count_if(follows & ~same).alias("altro_fornitore"), F.count_if(~follows).alias("senza_seguito"),
        F.coalesce(round_money(F.sum(elsewhere)), F.lit(0.0)).alias("incasso_altrove"))


def _log_rate(n: Column, days: Column) -> Column:
    return F.when(n == 0, 0.0).otherwise(n * F.ln(n / days))


def supplier_demand_shifts(facts: DataFrame) -> DataFrame:
    """The date on which each supplier's daily requests changed their level most, and how clearly.

    The strength compares two constant daily rates, before and from the date on, with a single
    one (a likelihood ratio for counts). The period runs from the first to the last date of all
    requests. The earliest of equally strong dates counts, and a supplier without any change has
    no row. Requests are counted per supplier and date first: one row for each date, at most.
    """
    daily = facts.where(F.col("tempo_id").isNotNull()).groupBy("fornitore_id", key_date(F.col("tempo_id")).alias("giorno")).agg(
        F.count(F.lit(1)).alias("richieste"))
    period = F.broadcast(daily.agg(F.min("giorno").alias("inizio"), F.max("giorno").alias("fine")))  # one row
    one, supplier = Window.partitionBy("fornitore_id").orderBy("giorno"), Window.partitionBy("fornitore_id")
    counted = daily.crossJoin(period).select(
        "*", F.sum("richieste").over(one).alias("fino"), F.sum("richieste").over(supplier).alias("n"),
        F.lag("giorno").over(one).alias("prima"), F.lead("giorno").over(one).isNull().alias("ultimo"))
    # up to each date with requests all splits have the same two counts
    since = F.date_add(F.coalesce("prima", "inizio"), 1)
    splits = counted.select("fornitore_id", "inizio", "fine", "n", F.inline(F.array(
        F.struct(F.when(since <= F.col("giorno"), F.sequence(since, F.greatest(since, "giorno"))).alias("giorni"),
                 (F.col("fino") - F.col("richieste")).alias("n1")),
        F.struct(F.when(F.col("ultimo") & (F.col("giorno") < F.col("fine")),
                        F.sequence(F.date_add("giorno", 1), F.greatest(F.date_add("giorno", 1), "fine"))).alias("giorni"),
                 F.col("fino").alias("n1")))))
    splits = splits.select("*", F.explode("giorni").alias("giorno_cambio"))
    first, total = F.datediff("giorno_cambio", "inizio"), F.datediff("fine", "inizio") + 1
    rest, n1, n = total - first, F.col("n1"), F.col("n")
    strength = 2 * (_log_rate(n1, first) + _log_rate(n - n1, rest) - _log_rate(n, total))
    rated = splits.select("fornitore_id", "giorno_cambio", (n1 / first).alias("media_prima"), ((n - n1) / rest).alias("media_dopo"),
                          strength.alias("forza")).withColumn("_massima", F.max("forza").over(supplier))
    best = rated.where((F.col("_massima") >= STRENGTH_STEP) & (F.col("forza") >= F.col("_massima") - STRENGTH_STEP))
    return best.groupBy("fornitore_id").agg(F.min(F.struct("giorno_cambio", "media_prima", "media_dopo", "forza")).alias("_primo")).select(
        "fornitore_id", "_primo.*")


# Reference SQL (DuckDB, over the raw tables) stating the same results.

REBOOKING_AFTER_CANCELLATION_SQL = f"""WITH {STAR_CTE_SQL},
ordered AS (
  SELECT *, lead(richiesta_id) OVER w AS r2, lead(fornitore_id) OVER w AS f2, lead(stato) OVER w AS s2, lead(importo) OVER w AS i2
  FROM star WHERE cliente_id IS NOT NULL AND categoria_servizio IS NOT NULL AND istante IS NOT NULL
  WINDOW w AS (PARTITION BY cliente_id, categoria_servizio ORDER BY istante, richiesta_id))
SELECT fornitore_id, count(*) AS annullate,
       count(*) FILTER (WHERE r2 IS NOT NULL AND f2 = fornitore_id) AS stesso_fornitore,
       count(*) FILTER (WHERE r2 IS NOT NULL AND f2 != fornitore_id) AS altro_fornitore,
       count(*) FILTER (WHERE r2 IS NULL) AS senza_seguito,
       coalesce({money_sql(f"sum(CASE WHEN f2 != fornitore_id AND s2 = 'Completata' THEN {as_money_sql('i2')} END)")}, 0.0) AS incasso_altrove
FROM ordered WHERE stato = 'Annullata' GROUP BY fornitore_id"""

SUPPLIER_DEMAND_SHIFTS_SQL = f"""WITH {FACT_CTE_SQL},
daily AS (SELECT fornitore_id, CAST(strptime(substr(tempo_id, 1, 8), '%Y%m%d') AS DATE) AS giorno, count(*) AS n
          FROM fact_requests WHERE tempo_id IS NOT NULL GROUP BY ALL),
period AS (SELECT min(giorno) AS inizio, max(giorno) AS fine FROM daily),
splits AS (SELECT CAST(unnest(range(inizio + 1, fine + 1, INTERVAL 1 DAY)) AS DATE) AS g, inizio, fine FROM period),
counted AS (
  SELECT fornitore_id, g, g - inizio AS d1, fine - g + 1 AS d2, coalesce(sum(n) FILTER (WHERE giorno < g), 0) AS n1,
         coalesce(sum(n) FILTER (WHERE giorno >= g), 0) AS n2
  FROM daily CROSS JOIN splits GROUP BY ALL),
rated AS (
  SELECT *, 2 * ((CASE WHEN n1 = 0 THEN 0 ELSE n1 * ln(n1 / d1) END) + (CASE WHEN n2 = 0 THEN 0 ELSE n2 * ln(n2 / d2) END)
                 - (n1 + n2) * ln((n1 + n2) / (d1 + d2))) AS forza FROM counted),
best AS (SELECT *, max(forza) OVER (PARTITION BY fornitore_id) AS massima FROM rated)
SELECT fornitore_id, g AS giorno_cambio, n1 / d1 AS media_prima, n2 / d2 AS media_dopo, forza
FROM best WHERE massima >= 0.000001 AND forza >= massima - 0.000001
QUALIFY row_number() OVER (PARTITION BY fornitore_id ORDER BY g) = 1"""
