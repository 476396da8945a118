"""How many services run at the same time.

Every start adds one and every end takes one away; the running sum of these steps is the
number of services at any instant. Steps are added up per instant first, so a day of a
zone has at most one row per instant. Running sums stay inside one day, and what a day
carries over from earlier ones comes from a table with one row per zone and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.functions.time import zoneless_micros
from servstar.operators.kpis import is_completed
from servstar.operators.staff import _as_of_sql, attach_operator_as_of


def running_services(services: DataFrame, group: str) -> DataFrame:
    """Periods (``dal``, ``al``; end exclusive) with a constant number of services (``attivi``, at least 1), per ``group``.

    ``services`` has ``inizio`` and ``fine``; one that ends as another starts does not overlap it. NULL is a group.
    """
    steps = services.select(F.col(group).alias("gruppo"), F.inline(F.array(
        F.struct(F.col("inizio").alias("dal"), F.lit(1).alias("passo")), F.struct(F.col("fine").alias("dal"), F.lit(-1).alias("passo")))))
    steps = steps.groupBy("gruppo", "dal").agg(F.sum("passo").alias("passo")).where("passo != 0")
    steps = steps.withColumn("giorno", F.to_date("dal"))
    across = Window.partitionBy("gruppo").orderBy("giorno")
    days = steps.groupBy("gruppo", "giorno").agg(F.sum("passo").alias("saldo"), F.min("dal").alias("primo")).select(
        F.col("gruppo").alias("_gruppo"), F.col("giorno").alias("_giorno"), F.lead("primo").over(across).alias("prossimo"),
        (F.sum("saldo").over(across) - F.col("saldo")).alias("riporto"))
    inside = Window.partitionBy("gruppo", "giorno").orderBy("dal")
    levels = steps.select("*", F.sum("passo").over(inside).alias("somma"), F.lead("dal").over(inside).alias("al"))
    same = F.col("gruppo").eqNullSafe(F.col("_gruppo")) & (F.col("giorno") == F.col("_giorno"))
    return levels.join(days, same).select(
        F.col("gruppo").alias(group), "dal", F.coalesce("al", "prossimo").alias("al"),
        (F.col("riporto") + F.col("somma")).alias("attivi")).where("attivi > 0")


def peak_services_by_zone(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Per operator zone and date, the most services running at one instant, and the first such instant.

    A service is a completed request with a time and a duration above 0, in the zone its
    operator had at the start. It counts on every date that it touches.
    """
    served = facts.where(is_completed() & (F.col("tempo_erogazione_minuti") > 0) & F.col("istante").isNotNull())
    seconds = (F.col("tempo_erogazione_minuti") * 60).cast("decimal(18, 6)")
    services = attach_operator_as_of(served, periods).select(
        "zona_competenza", F.col("istante").alias("inizio"), (F.col("istante") + F.make_dt_interval(secs=seconds)).alias("fine"))
    dates = F.sequence(F.to_date("dal"), F.to_date(F.expr("al - INTERVAL '0.000001' SECOND")))
    daily = running_services(services, "zona_competenza").select("*", F.explode(dates).alias("giorno_data"))
    begin = F.greatest("dal", F.col("giorno_data").cast("timestamp_ntz"))
    peak = F.max(F.struct("attivi", (-zoneless_micros(begin)).alias("_prima"), begin.alias("inizio"))).alias("_picco")
    return daily.groupBy("zona_competenza", "giorno_data").agg(peak).select(
        "zona_competenza", "giorno_data", F.col("_picco.attivi").alias("picco"), F.col("_picco.inizio").alias("inizio_picco"))


# Reference SQL (DuckDB, over the raw tables): services counted at every start and every midnight.
PEAK_SERVICES_BY_ZONE_SQL = _as_of_sql("""SELECT zona_competenza, giorno_data, max(attivi) AS picco,
  min(istante) FILTER (WHERE attivi = massimo) AS inizio_picco
FROM (
  SELECT *, max(attivi) OVER (PARTITION BY zona_competenza, giorno_data) AS massimo FROM (
    SELECT p.zona AS zona_competenza, CAST(p.istante AS DATE) AS giorno_data, p.istante, count(*) AS attivi
    FROM (SELECT DISTINCT zona, istante FROM (
            SELECT zona, inizio AS istante FROM services
            UNION ALL SELECT zona, CAST(unnest(range(CAST(inizio AS DATE) + 1, fine, INTERVAL 1 DAY)) AS TIMESTAMP) FROM services)) p
    JOIN services s ON s.zona IS NOT DISTINCT FROM p.zona AND s.inizio <= p.istante AND s.fine > p.istante
    GROUP BY ALL))
GROUP BY ALL""").replace("SELECT zona_competenza, giorno_data, max(attivi)", """, services AS (
  SELECT zona_as_of AS zona, istante AS inizio, istante + tempo_erogazione_minuti * INTERVAL 1 MINUTE AS fine
  FROM as_of WHERE istante IS NOT NULL AND stato = 'Completata' AND tempo_erogazione_minuti > 0)
SELECT zona_competenza, giorno_data, max(attivi)""", 1)
