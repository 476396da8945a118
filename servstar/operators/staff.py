"""Operator history: type-2 periods, point-in-time lookups and snapshot checks.

The history feed records each operator's zone and tier from a moment on.
Corrections for the same moment are resolved by recording time, repeated
states are folded, and each remaining state becomes a validity period. A
request is matched to the period in force at its time with an equi-join on
(operator, month) plus a range condition, so each request meets only the
few periods of its operator and month, whatever the number of requests of
one operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.operators.kpis import is_completed, kpi_slices
from servstar.operators.versions import keep_last
from servstar.operators.windows import neighbour_in_group


def operator_history_scd2(history: DataFrame) -> DataFrame:
    """One row per period with a constant zone and tier, with its validity range.

    Neighbouring states are found inside (operator, day) buckets and
    stitched across days, so an operator with a very long history is still
    spread over many tasks.
    """
    kept = keep_last(history, ["operatore_id", "valido_dal"], ["registrato_il"],
                     ["zona_competenza", "tipo_attivita"])
    day = F.to_date("valido_dal")
    with_prev = neighbour_in_group(kept, "operatore_id", ["valido_dal"], day,
                                   ["zona_competenza", "tipo_attivita"], "_prev")
    same = (F.col("zona_competenza").eqNullSafe(F.col("_prev.zona_competenza"))
            & F.col("tipo_attivita").eqNullSafe(F.col("_prev.tipo_attivita")))
    periods = with_prev.where(F.col("_prev").isNull() | ~same).select(
        "operatore_id", "zona_competenza", "tipo_attivita", "valido_dal")
    with_next = neighbour_in_group(periods, "operatore_id", ["valido_dal"], day,
                                   ["valido_dal"], "_next", previous=False)
    return with_next.select("operatore_id", "zona_competenza", "tipo_attivita", "valido_dal",
                            F.col("_next.valido_dal").alias("valido_al"),
                            F.col("_next").isNull().alias("corrente"))


def month_number(ts) -> F.Column:
    """Months since year 0 of a date or time."""
    return F.year(ts) * 12 + F.month(ts) - 1


def attach_operator_as_of(facts: DataFrame, periods: DataFrame,
                          attributes: Sequence[str] = ("zona_competenza", "tipo_attivita")) -> DataFrame:
    """Fact rows (with ``istante``) plus attributes of the operator's period at the request time.

    Rows without a time, without an operator, or before the operator's first
    period get NULL attributes; one output row per input row.
    """
    last_month = facts.select(F.max(month_number(F.col("istante")))).scalar()
    start = month_number(F.col("valido_dal"))
    end = F.coalesce(month_number(F.col("valido_al") - F.expr("INTERVAL 1 MICROSECOND")), last_month)
    spread = periods.select(
        F.col("operatore_id").alias("_op"), *attributes, "valido_dal", "valido_al",
        F.explode(F.sequence(start, F.greatest(start, end))).alias("_m"))
    keyed = facts.withColumn("_m", month_number(F.col("istante")))
    cond = ((keyed["operatore_id"] == spread["_op"]) & (keyed["_m"] == spread["_m"])
            & (spread["valido_dal"] <= keyed["istante"])
            & (spread["valido_al"].isNull() | (keyed["istante"] < spread["valido_al"])))
    joined = keyed.join(spread, cond, "left")
    return joined.select(*facts.columns, *attributes)


def requests_with_operator_as_of(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Each timed request with the operator's zone and tier valid at its time."""
    timed = facts.where(F.col("istante").isNotNull())
    return attach_operator_as_of(timed, periods).select(
        "richiesta_id", "operatore_id", F.col("istante").alias("data_ora"),
        "zona_competenza", "tipo_attivita")


def kpi_by_operator_zone_as_of(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """The four KPIs per operator zone as it was when each request was made."""
    return kpi_slices(attach_operator_as_of(facts, periods), ["zona_competenza"])


def operator_snapshot_drift(snapshot: DataFrame, periods: DataFrame) -> DataFrame:
    """Operators whose snapshot row disagrees with the current state of their history.

    ``snapshot`` is the resolved operator table (one row per key).
    """
    s = snapshot.select("operatore_id", F.col("zona_competenza").alias("zona_snapshot"),
                        F.col("tipo_attivita").alias("tipo_snapshot"), F.lit(True).alias("_s"))
    h = periods.where("corrente").select(
        "operatore_id", F.col("zona_competenza").alias("zona_storico"),
        F.col("tipo_attivita").alias("tipo_storico"), F.lit(True).alias("_h"))
    both = s.join(h, "operatore_id", "full_outer")
    esito = (F.when(F.col("_h").isNull(), "solo_snapshot").when(F.col("_s").isNull(), "solo_storico")
             .when(~(F.col("zona_snapshot").eqNullSafe(F.col("zona_storico"))
                     & F.col("tipo_snapshot").eqNullSafe(F.col("tipo_storico"))), "diverso"))
    return (both.select("operatore_id", esito.alias("esito"), "zona_snapshot", "zona_storico",
                        "tipo_snapshot", "tipo_storico").where(F.col("esito").isNotNull()))


def operator_rank_in_zone(facts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Rank every operator by completed requests within its zone (ties share a rank).

    The rank is 1 + the operators of the zone with more completed requests,
    computed from a table of one row per (zone, completed count), so no
    window ever holds all the operators of a zone.
    """
    done = (facts.where(is_completed() & F.col("operatore_id").isNotNull())
            .groupBy("operatore_id").agg(F.count(F.lit(1)).alias("_done")))
    ops = (snapshot.select("operatore_id", "zona_competenza")
           .join(done, "operatore_id", "left")
           .withColumn("completate", F.coalesce(F.col("_done"), F.lit(0)).cast("long")).drop("_done"))
    levels = ops.groupBy("zona_competenza", "completate").agg(F.count(F.lit(1)).alias("_k"))
    higher = Window.partitionBy("zona_competenza").orderBy(F.col("completate").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.col("zona_competenza").alias("_z"), F.col("completate").alias("_c"),
                           (F.coalesce(F.sum("_k").over(higher), F.lit(0)) + 1).alias("posizione"))
    cond = ops["zona_competenza"].eqNullSafe(levels["_z"]) & (ops["completate"] == levels["_c"])
    return ops.join(levels, cond).select("zona_competenza", "operatore_id", "completate",
                                         F.col("posizione").cast("int"))


# Reference SQL (DuckDB, over the raw tables) stating the same results.

SCD2_CTE_SQL = """kept AS (
  SELECT operatore_id, zona_competenza, tipo_attivita, valido_dal FROM (
    SELECT *, row_number() OVER (PARTITION BY operatore_id, valido_dal ORDER BY registrato_il DESC,
      zona_competenza DESC NULLS LAST, tipo_attivita DESC NULLS LAST) AS rn
    FROM variazioni_operatori) WHERE rn = 1),
changes AS (
  SELECT *, row_number() OVER w = 1
       OR zona_competenza IS DISTINCT FROM lag(zona_competenza) OVER w
       OR tipo_attivita IS DISTINCT FROM lag(tipo_attivita) OVER w AS change
  FROM kept WINDOW w AS (PARTITION BY operatore_id ORDER BY valido_dal)),
periods AS (
  SELECT operatore_id, zona_competenza, tipo_attivita, valido_dal,
         lead(valido_dal) OVER (PARTITION BY operatore_id ORDER BY valido_dal) AS valido_al
  FROM changes WHERE change)"""

OPERATOR_HISTORY_SCD2_SQL = f"""WITH {SCD2_CTE_SQL}
SELECT *, valido_al IS NULL AS corrente FROM periods"""


def _as_of_sql(body: str) -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    return f"""WITH {STAR_CTE_SQL}, {SCD2_CTE_SQL},
as_of AS (
  SELECT f.*, p.zona_competenza AS zona_as_of, p.tipo_attivita AS tipo_as_of
  FROM fact_time f LEFT JOIN periods p ON f.operatore_id = p.operatore_id
   AND p.valido_dal <= f.istante AND (p.valido_al IS NULL OR f.istante < p.valido_al))
{body}"""


REQUESTS_WITH_OPERATOR_AS_OF_SQL = _as_of_sql("""SELECT richiesta_id, operatore_id,
  istante AS data_ora, zona_as_of AS zona_competenza, tipo_as_of AS tipo_attivita
FROM as_of WHERE istante IS NOT NULL""")


def _kpi_zone_as_of_sql() -> str:
    from servstar.operators.kpis import kpi_select_sql
    return _as_of_sql(kpi_select_sql("(SELECT * EXCLUDE (zona_as_of), zona_as_of AS zona_competenza "
                                     "FROM as_of)", ["zona_competenza"]))


KPI_BY_OPERATOR_ZONE_AS_OF_SQL = _kpi_zone_as_of_sql()


def _drift_sql() -> str:
    from servstar.operators.dimensions import resolved_dimension_sql
    return f"""WITH {SCD2_CTE_SQL}, snap AS ({resolved_dimension_sql('operatori')}),
cur AS (SELECT * FROM periods WHERE valido_al IS NULL)
SELECT coalesce(s.operatore_id, h.operatore_id) AS operatore_id,
  CASE WHEN h.operatore_id IS NULL THEN 'solo_snapshot' WHEN s.operatore_id IS NULL THEN 'solo_storico'
       ELSE 'diverso' END AS esito,
  s.zona_competenza AS zona_snapshot, h.zona_competenza AS zona_storico,
  s.tipo_attivita AS tipo_snapshot, h.tipo_attivita AS tipo_storico
FROM snap s FULL OUTER JOIN cur h ON s.operatore_id = h.operatore_id
WHERE s.operatore_id IS NULL OR h.operatore_id IS NULL
   OR s.zona_competenza IS DISTINCT FROM h.zona_competenza
   OR s.tipo_attivita IS DISTINCT FROM h.tipo_attivita"""


OPERATOR_SNAPSHOT_DRIFT_SQL = _drift_sql()


def _rank_sql() -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    return f"""WITH {STAR_CTE_SQL},
ops AS (SELECT o.zona_competenza, o.operatore_id, CAST(coalesce(d.n, 0) AS BIGINT) AS completate
  FROM res_operatori o LEFT JOIN (SELECT operatore_id, count(*) AS n FROM fact_requests
    WHERE stato = 'Completata' GROUP BY 1) d USING (operatore_id))
SELECT zona_competenza, operatore_id, completate,
  CAST(rank() OVER (PARTITION BY zona_competenza ORDER BY completate DESC) AS INTEGER) AS posizione
FROM ops"""


OPERATOR_RANK_IN_ZONE_SQL = _rank_sql()


def operator_workload_by_hour(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Requests, completed requests and service minutes per operator, zone at the time and hour.

    The zone is the operator's zone when each request was made, so a
    transfer moves later work to the new zone; used to plan shifts.
    """
    timed = attach_operator_as_of(facts.where(F.col("istante").isNotNull()
                                              & F.col("operatore_id").isNotNull()), periods)
    valid = is_completed() & (F.col("tempo_erogazione_minuti") >= 0)
    per = timed.groupBy("operatore_id", "zona_competenza",
                        F.substring("tempo_id", 9, 2).cast("int").alias("ora")).agg(
        F.count(F.lit(1)).alias("richieste"),
        F.count(F.when(is_completed(), F.lit(1))).alias("completate"),
        F.coalesce(F.sum(F.when(valid, F.col("tempo_erogazione_minuti"))), F.lit(0.0))
        .alias("minuti_erogati"))
    return per


OPERATOR_WORKLOAD_BY_HOUR_SQL = _as_of_sql("""SELECT operatore_id, zona_as_of AS zona_competenza,
  CAST(substr(tempo_id, 9, 2) AS INTEGER) AS ora, count(*) AS richieste,
  count(*) FILTER (WHERE stato = 'Completata') AS completate,
  coalesce(sum(CASE WHEN stato = 'Completata' AND tempo_erogazione_minuti >= 0
                    THEN tempo_erogazione_minuti END), 0.0) AS minuti_erogati
FROM as_of WHERE istante IS NOT NULL AND operatore_id IS NOT NULL GROUP BY 1, 2, 3""")
