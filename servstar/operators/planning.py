"""Planning reports: suppliers that report late, operators that move, categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.functions.numbers import rounded_ratio
from servstar.functions.time import micros_between, parse_request_time
from servstar.operators.dimensions import STAR_CTE_SQL
from servstar.operators.kpis import is_completed
from servstar.operators.sqltext import parsed_time_sql, ratio_sql
from servstar.operators.staff import SCD2_CTE_SQL, attach_operator_as_of
from servstar.operators.versions import FIRST_DELIVERY_CTE_SQL, dedup_keep_first
from servstar.operators.windows import neighbour_in_group, number_in_order
from servstar.session import materialise, scratch_folder


def feed_latency_by_supplier(richieste: DataFrame) -> DataFrame:
    """Median and 95th percentile of the hours until a request's first record, per supplier and month.

    The percentiles are exact. All delays are numbered in one global order, so
    a group's percentiles stand at known numbers and are looked up there; no
    task holds the delays of a whole supplier.
    """
    time = parse_request_time(F.col("data_ora"))
    first = dedup_keep_first(richieste).select("*", time.alias("istante")).where("istante IS NOT NULL")
    group = ["fornitore_id", "anno", "mese"]
    delays = first.select(
        "fornitore_id", F.year("istante").alias("anno"), F.month("istante").alias("mese"),
        (micros_between(F.col("istante"), F.col("ricevuto_il")) / F.lit(3.6e9)).alias("ore"), "richiesta_id")
    numbered = materialise(number_in_order(delays, [*group, "ore", "richiesta_id"]),
                           scratch_folder(richieste.sparkSession, "delays"))
    groups = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("richieste"), F.min("numero").alias("_first"))
    places = {"mediana_ore": 0.5, "p95_ore": 0.95}
    at = {name: (F.col("richieste") - 1) * F.lit(share) for name, share in places.items()}
    wanted = groups.select(*group, "richieste", F.inline(F.array(*[
        F.struct(F.lit(f"{name}{side}").alias("_place"),
                 (F.col("_first") + rounding(place)).cast("long").alias("numero"))
        for name, place in at.items() for side, rounding in (("<", F.floor), (">", F.ceil))])))
    found = wanted.join(numbered.select("numero", "ore"), "numero").groupBy(*group, "richieste").agg(*[
        F.max(F.when(F.col("_place") == f"{name}{side}", F.col("ore"))).alias(f"{name}{side}")
        for name in places for side in "<>"])
    between = lambda name: (F.col(f"{name}<") + (F.col(f"{name}>") - F.col(f"{name}<")) * (at[name] - F.floor(at[name])))
    return found.select(*group, "richieste", *[between(name).alias(name) for name in places])


def operator_zone_transfers(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Operators' moves between zones per month, with the completed requests before and after.

    ``facts`` has ``istante``; ``periods`` is the operator history. Neighbouring
    periods in one zone form a stay; every stay but an operator's first is a move.
    """
    key, start, day = "operatore_id", ["valido_dal"], F.to_date("valido_dal")
    known = neighbour_in_group(periods, key, start, day, ["zona_competenza"], "_before")
    stays = known.where(F.col("_before").isNull() | ~F.col("zona_competenza").eqNullSafe(F.col("_before.zona_competenza")))
    stays = stays.select(key, "zona_competenza", "valido_dal")
    stays = neighbour_in_group(stays, key, start, day, ["valido_dal", "zona_competenza"], "_left")
    stays = neighbour_in_group(stays, key, start, day, start, "_next", previous=False)
    stays = materialise(stays.select(key, "zona_competenza", "valido_dal", F.col("_next.valido_dal").alias("valido_al"),
                                     F.col("valido_dal").alias("_start"), "_left"),
                        scratch_folder(facts.sparkSession, "stays"))
    done = attach_operator_as_of(facts.where(is_completed() & F.col(key).isNotNull()), stays, ["_start"])
    served = materialise(done.where("_start IS NOT NULL").groupBy(key, "_start").agg(F.count(F.lit(1)).alias("_served")),
                         scratch_folder(facts.sparkSession, "served"))
    moves = (stays.where("_left IS NOT NULL")
             .join(served.withColumnRenamed("_served", "_after"), [key, "_start"], "left")
             .withColumn("_start", F.col("_left.valido_dal")).join(served, [key, "_start"], "left"))
    total = lambda column: F.sum(F.coalesce(column, F.lit(0))).cast("long")
    return moves.groupBy(F.year("valido_dal").alias("anno"), F.month("valido_dal").alias("mese"),
                         F.col("_left.zona_competenza").alias("da_zona"), F.col("zona_competenza").alias("a_zona")).agg(
        F.count(F.lit(1)).alias("trasferimenti"), F.countDistinct(key).alias("operatori"),
        total("_served").alias("servite_prima"), total("_after").alias("servite_dopo"))


def category_cross_sell(star: DataFrame) -> DataFrame:
    """Which service categories the same customers use, and how much more often than by chance.

    Customers are reduced to their set of categories and counted per set, so
    pairs are formed over a few sets and not over customers.
    """
    used = star.where("cliente_id IS NOT NULL AND categoria_servizio IS NOT NULL")
    sets = used.groupBy("cliente_id").agg(F.array_sort(F.collect_set("categoria_servizio")).alias("_set"))
    sets = materialise(sets.groupBy("_set").agg(F.count(F.lit(1)).alias("_n")), scratch_folder(star.sparkSession, "sets"))
    everyone = sets.select(F.sum("_n")).scalar()
    single = sets.select("_n", F.explode("_set").alias("categoria")).groupBy("categoria").agg(F.sum("_n").alias("clienti"))
    both = (sets.select("_n", "_set", F.explode("_set").alias("categoria"))
            .select("_n", "categoria", F.explode("_set").alias("altra_categoria")).where("categoria <> altra_categoria")
            .groupBy("categoria", "altra_categoria").agg(F.sum("_n").alias("clienti_entrambe")))
    other = single.select(F.col("categoria").alias("altra_categoria"), F.col("clienti").alias("_other"))
    return both.join(single, "categoria").join(other, "altra_categoria").select(
        "categoria", "altra_categoria", "clienti", "clienti_entrambe",
        rounded_ratio(F.col("clienti_entrambe") * 100, F.col("clienti")).alias("quota_percentuale"),
        rounded_ratio(F.col("clienti_entrambe") * everyone, F.col("clienti") * F.col("_other")).alias("lift"))


# Reference SQL (DuckDB, over the raw tables) stating the same results.

FEED_LATENCY_BY_SUPPLIER_SQL = f"""WITH {FIRST_DELIVERY_CTE_SQL},
delays AS (
  SELECT fornitore_id, {parsed_time_sql('data_ora')} AS istante,
         date_diff('microsecond', {parsed_time_sql('data_ora')}, CAST(ricevuto_il AS TIMESTAMP)) / 3.6e9 AS ore
  FROM first_delivery)
SELECT fornitore_id, CAST(year(istante) AS INTEGER) AS anno, CAST(month(istante) AS INTEGER) AS mese,
       count(*) AS richieste, quantile_cont(ore, 0.5) AS mediana_ore, quantile_cont(ore, 0.95) AS p95_ore
FROM delays WHERE istante IS NOT NULL GROUP BY ALL"""

OPERATOR_ZONE_TRANSFERS_SQL = f"""WITH {STAR_CTE_SQL}, {SCD2_CTE_SQL},
moves AS (
  SELECT *, row_number() OVER w = 1 OR zona_competenza IS DISTINCT FROM lag(zona_competenza) OVER w AS entered
  FROM periods WINDOW w AS (PARTITION BY operatore_id ORDER BY valido_dal)),
stays AS (
  SELECT operatore_id, zona_competenza AS a_zona, valido_dal AS dal, row_number() OVER w AS stay,
         lead(valido_dal) OVER w AS al, lag(zona_competenza) OVER w AS da_zona
  FROM moves WHERE entered WINDOW w AS (PARTITION BY operatore_id ORDER BY valido_dal)),
served AS (
  SELECT s.operatore_id, s.stay, count(f.istante) AS n
  FROM stays s LEFT JOIN fact_time f ON f.operatore_id = s.operatore_id AND f.stato = 'Completata'
   AND f.istante >= s.dal AND (s.al IS NULL OR f.istante < s.al)
  GROUP BY ALL)
SELECT CAST(year(dal) AS INTEGER) AS anno, CAST(month(dal) AS INTEGER) AS mese, da_zona, a_zona,
       count(*) AS trasferimenti, count(DISTINCT s.operatore_id) AS operatori,
       CAST(sum(b.n) AS BIGINT) AS servite_prima, CAST(sum(a.n) AS BIGINT) AS servite_dopo
FROM stays s JOIN served a ON a.operatore_id = s.operatore_id AND a.stay = s.stay
JOIN served b ON b.operatore_id = s.operatore_id AND b.stay = s.stay - 1
GROUP BY ALL"""

CATEGORY_CROSS_SELL_SQL = f"""WITH {STAR_CTE_SQL},
used AS (SELECT DISTINCT cliente_id, categoria_servizio AS c FROM star
         WHERE cliente_id IS NOT NULL AND categoria_servizio IS NOT NULL),
single AS (SELECT c, count(*) AS n FROM used GROUP BY c),
pairs AS (SELECT a.c AS a, b.c AS b, count(*) AS n FROM used a JOIN used b USING (cliente_id)
          WHERE a.c <> b.c GROUP BY ALL)
SELECT p.a AS categoria, p.b AS altra_categoria, x.n AS clienti, p.n AS clienti_entrambe,
       {ratio_sql('(p.n * 100)', 'x.n')} AS quota_percentuale,
       {ratio_sql('(p.n * (SELECT count(DISTINCT cliente_id) FROM used))', '(x.n * y.n)')} AS lift
FROM pairs p JOIN single x ON x.c = p.a JOIN single y ON y.c = p.b"""
