"""Which supplier a customer is likely to book next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.operators.dimensions import dimension_lookup
from servstar.operators.windows import number_in_order
from servstar.session import materialise, scratch_folder

#: Customers' worth of overall choice mixed into each zone's own: a small zone follows the whole.
PRIOR_CUSTOMERS = 10_000
#: Zones with a smaller share of the customers have no ranking of their own, so there are at most 100.
LEAST_SHARE = 0.01


def supplier_recommendations(facts: DataFrame, clienti: DataFrame, each: int = 5, upto: str | None = None) -> DataFrame:
    """For every customer, the ``each`` likeliest suppliers that it has not used yet, ``posizione`` 1 first.

    Learns from requests before the month ``upto`` (``yyyyMM``; by default the latest month, which is left to test
    with), and leaves out those without a customer, a supplier or a time. Suppliers are ranked per customer zone by
    how many customers chose them there, mixed with their share everywhere. Customers without a zone, or of a very
    small one, get the overall ranking. A customer who has used all suppliers gets none, others as many as are left.

    The free places sought lie among the first ``each`` and as many more as the customer has used suppliers. Each is one
    of the first ``each`` places or within ``each`` places of a used one. So only these are looked at: no list of all
    suppliers per customer, and no task with all suppliers of a customer.
    """
    scratch = scratch_folder(facts.sparkSession, "recommendations")
    known = facts.where("cliente_id IS NOT NULL AND fornitore_id IS NOT NULL AND tempo_id IS NOT NULL")
    month = F.substring("tempo_id", 1, 6).cast("int")
    booked = materialise(known.groupBy("cliente_id", "fornitore_id").agg(F.min(month).alias("da"), F.max(month).alias("a")),
                         f"{scratch}/booked")
    last = int(upto) if upto else booked.agg(F.max("a")).first()[0]
    used = _with_ranking(materialise(_with_zone(dimension_lookup(
        booked.where(F.col("da") < F.lit(last)).select("cliente_id", "fornitore_id"), clienti)), f"{scratch}/used"))
    ranked = materialise(_rankings(used), f"{scratch}/ranked")

    spans = ranked.groupBy("graduatoria").agg(F.min("posto").alias("primo"), F.max("posto").alias("ultimo"))
    places = used.join(ranked, ["graduatoria", "fornitore_id"]).select("cliente_id", "graduatoria", "posto")
    taken = materialise(places, f"{scratch}/taken")
    # Beyond ``limite`` no place is needed: enough free ones come before it.
    limit = F.least(F.col("ultimo"), F.col("primo") + F.col("n") + each - 1)
    reach = materialise(taken.groupBy("cliente_id", "graduatoria").agg(F.count(F.lit(1)).alias("n")).join(
        F.broadcast(spans), "graduatoria").select("cliente_id", "primo", limit.alias("limite")), f"{scratch}/reach")
    low = materialise(taken.join(reach, "cliente_id").where("posto <= limite").select("cliente_id", "posto", "limite"),
                      f"{scratch}/low")
    after = F.sequence(F.col("posto") + 1, F.col("posto") + each)
    top = F.sequence("primo", F.col("primo") + each - 1)
    near = low.select("cliente_id", "limite", F.explode(after).alias("posto")).unionByName(
        reach.select("cliente_id", "limite", F.explode(top).alias("posto")))
    free = near.where("posto <= limite").select("cliente_id", "posto").distinct().join(low, ["cliente_id", "posto"], "left_anti")
    best = free.withColumn("posizione", F.row_number().over(Window.partitionBy("cliente_id").orderBy("posto"))).where(
        F.col("posizione") <= each)
    return best.join(ranked, "posto").select("cliente_id", "posizione", "fornitore_id")


def _with_zone(pairs: DataFrame) -> DataFrame:
    """(cliente_id, fornitore_id, zona): the customer's zone in one spelling, '' if it has none."""
    zone = F.lower(F.regexp_replace(F.btrim("zona", F.lit(" \t\n\r")), r"[\s-]+", "-"))
    return pairs.select("cliente_id", "fornitore_id", F.coalesce(zone, F.lit("")).alias("zona"))


def _with_ranking(named: DataFrame) -> DataFrame:
    """(cliente_id, fornitore_id, graduatoria): the zone whose ranking a customer gets, '' for the overall one."""
    sizes = named.groupBy("zona").agg(F.count(F.lit(1)).alias("n"))
    total = named.count()
    large = [row.zona for row in sizes.where(F.col("n") >= LEAST_SHARE * total).collect()]
    return named.select("cliente_id", "fornitore_id", F.when(F.col("zona").isin(large), F.col("zona")).otherwise("").alias("graduatoria"))


def _rankings(used: DataFrame) -> DataFrame:
    """(graduatoria, fornitore_id, posto): every supplier in every ranking; places are numbered through all rankings."""
    names = [row.graduatoria for row in used.select("graduatoria").distinct().collect()]
    chosen = used.groupBy("fornitore_id", "graduatoria").agg(F.count(F.lit(1)).alias("clienti"))
    overall = chosen.groupBy("fornitore_id").agg(F.sum("clienti").alias("ovunque"), F.map_from_entries(
        F.collect_list(F.struct("graduatoria", "clienti"))).alias("qui"))  # one entry per ranking
    total = overall.agg(F.sum("ovunque")).first()[0] or 1
    each = overall.select("fornitore_id", "ovunque", "qui", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("graduatoria"))
    own = F.when(F.col("graduatoria") == "", F.lit(0)).otherwise(F.coalesce(F.try_element_at("qui", F.col("graduatoria")), F.lit(0)))
    scored = each.select("graduatoria", (-own - F.col("ovunque") * PRIOR_CUSTOMERS / total).alias("rango"), "fornitore_id")
    return number_in_order(scored, ["graduatoria", "rango", "fornitore_id"], "posto").drop("rango")
