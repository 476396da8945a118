"""Repeatable synthetic service data, generated in parallel from ``spark.range``.

Every random draw is a uniform value hashed from (seed, column tag, row
number), so a row's values do not depend on how the rows are partitioned:
the same parameters give the same rows on any cluster. Distributions follow
the source system's generator: weighted zones, tiers, hours and statuses,
shifted-exponential amounts and truncated normal durations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.functions.text import numbered_label, padded_id
from servstar.operators.windows import number_in_order

# Zones with their customer shares, in the source's order.
ZONES = ["Centro", "Nord-Est", "Nord-Ovest", "Sud", "Isole"]
ZONE_WEIGHTS = [0.3, 0.2, 0.2, 0.2, 0.1]
# Supplier service categories, drawn uniformly.
CATEGORIES = ["Consegne Rapide", "Pulizie Domestiche", "Manutenzione Casa", "Assistenza Personale"]
# Company names used for supplier trading names (then " #" and the row number).
SUPPLIER_NAMES = ["Alpha Servizi", "Beta Express", "Gamma Cleaning", "Delta Repair", "Apex Taskers",
                  "EcoClean", "SgombraTutto", "ProntoIntervento", "FastDelivery", "EasyHome"]
# Operator tiers and their shares.
TIERS = ["Standard", "Premium"]
TIER_WEIGHTS = [0.8, 0.2]
# Request hours 7 to 21 and their weights in percent.
HOURS = list(range(7, 22))
HOUR_WEIGHTS = [1, 5, 5, 8, 8, 12, 10, 6, 6, 6, 8, 12, 10, 2, 1]
# Request statuses and their shares.
STATUSES = ["Completata", "Annullata", "In Corso"]
STATUS_WEIGHTS = [0.6, 0.2, 0.2]


def uniform(seed: int, tag: str, row: Column) -> Column:
    """A uniform value in (0, 1) from the seed, a column tag and the row number."""
    bits = F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), row), F.lit(1 << 52))
    return (bits.cast("double") + 0.5) / float(1 << 52)


def choose(values: list, weights: list | None, u: Column) -> Column:
    """The value whose cumulative-weight interval contains ``u``."""
    weights = weights or [1] * len(values)
    total = float(sum(weights))
    expr, edge = None, 0.0
    for value, w in zip(values[:-1], weights[:-1]):
        edge += w / total
        expr = (F.when(u < edge, F.lit(value)) if expr is None
                else expr.when(u < edge, F.lit(value)))
    return F.lit(values[-1]) if expr is None else expr.otherwise(F.lit(values[-1]))


def normal(seed: int, tag: str, row: Column, mean: float, sd: float) -> Column:
    """A normal draw by the Box-Muller transform of two hashed uniforms."""
    u1, u2 = uniform(seed, tag + ":1", row), uniform(seed, tag + ":2", row)
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def generate_customers(spark: SparkSession, n: int = 350, seed: int = 42) -> DataFrame:
    """``n`` customers: weighted zone, sign-up day uniform over 2025."""
    i = F.col("id") + 1
    day = F.floor(uniform(seed, "cli:day", i) * 365).cast("int")
    return spark.range(n).select(
        padded_id("CLI_", i, 4).alias("cliente_id"),
        choose(ZONES, ZONE_WEIGHTS, uniform(seed, "cli:zone", i)).alias("zona"),
        F.date_add(F.lit("2025-01-01").cast("date"), day).alias("data_iscrizione"))


def generate_suppliers(spark: SparkSession, n: int = 50, seed: int = 42) -> DataFrame:
    """``n`` suppliers: trading name with its number, uniform category and zone."""
    i = F.col("id") + 1
    return spark.range(n).select(
        padded_id("FOR_", i, 3).alias("fornitore_id"),
        numbered_label(choose(SUPPLIER_NAMES, None, uniform(seed, "for:name", i)), i).alias("nome"),
        choose(CATEGORIES, None, uniform(seed, "for:cat", i)).alias("categoria_servizio"),
        choose(ZONES, None, uniform(seed, "for:zone", i)).alias("zona_operativa"))


def generate_operators(spark: SparkSession, n: int = 80, seed: int = 42) -> DataFrame:
    """``n`` operators: uniform zone, Standard or Premium tier."""
    i = F.col("id") + 1
    return spark.range(n).select(
        padded_id("OPE_", i, 3).alias("operatore_id"),
        choose(ZONES, None, uniform(seed, "ope:zone", i)).alias("zona_competenza"),
        choose(TIERS, TIER_WEIGHTS, uniform(seed, "ope:tier", i)).alias("tipo_attivita"))


def _indexed_keys(dim: DataFrame, key: str) -> tuple[DataFrame, Column]:
    keys = dim.where(F.col(key).isNotNull()).select(key).distinct()
    indexed = number_in_order(keys, [key], "_k").select((F.col("_k") - 1).alias("_k"), key)
    return indexed, indexed.select(F.count(F.lit(1))).scalar()


def generate_requests_from_dimensions(spark: SparkSession, clienti: DataFrame,
                                      fornitori: DataFrame, operatori: DataFrame,
                                      n: int = 550, seed: int = 42) -> DataFrame:
    """``n`` requests whose keys are drawn uniformly from the given dimensions' keys.

    Request ids ``REQ_00001`` … follow the order of the request times.
    """
    i = F.col("id")
    status = choose(STATUSES, STATUS_WEIGHTS, uniform(seed, "req:status", i))
    day = F.floor(uniform(seed, "req:day", i) * 300).cast("int")
    hour = choose(HOURS, HOUR_WEIGHTS, uniform(seed, "req:hour", i))
    minute = F.floor(uniform(seed, "req:minute", i) * 60).cast("int")
    when_ = (F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(day, hour, minute))
    expo = lambda mean: F.lit(15.0) - F.lit(mean) * F.log(uniform(seed, "req:amount", i))
    amount = (F.when(status == "Completata", F.bround(expo(45.0), 2))
              .when(status == "In Corso", F.bround(expo(40.0), 2)).otherwise(F.lit(0.0)))
    minutes = F.when(status == "Completata", F.greatest(
        F.lit(15.0), normal(seed, "req:minutes", i, 90.0, 30.0).cast("long").cast("double")))
    base = spark.range(n).select("id", when_.alias("data_ora"), amount.alias("importo"),
                                 minutes.alias("tempo_erogazione_minuti"), status.alias("stato"))
    for dim, key, tag in ((clienti, "cliente_id", "req:cli"), (fornitori, "fornitore_id", "req:for"),
                          (operatori, "operatore_id", "req:ope")):
        indexed, size = _indexed_keys(dim, key)
        base = base.withColumn("_k", F.floor(uniform(seed, tag, i) * size).cast("long"))
        base = base.join(indexed, "_k").drop("_k")
    numbered = number_in_order(base, ["data_ora", "id"], "_n")
    return numbered.select(padded_id("REQ_", F.col("_n"), 5).alias("richiesta_id"), "cliente_id",
                           "fornitore_id", "operatore_id", "data_ora", "importo",
                           "tempo_erogazione_minuti", "stato")


def generate_service_data(spark: SparkSession, customers: int = 350, suppliers: int = 50,
                          operators: int = 80, requests: int = 550,
                          seed: int = 42) -> dict[str, DataFrame]:
    """Customers, suppliers, operators and requests of the given sizes."""
    clienti = generate_customers(spark, customers, seed)
    fornitori = generate_suppliers(spark, suppliers, seed)
    operatori = generate_operators(spark, operators, seed)
    richieste = generate_requests_from_dimensions(spark, clienti, fornitori, operatori,
                                                  requests, seed)
    return {"clienti": clienti, "fornitori": fornitori, "operatori": operatori,
            "richieste": richieste}
