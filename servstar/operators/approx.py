"""Approximate aggregates and repeatable sampling.

Sketches are mergeable partial states, so they aggregate map-side like a
sum: HLL for distinct customers, KLL for service-time quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servstar.operators.kpis import has_valid_minutes


def approx_service_time_percentiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of service minutes per supplier category.

    ``percentile_approx`` returns values of the data whose rank error is at
    most 1/``accuracy`` of the group size.
    """
    valid = star.where(has_valid_minutes())
    per = valid.groupBy("categoria_servizio").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tempo_erogazione_minuti", [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return per.select("categoria_servizio", "n", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_distinct_customers_by_month(facts: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per month from one HLL sketch per month.

    With ``lg_config_k`` 16 the relative standard error is about 0.4%, and
    small months are counted exactly (the sketch keeps the hashes themselves
    until it fills).
    """
    timed = facts.where(F.col("tempo_id").isNotNull() & F.col("cliente_id").isNotNull())
    per = timed.groupBy(F.substring("tempo_id", 1, 4).cast("int").alias("anno"),
                        F.substring("tempo_id", 5, 2).cast("int").alias("mese")).agg(
        F.hll_sketch_agg("cliente_id", lg_config_k).alias("_sketch"))
    return per.select("anno", "mese", F.hll_sketch_estimate("_sketch").alias("clienti_stimati"))


def approx_heavy_customers(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all fact rows, with their row counts.

    Counts are partial aggregates per customer (a hot account collapses to
    one row per map task), compared with the total through a scalar
    subquery; the counts reported are exact.
    """
    total = facts.select(F.count(F.lit(1))).scalar()
    per = (facts.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id")
           .agg(F.count(F.lit(1)).alias("righe_stimate")))
    return per.where(F.col("righe_stimate") >= F.lit(share) * total)


def uniform_draw(seed: int, key: F.Column) -> F.Column:
    """A repeatable uniform value in [0, 1) from a seed and a row's key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_requests_by_status(facts: DataFrame, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Repeatable stratified sample of about ``fraction`` of the rows of every status.

    Each row draws a uniform value from the seed and its request id; rows
    below ``fraction`` are kept, and the lowest draw of every status is
    always kept so no status goes unrepresented. The per-status minimum is
    a rank-1 filter that Spark limits inside each partition before the
    shuffle.
    """
    drawn = facts.withColumn("_u", uniform_draw(seed, F.col("richiesta_id")))
    chosen = drawn.where(F.col("_u") < fraction)
    lowest = (drawn.withColumn("_r", F.row_number().over(
        Window.partitionBy("stato").orderBy("_u", "richiesta_id")))
        .where((F.col("_r") == 1) & (F.col("_u") >= fraction)).drop("_r"))
    return chosen.unionByName(lowest).drop("_u")


def _heavy_sql() -> str:
    from servstar.operators.fact import FACT_CTE_SQL
    return f"""WITH {FACT_CTE_SQL}
SELECT cliente_id, count(*) AS righe_stimate FROM fact_requests WHERE cliente_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_requests)"""


APPROX_HEAVY_CUSTOMERS_SQL = _heavy_sql()
