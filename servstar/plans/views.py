"""Live KPI views over the stored fact, and exports for reporting tools.

The views are Spark SQL views over the catalog table ``fact_richieste``,
which :class:`~servstar.plans.store.StarStore` points at the latest load;
they are recomputed whenever read and follow every new load. The summary
view is one scan and a two-level aggregate rather than four subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.operators.dimensions import star_join
from servstar.operators.kpis import kpi_by_each, kpi_defaults, kpi_summary
from servstar.plans.store import StarStore
from servstar.session import materialise, scratch_folder

KPI_VIEWS = ["view_kpi_totale_richieste", "view_kpi_incasso_totale", "view_kpi_tempo_medio",
             "view_kpi_fidelizzazione", "view_kpi_globali"]


def _ratio(num: str, den: str) -> str:
    """Spark SQL: num / den rounded once, half away from zero, to 2 places (exact)."""
    n, d = f"CAST({num} AS DECIMAL(38,6))", f"CAST({den} AS DECIMAL(38,6))"
    top = f"(abs({n}) * 200 + abs({d}))"
    whole = f"CAST(({top} - {top} % (abs({d}) * 2)) / (abs({d}) * 2) AS BIGINT)"
    return (f"CASE WHEN {d} != 0 THEN CAST(CASE WHEN ({n} < 0) != ({d} < 0) THEN -{whole} "
            f"ELSE {whole} END AS DOUBLE) / CAST(100 AS DOUBLE) END")


_REVENUE = ("CAST(round(sum(CASE WHEN stato = 'Completata' THEN CAST(importo AS DECIMAL(38,6)) "
            "END), 2) AS DOUBLE)")
_VALID = "stato = 'Completata' AND tempo_erogazione_minuti >= 0"


def kpi_view_sql(fact_table: str) -> dict[str, str]:
    """Spark SQL text of the five KPI views over ``fact_table``."""
    per_customer = (f"SELECT cliente_id, count(richiesta_id) AS n, "
                    f"sum(CASE WHEN stato = 'Completata' THEN CAST(importo AS DECIMAL(38,6)) END) AS rev, "
                    f"sum(CASE WHEN {_VALID} THEN CAST(tempo_erogazione_minuti AS DECIMAL(38,6)) END) "
                    f"AS min_sum, count(CASE WHEN {_VALID} THEN 1 END) AS min_n "
                    f"FROM {fact_table} GROUP BY cliente_id")
    return {
        "view_kpi_totale_richieste":
            f"SELECT count(richiesta_id) AS numero_richieste FROM {fact_table}",
        "view_kpi_incasso_totale": f"SELECT {_REVENUE} AS importo_totale FROM {fact_table}",
        "view_kpi_tempo_medio":
            f"SELECT {_ratio(f'sum(CASE WHEN {_VALID} THEN CAST(tempo_erogazione_minuti AS DECIMAL(38,6)) END)', f'count(CASE WHEN {_VALID} THEN 1 END)')} "
            f"AS tempo_medio_erogazione FROM {fact_table}",
        "view_kpi_fidelizzazione":
            f"SELECT {_ratio('100 * count(CASE WHEN n > 1 THEN 1 END)', 'count(*)')} "
            f"AS percentuale_fidelizzazione FROM ({per_customer})",
        "view_kpi_globali":
            f"SELECT coalesce(sum(n), 0) AS numero_richieste, "
            f"CAST(round(sum(rev), 2) AS DOUBLE) AS importo_totale, "
            f"{_ratio('sum(min_sum)', 'sum(min_n)')} AS tempo_medio_erogazione, "
            f"{_ratio('100 * count(CASE WHEN n > 1 THEN 1 END)', 'count(*)')} "
            f"AS percentuale_fidelizzazione FROM ({per_customer})",
    }


def publish_kpi_views(spark: SparkSession, fact_table: str = "fact_richieste") -> None:
    """Create or replace the five KPI views over a catalog table."""
    for name, sql in kpi_view_sql(fact_table).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def refresh_kpi_views(spark: SparkSession, store: StarStore) -> DataFrame:
    """Point ``fact_richieste`` at the latest load, publish the views, read the summary back.

    Missing values in the returned summary are shown as zero.
    """
    store.register(["fact_richieste"])
    publish_kpi_views(spark)
    return kpi_defaults(spark.table("view_kpi_globali"))


EXPORTED = KPI_VIEWS[:4] + ["dim_clienti", "dim_fornitori", "dim_operatori", "dim_tempo",
                            "fact_richieste"]


def export_bi_dataset(spark: SparkSession, store: StarStore, out_dir: str) -> DataFrame:
    """Write the four KPI views and the five star tables as Parquet datasets for a BI tool.

    Returns one row per dataset with the row count read back from what was
    written. Tables are written by the executors; nothing is gathered on
    the driver.
    """
    store.register(["dim_clienti", "dim_fornitori", "dim_operatori", "dim_tempo",
                    "fact_richieste"])
    publish_kpi_views(spark)
    out = out_dir.rstrip("/")
    counts = None
    for name in EXPORTED:
        spark.table(name).write.mode("overwrite").parquet(f"{out}/{name}")
        back = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("righe"))
        row = back.select(F.lit(name).alias("nome"), "righe")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _refresh_sql() -> str:
    from servstar.operators.kpis import KPI_SUMMARY_SQL
    head = ("SELECT CAST(numero_richieste AS BIGINT) AS numero_richieste, "
            "coalesce(importo_totale, 0.0) AS importo_totale, "
            "coalesce(tempo_medio_erogazione, 0.0) AS tempo_medio_erogazione, "
            "coalesce(percentuale_fidelizzazione, 0.0) AS percentuale_fidelizzazione FROM (SELECT \n")
    return KPI_SUMMARY_SQL.replace("SELECT \n", head, 1) + ")"


# Reference SQL (DuckDB, over the raw table ``richieste``): the summary with zeros for NULLs.
REFRESH_KPI_VIEWS_SQL = _refresh_sql()


#: What the report from the published star is sliced by.
REPORT_ATTRIBUTES = ["zona", "categoria_servizio", "zona_operativa", "zona_competenza", "tipo_attivita",
                     "giorno_settimana", "anno_mese"]


def report_from_published_star(spark: SparkSession, store: StarStore) -> DataFrame:
    """The four KPIs per value of each reporting attribute, and in total, from the published tables alone.

    The stored star is joined once and written; its rows then count once for each attribute, all in one pass.
    """
    load = store.current_load()
    facts = store.table("fact_richieste", load)
    star = star_join(facts, *[store.table(f"dim_{name}", load) for name in ("clienti", "fornitori", "operatori")],
                     with_time=False)
    times = store.table("dim_tempo", load).select(
        "tempo_id", "giorno_settimana", F.format_string("%04d-%02d", "anno", "mese").alias("anno_mese"))
    star = materialise(star.join(times, "tempo_id", "left").select(*facts.columns, *REPORT_ATTRIBUTES),
                       scratch_folder(spark, "report"))
    total = kpi_summary(star).select(F.lit("totale").alias("attributo"), F.lit(None).cast("string").alias("valore"), "*")
    return total.unionByName(kpi_by_each(star, REPORT_ATTRIBUTES))
