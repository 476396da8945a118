"""Dimension resolution, lookups and the widened star.

Dimension inputs may repeat a key. Each key is first resolved to one row
(exact copies merge; among differing rows the one sorting last by its
attributes wins), then attached to fact rows with a left equi-join on the
exact key, so NULL and unmatched keys keep their fact rows.

Join strategy is left to the planner: a resolved dimension below
``spark.sql.autoBroadcastJoinThreshold`` (checked from its size on disk,
and again at run time by adaptive execution) is broadcast; a larger one is
shuffled. The resolved dimension is written to shared storage before the join:
adaptive execution splits the rows of a hot customer, or of the NULL key, into
several tasks only where no aggregate stands directly under the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.functions.time import time_attributes
from servstar.operators.fact import FACT_COLUMNS, FACT_CTE_SQL, time_parts_sql
from servstar.session import materialise, scratch_folder

# Key and attributes of each dimension, in table order.
DIMENSIONS = {
    "clienti": ("cliente_id", ["zona", "data_iscrizione"]),
    "fornitori": ("fornitore_id", ["nome", "categoria_servizio", "zona_operativa"]),
    "operatori": ("operatore_id", ["zona_competenza", "tipo_attivita"]),
}


def resolve_dimension(dim: DataFrame, name: str) -> DataFrame:
    """One row per non-NULL key: the row sorting last by its attributes in table order."""
    key, attributes = DIMENSIONS[name]
    best = F.max(F.struct(*attributes)).alias("_row")
    return (dim.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_row.{a}").alias(a) for a in attributes]))


def dimension_lookup(facts: DataFrame, dim: DataFrame, name: str = "clienti") -> DataFrame:
    """Fact rows with one dimension's attributes; one output row per fact row."""
    key, attributes = DIMENSIONS[name]
    resolved = materialise(resolve_dimension(dim, name), scratch_folder(facts.sparkSession, name))
    joined = facts.join(resolved, on=key, how="left")
    return joined.select(*facts.columns, *attributes)


def star_join(facts: DataFrame, clienti: DataFrame | None = None,
              fornitori: DataFrame | None = None, operatori: DataFrame | None = None,
              with_time: bool = True) -> DataFrame:
    """The fact widened with the given dimensions and the calendar of ``tempo_id``.

    Calendar attributes are computed from the hourly key itself, so the
    time dimension needs no join.
    """
    out = facts
    for name, dim in (("clienti", clienti), ("fornitori", fornitori), ("operatori", operatori)):
        if dim is not None:
            out = dimension_lookup(out, dim, name)
    if with_time:
        out = out.select("*", *time_attributes(F.col("tempo_id")))
    return out


STAR_COLUMNS = FACT_COLUMNS + ["zona", "data_iscrizione", "nome", "categoria_servizio",
                               "zona_operativa", "zona_competenza", "tipo_attivita",
                               "anno", "mese", "giorno", "ora", "giorno_settimana"]


def star_columns(df: DataFrame) -> DataFrame:
    """The widened star in its published column order."""
    return df.select(*STAR_COLUMNS)


# Reference SQL (DuckDB, over the raw tables) stating the same results.

def resolved_dimension_sql(name: str) -> str:
    """DuckDB CTE body: one row per key, the last by its attributes."""
    key, attributes = DIMENSIONS[name]
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attributes)
    cols = ", ".join(attributes)
    return (f"SELECT {key}, {cols} FROM (SELECT {key}, {cols}, row_number() OVER "
            f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM {name} "
            f"WHERE {key} IS NOT NULL) WHERE rn = 1")


STAR_CTE_SQL = f"""{FACT_CTE_SQL},
res_clienti AS ({resolved_dimension_sql('clienti')}),
res_fornitori AS ({resolved_dimension_sql('fornitori')}),
res_operatori AS ({resolved_dimension_sql('operatori')}),
star AS (
  SELECT f.richiesta_id, f.cliente_id, f.fornitore_id, f.operatore_id, f.tempo_id, f.importo,
         f.tempo_erogazione_minuti, f.stato, c.zona, c.data_iscrizione, s.nome,
         s.categoria_servizio, s.zona_operativa, o.zona_competenza, o.tipo_attivita,
         {time_parts_sql('f.tempo_id')}, f.istante
  FROM fact_time f
  LEFT JOIN res_clienti c ON f.cliente_id = c.cliente_id
  LEFT JOIN res_fornitori s ON f.fornitore_id = s.fornitore_id
  LEFT JOIN res_operatori o ON f.operatore_id = o.operatore_id)"""

STAR_JOIN_SQL = f"""WITH {STAR_CTE_SQL}
SELECT * EXCLUDE (istante) FROM star"""

DIMENSION_LOOKUP_SQL = f"""WITH {STAR_CTE_SQL}
SELECT richiesta_id, cliente_id, fornitore_id, operatore_id, tempo_id, importo,
       tempo_erogazione_minuti, stato, zona, data_iscrizione FROM star"""
