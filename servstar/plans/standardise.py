"""Bringing spelling variants in the raw tables to their proper values before a load.

A value is a variant of a proper one if both are equal without white space,
hyphens and the case of A-Z. Zones, categories, tiers and statuses have a fixed
list of proper values and are corrected in place, without a join. The proper
keys of requests are those of the dimension tables; only keys that match none
are looked up, so the table of corrections stays small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.operators.generate import CATEGORIES, STATUSES, TIERS, ZONES
from servstar.session import materialise

PROPER_VALUES = {"zona": ZONES, "zona_operativa": ZONES, "zona_competenza": ZONES, "categoria_servizio": CATEGORIES,
                 "tipo_attivita": TIERS, "stato": STATUSES}
REQUEST_KEYS = {"cliente_id": "clienti", "fornitore_id": "fornitori", "operatore_id": "operatori"}


def plain_form(text: Column) -> Column:
    """``text`` without white space of any kind or hyphens, A-Z lower-cased."""
    return F.translate(F.regexp_replace(text, r"[\p{IsWhite_Space}-]+", ""), string.ascii_uppercase, string.ascii_lowercase)


def _proper(column: str) -> Column:
    """The listed value that a column's text stands for, NULL if none."""
    form = plain_form(F.col(column))
    return F.coalesce(*[F.when(form == plain_form(F.lit(value)), F.lit(value)) for value in PROPER_VALUES[column]])


def _key_corrections(richieste: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """(valore, corretto, righe) of the request keys that no dimension row has exactly."""
    used = richieste.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("valore")).agg(F.count(F.lit(1)).alias("righe"))
    keys = dimension.select(F.col(column).alias("valore")).where("valore IS NOT NULL").distinct()
    forms = keys.groupBy(plain_form(F.col("valore")).alias("forma")).agg(F.min("valore").alias("corretto"), F.count(F.lit(1)).alias("n"))
    return (used.join(keys, "valore", "left_anti").withColumn("forma", plain_form(F.col("valore")))
            .join(forms.where("n = 1"), "forma", "left").select("valore", "corretto", "righe"))


def standardise_inputs(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the raw ``tables`` with corrections applied to ``<out_dir>/<table>.parquet``; return the corrections.

    One row per table, column and value that is not a proper one, with its
    number of rows; ``corretto`` is NULL where no proper value, or more than
    one, matches. Such values, and NULLs, are written as they are.
    """
    out, found = out_dir.rstrip("/"), []
    for name, table in tables.items():
        listed = [c for c in table.columns if c in PROPER_VALUES]
        counts = table.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("colonna"), F.col(c).alias("valore"), _proper(c).alias("corretto")) for c in listed])))
        odd = counts.where("valore IS NOT NULL AND NOT valore <=> corretto")
        found.append(odd.groupBy(F.lit(name).alias("tabella"), "colonna", "valore", "corretto").agg(F.count(F.lit(1)).alias("righe")))
        fixed = table.withColumns({c: F.coalesce(_proper(c), F.col(c)) for c in listed})
        if name == "richieste":
            for column, dimension in REQUEST_KEYS.items():
                wrong = materialise(_key_corrections(table, column, tables[dimension]), f"{out}/_corrections/{column}")
                found.append(wrong.select(F.lit(name).alias("tabella"), F.lit(column).alias("colonna"), "valore", "corretto", "righe"))
                right = wrong.where("corretto IS NOT NULL").select(F.col("valore").alias(column), F.col("corretto").alias("_right"))
                fixed = fixed.join(right, column, "left").withColumn(column, F.coalesce("_right", column)).drop("_right")
        fixed.select(*table.columns).write.parquet(f"{out}/{name}.parquet")
    corrections = found[0]
    for part in found[1:]:
        corrections = corrections.unionByName(part)
    return corrections


# Reference SQL (DuckDB, over the raw tables) for the list of corrections.

def _standardise_sql() -> str:
    form = lambda text: (f"translate(regexp_replace({text}, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}-]', '', 'g'), "
                         f"'{string.ascii_uppercase}', '{string.ascii_lowercase}')")
    columns = [("clienti", "zona"), ("fornitori", "categoria_servizio"), ("fornitori", "zona_operativa"),
               ("operatori", "zona_competenza"), ("operatori", "tipo_attivita"), ("variazioni_operatori", "zona_competenza"),
               ("variazioni_operatori", "tipo_attivita"), ("richieste", "stato")]
    proper = [f"SELECT '{t}' AS tabella, '{c}' AS colonna, unnest({PROPER_VALUES[c]}) AS proprio" for t, c in columns]
    proper += [f"SELECT DISTINCT 'richieste', '{c}', {c} FROM {t} WHERE {c} IS NOT NULL" for c, t in REQUEST_KEYS.items()]
    used = [f"SELECT '{t}' AS tabella, '{c}' AS colonna, {c} AS valore, count(*) AS righe FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
            for t, c in [*columns, *[("richieste", c) for c in REQUEST_KEYS]]]
    return f"""WITH proper AS ({' UNION ALL '.join(proper)}), used AS ({' UNION ALL '.join(used)}),
forms AS (SELECT tabella, colonna, {form('proprio')} AS forma, min(proprio) AS corretto FROM proper GROUP BY 1, 2, 3 HAVING count(*) = 1)
SELECT u.tabella, u.colonna, u.valore, f.corretto, u.righe FROM used u
LEFT JOIN forms f ON u.tabella = f.tabella AND u.colonna = f.colonna AND {form('u.valore')} = f.forma
WHERE NOT EXISTS (SELECT 1 FROM proper p WHERE p.tabella = u.tabella AND p.colonna = u.colonna AND p.proprio = u.valore)"""


STANDARDISE_INPUTS_SQL = _standardise_sql()
