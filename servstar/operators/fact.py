"""The fact table and the hourly time dimension.

``fact_richieste`` holds one row per request: its current record, missing
measures defaulted (amount 0.0, minutes -1.0), and the hourly key
``tempo_id`` computed from the request time. The request time itself is
dropped from the fact, so it survives only to the hour through ``dim_tempo``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servstar.functions.time import hour_key, parse_request_time, time_attributes
from servstar.operators.sqltext import parsed_time_sql
from servstar.operators.versions import CURRENT_REQUESTS_CTE_SQL, current_requests

FACT_COLUMNS = ["richiesta_id", "cliente_id", "fornitore_id", "operatore_id", "tempo_id",
                "importo", "tempo_erogazione_minuti", "stato"]


def _default(value: Column, fill: float) -> Column:
    return F.when(value.isNull() | F.isnan(value), F.lit(fill)).otherwise(value)


def fact_from_current(current: DataFrame, *kept: str) -> DataFrame:
    """Fact rows plus ``istante``, the parsed request time, from current records; ``kept`` columns stay."""
    istante = parse_request_time(F.col("data_ora"))
    return current.select(
        "richiesta_id", "cliente_id", "fornitore_id", "operatore_id",
        hour_key(F.col("data_ora"), istante).alias("tempo_id"),
        _default(F.col("importo"), 0.0).alias("importo"),
        _default(F.col("tempo_erogazione_minuti"), -1.0).alias("tempo_erogazione_minuti"),
        "stato", istante.alias("istante"), *kept)


def fact_with_time(richieste: DataFrame) -> DataFrame:
    """Fact rows of raw request records, with the parsed request time kept as ``istante``."""
    return fact_from_current(current_requests(richieste))


def fact_requests(richieste: DataFrame) -> DataFrame:
    """``fact_richieste`` rows from raw request records.

    Ids, keys and status are copied unchanged; a NULL or NaN amount becomes
    0.0 and a NULL or NaN duration -1.0, whatever the status; ``tempo_id``
    is NULL when the request time is missing or unparsable.
    """
    return fact_with_time(richieste).select(*FACT_COLUMNS)


def time_dimension(facts: DataFrame) -> DataFrame:
    """``dim_tempo``: one row per hour with requests, from fact rows with ``istante``.

    ``data_ora`` is the earliest request time in the hour. Fact rows without
    a time form one all-NULL row, so every fact row finds its time row.
    """
    hours = facts.groupBy("tempo_id").agg(F.min("istante").alias("data_ora"))
    return hours.select("tempo_id", "data_ora", *time_attributes(F.col("tempo_id")))


# Reference SQL (DuckDB, over the raw table ``richieste``) stating the same results.

FACT_CTE_SQL = f"""{CURRENT_REQUESTS_CTE_SQL},
fact_time AS (
  SELECT richiesta_id, cliente_id, fornitore_id, operatore_id,
         strftime({parsed_time_sql('data_ora')}, '%Y%m%d%H') AS tempo_id,
         CASE WHEN importo IS NULL OR isnan(importo) THEN 0.0 ELSE importo END AS importo,
         CASE WHEN tempo_erogazione_minuti IS NULL OR isnan(tempo_erogazione_minuti) THEN -1.0
              ELSE tempo_erogazione_minuti END AS tempo_erogazione_minuti,
         stato, {parsed_time_sql('data_ora')} AS istante, versioni, data_ora AS data_ora_testo
  FROM current_requests),
fact_requests AS (
  SELECT richiesta_id, cliente_id, fornitore_id, operatore_id, tempo_id, importo,
         tempo_erogazione_minuti, stato FROM fact_time)"""

FACT_REQUESTS_SQL = f"""WITH {FACT_CTE_SQL}
SELECT * FROM fact_requests"""


def time_parts_sql(tempo_id: str) -> str:
    """DuckDB select list of the calendar attributes of an hourly key."""
    y, m, d, h = (f"CAST(substr({tempo_id}, {a}, {b}) AS INTEGER)"
                  for a, b in ((1, 4), (5, 2), (7, 2), (9, 2)))
    return (f"{y} AS anno, {m} AS mese, {d} AS giorno, {h} AS ora, "
            f"dayname(make_date({y}, {m}, {d})) AS giorno_settimana")


TIME_DIMENSION_SQL = f"""WITH {FACT_CTE_SQL}
SELECT tempo_id, min(istante) AS data_ora, {time_parts_sql('tempo_id')}
FROM fact_time GROUP BY tempo_id"""
