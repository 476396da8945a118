"""Chronological order of current requests.

Sorting uses range partitioning on (request time, request id), whose
sampled boundaries split a crowded hour like any other range; numbering
then needs only the size of each sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.functions.time import parse_request_time
from servstar.operators.windows import number_in_order


def _timed_current(current: DataFrame) -> DataFrame:
    return (current.withColumn("_t", parse_request_time(F.col("data_ora")))
            .where(F.col("_t").isNotNull()))


def chronological_sort(current: DataFrame) -> DataFrame:
    """Current requests with a parsable time, ascending by time then request id."""
    return (_timed_current(current)
            .select("richiesta_id", F.col("_t").alias("data_ora"), "stato", "importo")
            .orderBy("data_ora", "richiesta_id"))


def chronological_ids(current: DataFrame) -> DataFrame:
    """Number current requests 1..N, without gaps, by request time then request id."""
    timed = _timed_current(current).select("richiesta_id", F.col("_t").alias("data_ora"))
    numbered = number_in_order(timed, ["data_ora", "richiesta_id"])
    return numbered.select(F.col("numero").cast("long"), "richiesta_id", "data_ora")


# Reference SQL (DuckDB, over the raw table ``richieste``) stating the same results.

def _sql(body: str) -> str:
    from servstar.operators.fact import FACT_CTE_SQL
    return f"WITH {FACT_CTE_SQL}\n{body}"


CHRONOLOGICAL_SORT_SQL = _sql("""SELECT richiesta_id, istante AS data_ora, stato, c.importo
FROM fact_time JOIN (SELECT richiesta_id, importo FROM current_requests) c USING (richiesta_id)
WHERE istante IS NOT NULL ORDER BY istante, richiesta_id""")

CHRONOLOGICAL_IDS_SQL = _sql("""SELECT row_number() OVER (ORDER BY istante, richiesta_id) AS numero,
  richiesta_id, istante AS data_ora FROM fact_time WHERE istante IS NOT NULL""")
