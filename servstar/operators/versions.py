"""Request records and their versions.

The request feed delivers a request more than once: exact redeliveries and
later versions written when an open request is closed. These operators pick
one record per request by an explicit, input-order-independent rule, with
one shuffle on ``richiesta_id`` after a map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servstar.functions.time import micros_between, parse_request_time

RECORD_COLUMNS = ["richiesta_id", "cliente_id", "fornitore_id", "operatore_id", "data_ora",
                  "importo", "tempo_erogazione_minuti", "stato", "ricevuto_il"]
# Tie-break between different records delivered at the same instant: these
# columns in this order, text in code-point order, NULL lowest, NaN highest.
VERSION_TIE_BREAK = ["stato", "importo", "tempo_erogazione_minuti", "data_ora",
                     "cliente_id", "fornitore_id", "operatore_id"]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str],
          tie_break: Sequence[str] | None, last: bool, count_as: str | None) -> DataFrame:
    tie = [c for c in (tie_break if tie_break is not None else df.columns)
           if c not in keys and c not in order]
    carried = [c for c in df.columns if c not in keys and c not in order and c not in tie]
    rank = F.struct(*order, *tie, *carried)
    chosen = (F.max if last else F.min)(rank).alias("_chosen")
    aggs = [chosen] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    # The map-side partial aggregate keeps one row per key and task before the
    # shuffle, so even a key delivered millions of times never lands whole in
    # one task.
    picked = df.groupBy(*keys).agg(*aggs)
    rest = [c for c in df.columns if c not in keys]
    out = [F.col(k) for k in keys] + [F.col(f"_chosen.{c}").alias(c) for c in rest]
    return picked.select(*out, *([F.col(count_as)] if count_as else []))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least by ``order``, then by ``tie_break`` columns.

    Struct ordering puts NULL lowest and NaN above every number, and text
    compares in code-point order, so the choice does not depend on input
    order or partitioning. Without ``tie_break`` the remaining columns are
    compared in table order; columns outside ``order`` and ``tie_break`` are
    carried along (and compared last).
    """
    return _pick(df, keys, order, tie_break, last=False, count_as=None)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              tie_break: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """One row per key: the greatest by ``order`` and ``tie_break``; see :func:`keep_first`."""
    return _pick(df, keys, order, tie_break, last=True, count_as=count_as)


def current_requests(richieste: DataFrame) -> DataFrame:
    """Each request's current record: the latest delivered, plus ``versioni``.

    The latest ``ricevuto_il`` wins; different records tied there are
    ordered by :data:`VERSION_TIE_BREAK` and the last one is kept. Exact
    copies are one record. ``versioni`` counts the raw rows of the id.
    """
    return keep_last(richieste.select(*RECORD_COLUMNS), ["richiesta_id"], ["ricevuto_il"],
                     VERSION_TIE_BREAK, count_as="versioni")


def dedup_keep_first(richieste: DataFrame, keys: Sequence[str] = ("richiesta_id",),
                     order: Sequence[str] = ("ricevuto_il",)) -> DataFrame:
    """Each key's first record by ``order`` (default: each request's first delivery)."""
    return keep_first(richieste.select(*RECORD_COLUMNS), list(keys), list(order),
                      VERSION_TIE_BREAK)


def _distinct_records(richieste: DataFrame) -> DataFrame:
    # Partial aggregation collapses exact copies before the shuffle.
    return (richieste.select(*RECORD_COLUMNS)
            .groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copie")))


def conflicting_request_versions(richieste: DataFrame) -> DataFrame:
    """Requests delivered in two or more differing versions.

    Returns the number of distinct records, the first and last arrival and
    the status of the current record.
    """
    tie = F.struct("ricevuto_il", *VERSION_TIE_BREAK)
    per_id = (_distinct_records(richieste).groupBy("richiesta_id").agg(
        F.count(F.lit(1)).alias("versioni_distinte"),
        F.min("ricevuto_il").alias("primo_ricevuto"),
        F.max("ricevuto_il").alias("ultimo_ricevuto"),
        F.max(tie).alias("_current")))
    return (per_id.where(F.col("versioni_distinte") >= 2)
            .select("richiesta_id", "versioni_distinte", "primo_ricevuto", "ultimo_ricevuto",
                    F.col("_current.stato").alias("stato_finale")))


def status_transitions(richieste: DataFrame) -> DataFrame:
    """How status moved from each request's first to its current record.

    Only requests with at least two distinct records take part; one row per
    (initial, final) status pair with the number of requests.
    """
    first = F.struct("ricevuto_il", *VERSION_TIE_BREAK)
    per_id = (_distinct_records(richieste).groupBy("richiesta_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(first).alias("_first"), F.max(first).alias("_last")))
    return (per_id.where(F.col("n") >= 2)
            .groupBy(F.col("_first.stato").alias("stato_iniziale"),
                     F.col("_last.stato").alias("stato_finale"))
            .agg(F.count(F.lit(1)).alias("richieste")))


def late_arrivals(richieste: DataFrame, max_hours: int = 48) -> DataFrame:
    """Distinct records that reached the warehouse more than ``max_hours`` after their time."""
    parsed = richieste.select(*RECORD_COLUMNS,
                              parse_request_time(F.col("data_ora")).alias("istante"))
    late = parsed.where(F.col("ricevuto_il") > F.col("istante") + F.make_dt_interval(
        F.lit(0), F.lit(max_hours)))
    return (late.dropDuplicates(RECORD_COLUMNS)
            .select("richiesta_id", F.col("istante").alias("data_ora"), "ricevuto_il",
                    (micros_between(F.col("istante"), F.col("ricevuto_il")) / F.lit(3.6e9))
                    .alias("ritardo_ore")))


# Reference SQL (DuckDB, over the raw table ``richieste``) stating the same results.

VERSION_ORDER_DESC_SQL = ("ricevuto_il DESC, stato DESC NULLS LAST, importo DESC NULLS LAST, "
                       "tempo_erogazione_minuti DESC NULLS LAST, data_ora DESC NULLS LAST, "
                       "cliente_id DESC NULLS LAST, fornitore_id DESC NULLS LAST, "
                       "operatore_id DESC NULLS LAST")
_VERSION_ORDER_ASC = ("ricevuto_il ASC, stato ASC NULLS FIRST, importo ASC NULLS FIRST, "
                      "tempo_erogazione_minuti ASC NULLS FIRST, data_ora ASC NULLS FIRST, "
                      "cliente_id ASC NULLS FIRST, fornitore_id ASC NULLS FIRST, "
                      "operatore_id ASC NULLS FIRST")
_RECORD_LIST = ", ".join(RECORD_COLUMNS)

CURRENT_REQUESTS_CTE_SQL = f"""current_requests AS (
  SELECT {_RECORD_LIST}, versioni FROM (
    SELECT {_RECORD_LIST},
           count(*) OVER (PARTITION BY richiesta_id) AS versioni,
           row_number() OVER (PARTITION BY richiesta_id ORDER BY {VERSION_ORDER_DESC_SQL}) AS rn
    FROM richieste) WHERE rn = 1)"""

FIRST_DELIVERY_CTE_SQL = f"""first_delivery AS (
  SELECT {_RECORD_LIST} FROM (
    SELECT {_RECORD_LIST},
           row_number() OVER (PARTITION BY richiesta_id ORDER BY {_VERSION_ORDER_ASC}) AS rn
    FROM richieste) WHERE rn = 1)"""

CURRENT_REQUESTS_SQL = f"""WITH {CURRENT_REQUESTS_CTE_SQL}
SELECT {_RECORD_LIST}, versioni FROM current_requests"""

DEDUP_KEEP_FIRST_SQL = f"""WITH {FIRST_DELIVERY_CTE_SQL}
SELECT {_RECORD_LIST} FROM first_delivery"""

_DISTINCT_RECORDS_CTE_SQL = f"""distinct_records AS (SELECT DISTINCT {_RECORD_LIST} FROM richieste),
multi AS (SELECT richiesta_id, count(*) AS versioni_distinte, min(ricevuto_il) AS primo_ricevuto,
                 max(ricevuto_il) AS ultimo_ricevuto
          FROM distinct_records GROUP BY richiesta_id HAVING count(*) >= 2)"""

CONFLICTING_REQUEST_VERSIONS_SQL = f"""WITH {CURRENT_REQUESTS_CTE_SQL}, {_DISTINCT_RECORDS_CTE_SQL}
SELECT m.richiesta_id, m.versioni_distinte, m.primo_ricevuto, m.ultimo_ricevuto,
       c.stato AS stato_finale
FROM multi m JOIN current_requests c USING (richiesta_id)"""

STATUS_TRANSITIONS_SQL = f"""WITH {CURRENT_REQUESTS_CTE_SQL}, {FIRST_DELIVERY_CTE_SQL},
{_DISTINCT_RECORDS_CTE_SQL}
SELECT f.stato AS stato_iniziale, c.stato AS stato_finale, count(*) AS richieste
FROM multi m JOIN current_requests c USING (richiesta_id) JOIN first_delivery f USING (richiesta_id)
GROUP BY 1, 2"""


def _late_arrivals_sql() -> str:
    from servstar.operators.sqltext import parsed_time_sql
    return f"""SELECT richiesta_id, istante AS data_ora, ricevuto_il,
  CAST(epoch_us(ricevuto_il) - epoch_us(istante) AS DOUBLE) / 3600000000.0 AS ritardo_ore
FROM (SELECT *, {parsed_time_sql('data_ora')} AS istante
      FROM (SELECT DISTINCT {_RECORD_LIST} FROM richieste))
WHERE istante IS NOT NULL AND ricevuto_il > istante + INTERVAL 48 HOUR"""


LATE_ARRIVALS_SQL = _late_arrivals_sql()


CLOSING_STATUSES = ["Completata", "Annullata"]


def request_closing_times(richieste: DataFrame) -> DataFrame:
    """Hours from each request's time to the arrival of its first closing record.

    The closing record is the earliest-arriving record whose status is
    exactly ``Completata`` or ``Annullata`` (ties broken like
    :func:`keep_first`). Requests without a parsable time or without a
    closing record are left out. Shows how long requests stay open before
    the warehouse learns their outcome.
    """
    closing = richieste.select(*RECORD_COLUMNS).where(F.col("stato").isin(CLOSING_STATUSES))
    first = keep_first(closing, ["richiesta_id"], ["ricevuto_il"], VERSION_TIE_BREAK)
    timed = first.withColumn("_t", parse_request_time(F.col("data_ora"))).where(
        F.col("_t").isNotNull())
    return timed.select("richiesta_id", F.col("_t").alias("data_ora"),
                        F.col("stato").alias("stato_chiusura"),
                        F.col("ricevuto_il").alias("chiusura_ricevuta_il"),
                        (micros_between(F.col("_t"), F.col("ricevuto_il")) / F.lit(3.6e9))
                        .alias("ore_alla_chiusura"))


def _closing_sql() -> str:
    from servstar.operators.sqltext import parsed_time_sql
    return f"""SELECT richiesta_id, t AS data_ora, stato AS stato_chiusura,
  ricevuto_il AS chiusura_ricevuta_il,
  CAST(epoch_us(ricevuto_il) - epoch_us(t) AS DOUBLE) / 3600000000.0 AS ore_alla_chiusura
FROM (SELECT *, {parsed_time_sql('data_ora')} AS t, row_number() OVER (PARTITION BY richiesta_id
        ORDER BY {_VERSION_ORDER_ASC}) AS rn
      FROM richieste WHERE stato IN ('Completata', 'Annullata'))
WHERE rn = 1 AND t IS NOT NULL"""


REQUEST_CLOSING_TIMES_SQL = _closing_sql()
