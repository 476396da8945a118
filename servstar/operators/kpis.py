"""The four headline KPIs, overall and per slice.

* ``numero_richieste`` – requests in the fact, every status counted;
* ``importo_totale`` – revenue of requests whose status is exactly
  ``Completata`` (negative amounts included), rounded to cents;
* ``tempo_medio_erogazione`` – mean minutes of completed requests with a
  duration of at least 0;
* ``percentuale_fidelizzazione`` – share of customer groups with more than
  one request (NULL customers form one group).

All four are computed in one pass: a partial aggregate per (slice, customer)
that absorbs hot customers on the map side, then one aggregate per slice.
Retention is not additive, so it is always computed inside each slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money, rounded_ratio
from servstar.functions.text import format_euro, shortest_decimal_text
from servstar.operators.dimensions import DIMENSIONS, dimension_lookup
from servstar.operators.sqltext import as_money_sql, money_sql, ratio_sql

COMPLETED = "Completata"
KPI_COLUMNS = ["numero_richieste", "importo_totale", "tempo_medio_erogazione",
               "percentuale_fidelizzazione"]


def is_completed() -> Column:
    """Status is exactly ``Completata``: case and surrounding spaces matter."""
    return F.col("stato") == F.lit(COMPLETED)


def has_valid_minutes() -> Column:
    """Completed with a usable duration (0 counts, any negative is excluded)."""
    return is_completed() & (F.col("tempo_erogazione_minuti") >= 0)


def completed_amount() -> Column:
    """The exact amount of a completed request, NULL for other statuses."""
    return F.when(is_completed(), as_money(F.col("importo")))


def _per_customer(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    return facts.groupBy(*by, "cliente_id").agg(
        F.count("richiesta_id").alias("_n"),
        F.sum(completed_amount()).alias("_rev"),
        F.sum(F.when(has_valid_minutes(), as_money(F.col("tempo_erogazione_minuti"))))
        .alias("_min_sum"),
        F.count(F.when(has_valid_minutes(), F.lit(1))).alias("_min_n"))


def _finish(partials: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    totals = partials.groupBy(*by).agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"),
        F.sum("_min_sum").alias("_min_sum"), F.sum("_min_n").alias("_min_n"),
        F.count(F.when(F.col("_n") > 1, F.lit(1))).alias("_repeat"),
        F.count(F.lit(1)).alias("_groups"))
    return totals.select(
        *totals.columns[:len(by)],
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("numero_richieste"),
        round_money(F.col("_rev")).alias("importo_totale"),
        rounded_ratio(F.col("_min_sum"), F.col("_min_n")).alias("tempo_medio_erogazione"),
        rounded_ratio(F.col("_repeat") * F.lit(100), F.col("_groups"))
        .alias("percentuale_fidelizzazione"))


def kpi_slices(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The four KPIs per distinct combination of ``by`` columns (NULL is a value).

    With no columns it returns the single summary row, which on an empty
    fact is (0, NULL, NULL, NULL).
    """
    return _finish(_per_customer(facts, list(by)), list(by))


def kpi_by_attributes(facts: DataFrame, dims: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """The four KPIs per combination of attributes of ``dims`` (raw dimensions by name) and fact columns.

    Requests are first counted per combination of keys. A customer with a third
    of all rows thus reaches the joins as few rows, and no task gets them all.
    """
    return _finish(_per_customer_by(facts, dims, by), by)


def _per_customer_by(facts: DataFrame, dims: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    keys = [DIMENSIONS[name][0] for name in dims if name != "clienti"]
    own = [column for column in by if column in facts.columns and column not in keys]
    counted = _per_customer(facts, [*keys, *own])
    for name, dim in dims.items():
        counted = dimension_lookup(counted, dim, name)
    return _added_up(counted, by)


def _added_up(counted: DataFrame, by: Sequence[str]) -> DataFrame:
    return counted.groupBy(*by, "cliente_id").agg(*[F.sum(c).alias(c) for c in ("_n", "_rev", "_min_sum", "_min_n")])


def kpi_by_each(facts: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The four KPIs per value of each of ``attributes`` on its own: attributo (its name), valore and the KPIs.

    Requests are counted per customer and attributes and dealt out by customer
    before each row counts once per attribute, so those copies are never sent.
    """
    counted = _per_customer(facts, attributes).repartition("cliente_id")
    each = counted.select("cliente_id", "_n", "_rev", "_min_sum", "_min_n", F.inline(F.array(*[
        F.struct(F.lit(name).alias("attributo"), F.col(name).alias("valore")) for name in attributes])))
    return _finish(_added_up(each, ["attributo", "valore"]), ["attributo", "valore"])


def kpi_summary(facts: DataFrame) -> DataFrame:
    """All four KPIs in one row, from a single scan of the fact."""
    return kpi_slices(facts, ())


def kpi_total_requests(facts: DataFrame) -> DataFrame:
    """Request volume: fact rows with a request id, every status."""
    return facts.agg(F.count("richiesta_id").alias("numero_richieste"))


def kpi_total_revenue(facts: DataFrame) -> DataFrame:
    """Completed revenue, summed exactly and rounded once to cents; NULL if none."""
    return facts.agg(round_money(F.sum(completed_amount())).alias("importo_totale"))


def kpi_avg_service_time(facts: DataFrame) -> DataFrame:
    """Mean minutes of completed requests with a duration of at least 0; NULL if none."""
    valid = has_valid_minutes()
    return facts.agg(rounded_ratio(
        F.sum(F.when(valid, as_money(F.col("tempo_erogazione_minuti")))),
        F.count(F.when(valid, F.lit(1)))).alias("tempo_medio_erogazione"))


def requests_per_customer(facts: DataFrame) -> DataFrame:
    """Requests per customer group, with a repeat-customer flag."""
    return (facts.groupBy("cliente_id").agg(F.count("richiesta_id").alias("num_richieste"))
            .select("cliente_id", "num_richieste",
                    F.when(F.col("num_richieste") > 1, 1).otherwise(0).alias("cliente_di_ritorno")))


def kpi_retention(facts: DataFrame) -> DataFrame:
    """Percentage of customer groups with more than one request; NULL on an empty fact."""
    groups = requests_per_customer(facts)
    return groups.agg(rounded_ratio(F.sum("cliente_di_ritorno") * F.lit(100),
                                    F.count(F.lit(1))).alias("percentuale_fidelizzazione"))


def kpi_defaults(summary: DataFrame) -> DataFrame:
    """The summary with every missing KPI shown as zero, for a report card."""
    return summary.select(
        F.coalesce("numero_richieste", F.lit(0)).cast("long").alias("numero_richieste"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in KPI_COLUMNS[1:]])


def format_kpis(summary: DataFrame) -> DataFrame:
    """Display labels of the summary: '€ 2,800,398.25', '90.98 minuti', '79.83%'."""
    z = kpi_defaults(summary)
    return z.select(
        F.col("numero_richieste").cast("string").alias("testo_richieste"),
        format_euro(F.col("importo_totale")).alias("testo_incasso"),
        F.concat(shortest_decimal_text(F.col("tempo_medio_erogazione")), F.lit(" minuti"))
        .alias("testo_tempo"),
        F.concat(shortest_decimal_text(F.col("percentuale_fidelizzazione")), F.lit("%"))
        .alias("testo_fidelizzazione"))


def kpi_cube(facts: DataFrame, dims: dict[str, DataFrame],
             attributes: Sequence[str] = ("zona", "categoria_servizio", "tipo_attivita")) -> DataFrame:
    """The four KPIs for every subset of ``attributes``, grand total included.

    ``livello`` is a bit mask of the kept attributes (the first attribute is
    the highest bit), so 0 is the grand total. The fact is reduced to one
    row per combination of keys before it joins ``dims``, and to one per
    (attributes, customer) before the grouping sets expand it; the customer is part of every set so retention stays exact per cell.
    """
    attrs = list(attributes)
    partial = _per_customer_by(facts, dims, attrs)
    subsets = [[a for i, a in enumerate(attrs) if mask >> (len(attrs) - 1 - i) & 1]
               for mask in range(2 ** len(attrs))]
    expanded = partial.groupingSets([[*s, "cliente_id"] for s in subsets], *attrs, "cliente_id").agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"),
        F.sum("_min_sum").alias("_min_sum"), F.sum("_min_n").alias("_min_n"),
        *[F.grouping(a).alias(f"_g{i}") for i, a in enumerate(attrs)])
    level = sum((1 - F.col(f"_g{i}")) * (2 ** (len(attrs) - 1 - i)) for i in range(len(attrs)))
    with_level = expanded.select(level.cast("int").alias("livello"), *attrs, "cliente_id",
                                 "_n", "_rev", "_min_sum", "_min_n")
    return _finish(with_level, ["livello", *attrs])


# Reference SQL fragments (DuckDB). ``source`` is a relation with fact columns.

def kpi_select_sql(source: str, by: Sequence[str] = (), where: str = "TRUE") -> str:
    """DuckDB query of the four KPIs per ``by`` over ``source``."""
    keys = ", ".join(by)
    key_list = f"{keys}, " if by else ""
    group = f"GROUP BY {keys}" if by else ""
    return f"""SELECT {key_list}
  CAST(coalesce(sum(n), 0) AS BIGINT) AS numero_richieste,
  {money_sql('sum(rev)')} AS importo_totale,
  {ratio_sql('sum(min_sum)', 'sum(min_n)')} AS tempo_medio_erogazione,
  {ratio_sql('100 * count(*) FILTER (WHERE n > 1)', 'count(*)')} AS percentuale_fidelizzazione
FROM (
  SELECT {key_list} cliente_id, count(richiesta_id) AS n,
    sum(CASE WHEN stato = 'Completata' THEN {as_money_sql('importo')} END) AS rev,
    sum(CASE WHEN stato = 'Completata' AND tempo_erogazione_minuti >= 0
             THEN {as_money_sql('tempo_erogazione_minuti')} END) AS min_sum,
    count(CASE WHEN stato = 'Completata' AND tempo_erogazione_minuti >= 0 THEN 1 END) AS min_n
  FROM {source} WHERE {where} GROUP BY {key_list} cliente_id) per_customer
{group}"""


def _kpi_sql(by: Sequence[str] = (), source: str = "fact_time", extra: str = "") -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    return f"WITH {STAR_CTE_SQL}{extra}\n{kpi_select_sql(source, by)}"


KPI_SUMMARY_SQL = _kpi_sql()
KPI_TOTAL_REQUESTS_SQL = _kpi_sql().replace("SELECT \n", "SELECT numero_richieste FROM (SELECT \n", 1) + ")"
KPI_TOTAL_REVENUE_SQL = _kpi_sql().replace("SELECT \n", "SELECT importo_totale FROM (SELECT \n", 1) + ")"
KPI_AVG_SERVICE_TIME_SQL = (_kpi_sql().replace("SELECT \n", "SELECT tempo_medio_erogazione FROM (SELECT \n", 1)
                            + ")")
KPI_RETENTION_SQL = (_kpi_sql().replace("SELECT \n", "SELECT percentuale_fidelizzazione FROM (SELECT \n", 1)
                     + ")")
KPI_BY_CUSTOMER_ZONE_SQL = _kpi_sql(["zona"], "star")
KPI_BY_SUPPLIER_CATEGORY_SQL = _kpi_sql(["categoria_servizio"], "star")
KPI_BY_OPERATOR_TYPE_SQL = _kpi_sql(["tipo_attivita"], "star")
KPI_BY_SUPPLIER_SQL = _kpi_sql(["fornitore_id"])
KPI_BY_OPERATOR_SQL = _kpi_sql(["operatore_id"])
KPI_BY_MONTH_SQL = _kpi_sql(["anno", "mese"], "star")
KPI_BY_HOUR_OF_DAY_SQL = _kpi_sql(["ora"], "star")
KPI_BY_WEEKDAY_SQL = _kpi_sql(["giorno_settimana"], "star")
KPI_BY_DIMENSION_SQL = _kpi_sql(["zona", "categoria_servizio"], "star")
KPI_BY_DAY_SQL = _kpi_sql(["giorno_data"], "star_day",
                          ",\nstar_day AS (SELECT *, make_date(anno, mese, giorno) AS giorno_data FROM star)")

def _requests_per_customer_sql() -> str:
    from servstar.operators.fact import FACT_CTE_SQL
    return f"""WITH {FACT_CTE_SQL}
SELECT cliente_id, count(richiesta_id) AS num_richieste,
       CAST(CASE WHEN count(richiesta_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS cliente_di_ritorno
FROM fact_requests GROUP BY cliente_id"""


REQUESTS_PER_CUSTOMER_SQL = _requests_per_customer_sql()


def _cube_sql() -> str:
    from servstar.operators.dimensions import STAR_CTE_SQL
    parts = []
    attrs = ["zona", "categoria_servizio", "tipo_attivita"]
    for mask in range(8):
        kept = [a for i, a in enumerate(attrs) if mask >> (2 - i) & 1]
        inner = kpi_select_sql("star", kept)
        cols = ", ".join(a if a in kept else f"CAST(NULL AS VARCHAR) AS {a}" for a in attrs)
        parts.append(f"SELECT CAST({mask} AS INTEGER) AS livello, {cols}, numero_richieste, "
                     f"importo_totale, tempo_medio_erogazione, percentuale_fidelizzazione "
                     f"FROM ({inner})")
    return f"WITH {STAR_CTE_SQL}\n" + "\nUNION ALL\n".join(parts)


KPI_CUBE_SQL = _cube_sql()

FORMAT_KPIS_SQL = _kpi_sql().replace("SELECT \n", """SELECT CAST(numero_richieste AS VARCHAR) AS testo_richieste,
  '€ ' || format('{:,.2f}', coalesce(importo_totale, 0.0)) AS testo_incasso,
  CAST(coalesce(tempo_medio_erogazione, 0.0) AS VARCHAR) || ' minuti' AS testo_tempo,
  CAST(coalesce(percentuale_fidelizzazione, 0.0) AS VARCHAR) || '%' AS testo_fidelizzazione
FROM (SELECT \n""", 1) + ")"
