"""Daily refresh of the published star that views, exports and reports read.

Newly arrived request records change only the months of the fact that hold their
requests. Those months are written anew, all others stay as they are, and one log row
publishes the new months together with the time dimension, the three other dimensions
and the account of what each arrival day changed. A stop before that row leaves the
previous star in place, and the next run applies the same days again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.functions.numbers import as_money, round_money
from servstar.functions.time import time_attributes
from servstar.operators.dimensions import resolve_dimension
from servstar.operators.fact import FACT_COLUMNS
from servstar.operators.kpis import COMPLETED
from servstar.plans.daily import Arrivals, largest_per_day, pending_loads, running, summed
from servstar.plans.store import StarStore
from servstar.plans.warehouse import request_reasons, split_dimension
from servstar.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from servstar.sources.tables import conform

#: The part of the fact for requests without a readable time.
NO_MONTH = "senza"


def _month(tempo_id: str):
    return F.coalesce(F.substring(tempo_id, 1, 6), F.lit(NO_MONTH))


def _replace_months(load, arrivals: Arrivals) -> None:
    """Write the months of the fact that the touched requests were in or are in now."""
    months = [row[0] for row in arrivals.published().select(_month("dopo.tempo_id")).distinct().collect()]
    rows = arrivals.published().where("segno = 1").select("richiesta_id", "dopo.*")
    parts = {part: folder for part, folder in load.store.parts().get("fact_richieste", {}).items() if part in months}
    if parts:
        stored = load.store.spark.read.schema(STAR_SCHEMAS["fact_richieste"]).parquet(
            *[f"{load.store.root}/{folder}" for folder in parts.values()])
        rows = stored.join(arrivals.touched().select("richiesta_id"), "richiesta_id", "left_anti").select(*FACT_COLUMNS).unionByName(rows)
    load.replace_parts("fact_richieste", rows.withColumn("mese", _month("tempo_id")), "mese", months)


def _replace_hours(load, arrivals: Arrivals) -> None:
    """Count the requests at every request time, and write the hours that still have some."""
    def merged(rows: DataFrame) -> DataFrame:
        return summed(rows, "tempo_id", "istante").where("richieste != 0")

    moved = arrivals.published().select("dopo.tempo_id", "istante", F.col("segno").cast("long").alias("richieste"))
    known = "orari" in load.store.parts()
    times = load.add("orari", merged(moved), merged)
    if known:
        times = merged(times.unionByName(load.store.table("orari")))
    hours = times.groupBy("tempo_id").agg(F.min("istante").alias("data_ora"))
    load.replace("dim_tempo", hours.select("tempo_id", "data_ora", *time_attributes(F.col("tempo_id"))), STAR_SCHEMAS["dim_tempo"])


def _amount(row: str):
    return F.when(F.col(f"{row}.stato") == COMPLETED, as_money(F.col(f"{row}.importo")))


def _account(changes: DataFrame) -> DataFrame:
    """What each arrival day changed, as signed numbers that add up over all loads."""
    first = F.col("prima").isNull()
    signed = {"nuove": first.cast("int"), "cambiate": (~first & ~F.col("dopo").eqNullSafe(F.col("prima"))).cast("int"),
              "completate": _amount("dopo").isNotNull().cast("int") - _amount("prima").isNotNull().cast("int"),
              "incasso": F.coalesce(_amount("dopo"), F.lit(0)) - F.coalesce(_amount("prima"), F.lit(0))}
    return changes.groupBy("giorno_arrivo").agg(*[F.sum(F.col("segno") * value).alias(name) for name, value in signed.items()])


def refresh_log(store: StarStore) -> DataFrame:
    """One row per arrival day: its distinct records, new and changed requests, and the fact's size and revenue after it."""
    days = largest_per_day(store.table("giorni_arrivo"))
    account = summed(store.table("conto_giorni"), "giorno_arrivo")
    revenue = F.when(running("completate") > 0, round_money(running("incasso")))
    return days.join(account, "giorno_arrivo").select(
        "giorno_arrivo", "record_distinti", F.col("nuove").alias("richieste_nuove"), F.col("cambiate").alias("richieste_cambiate"),
        running("nuove").alias("numero_richieste"), revenue.alias("importo_totale"))


def refresh_published_star(spark: SparkSession, root: str, clienti: DataFrame, fornitori: DataFrame, operatori: DataFrame,
                           richieste: DataFrame, days_per_load: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Apply every arrival day with records not yet applied to the star under ``root``; returns :func:`refresh_log`.

    After a day the fact and the time dimension equal those of all records received up
    to its end. All pending days make one load, unless ``days_per_load`` limits them;
    ``stop_after`` ends the call after so many loads. The three other dimensions are
    published as given now, one row per key.
    """
    store = StarStore(spark, root)
    for days in pending_loads(store, richieste, days_per_load)[:stop_after]:
        load = store.start()
        arrivals = Arrivals(load, richieste, days)
        _replace_months(load, arrivals)
        _replace_hours(load, arrivals)
        load.add("conto_giorni", _account(arrivals.changes), lambda rows: summed(rows, "giorno_arrivo"))
        for name, rows in (("clienti", clienti), ("fornitori", fornitori), ("operatori", operatori)):
            load.replace(f"dim_{name}", resolve_dimension(rows, name), STAR_SCHEMAS[f"dim_{name}"])
        load.publish()
    return refresh_log(store)


def _gate_account(changes: DataFrame) -> DataFrame:
    """How many requests each arrival day had accepted, held back and released, as signed numbers."""
    held, was_held = F.col("motivi") != "", F.coalesce(F.col("motivi_prima") != "", F.lit(False))
    known = F.col("motivi_prima").isNotNull()
    signed = {"accettate": (~held).cast("int") - (known & ~was_held).cast("int"),
              "trattenute": held.cast("int") - was_held.cast("int"), "nuove_trattenute": (held & ~was_held).cast("int"),
              "ritirate": (held & known & ~was_held).cast("int"), "rilasciate": (~held & was_held).cast("int")}
    return changes.groupBy("giorno_arrivo").agg(*[F.sum(F.col("segno") * value).alias(name) for name, value in signed.items()])


def gate_log(store: StarStore) -> DataFrame:
    """One row per arrival day: requests accepted and held after it, and those newly held, withdrawn and released."""
    account = summed(store.table("conto_controlli"), "giorno_arrivo")
    return largest_per_day(store.table("giorni_arrivo")).join(account, "giorno_arrivo").select(
        "giorno_arrivo", running("accettate").alias("accettate"), running("trattenute").alias("trattenute"),
        "nuove_trattenute", "ritirate", "rilasciate")


def refresh_star_with_checks(spark: SparkSession, root: str, clienti: DataFrame, fornitori: DataFrame, operatori: DataFrame,
                             richieste: DataFrame, days_per_load: int | None = None, stop_after: int | None = None) -> DataFrame:
    """The daily refresh behind the checks of the tolerant load; returns :func:`gate_log`.

    A request whose current record fails a check is held back: it leaves the fact, if an
    earlier version was there, and stands in ``quarantena`` with its reasons until a sound
    version arrives. Keys are checked against the dimensions given now, for requests with
    new records; start a new folder after dimensions were corrected.
    """
    store = StarStore(spark, root)
    inputs = {"clienti": clienti, "fornitori": fornitori, "operatori": operatori}
    split = {name: split_dimension(conform(rows, RAW_SCHEMAS[name]), name) for name, rows in inputs.items()}
    for days in pending_loads(store, richieste, days_per_load)[:stop_after]:
        load = store.start()
        keys = [load.replace(f"dim_{name}", accepted, STAR_SCHEMAS[f"dim_{name}"]) for name, (accepted, _) in split.items()]
        arrivals = Arrivals(load, richieste, days, lambda records: request_reasons(records, *keys))
        _replace_months(load, arrivals)
        _replace_hours(load, arrivals)
        load.add("conto_controlli", _gate_account(arrivals.changes), lambda rows: summed(rows, "giorno_arrivo"))
        held = arrivals.touched().where("motivi != ''").select(
            F.lit("richieste").alias("tabella"), F.col("richiesta_id").alias("chiave"), "motivi")
        if "quarantena" in store.parts():
            touched = arrivals.touched().select(F.col("richiesta_id").alias("chiave"))
            held = held.unionByName(store.table("quarantena").where("tabella = 'richieste'").join(touched, "chiave", "left_anti"))
        for _, rejected in split.values():
            held = held.unionByName(rejected)
        load.replace("quarantena", held)
        load.publish()
    return gate_log(store)
