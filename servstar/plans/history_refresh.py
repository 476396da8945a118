"""Daily upkeep of the operator history, and of the zone and tier that past requests show.

Operator states are often registered late. Each one may open, close, split or join
validity periods, and so change what past requests show. A state only touches the
periods next to its own moment, so one pass over an operator's states, in order of
registration, tells what each date changed without building any earlier history anew.
The stretches of time whose state changed then meet the requests made in them.

A run works out the operators with newly registered states only, and writes only the
months of requests that changed. One log row publishes everything together; a stop
before it leaves the previous tables in place, and the next run applies the same dates.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servstar.operators.fact import fact_from_current
from servstar.operators.staff import month_number, operator_history_scd2, requests_with_operator_as_of
from servstar.operators.versions import current_requests, keep_last
from servstar.plans.daily import largest_per_day, pending_loads
from servstar.plans.store import StarStore
from servstar.session import materialise, scratch_folder

STATE = ["zona_competenza", "tipo_attivita"]
COUNTS = ["periodi_nuovi", "periodi_tolti", "periodi_cambiati"]
_CHANGES = "operatore_id string, giorno date, dal string, al string, " + ", ".join(f"{name} int" for name in COUNTS)


class Timeline:
    """One operator's states in order of the moment from which they hold, and where its periods start."""

    def __init__(self):
        self.moments: list[str] = []
        self.states: dict[str, tuple] = {}
        self.starts: list[str] = []

    def _period(self, start: str) -> tuple | None:
        """State and end of the period starting exactly at ``start``."""
        i = bisect_left(self.starts, start)
        if i == len(self.starts) or self.starts[i] != start:
            return None
        return self.states[start], self.starts[i + 1] if i + 1 < len(self.starts) else None

    def _state_at(self, moment: str) -> tuple:
        i = bisect_right(self.moments, moment)
        return self.states[self.moments[i - 1]] if i else (None, None)

    def _next(self, moment: str) -> str | None:
        i = bisect_right(self.moments, moment)
        return self.moments[i] if i < len(self.moments) else None

    def _starts_period(self, moment: str) -> bool:
        i = bisect_left(self.moments, moment)
        return i == 0 or self.states[self.moments[i - 1]] != self.states[moment]

    def apply(self, registered: dict[str, tuple]) -> tuple[list[int], list[tuple[str, str | None]]]:
        """Add or correct states by moment; returns new, lost and changed periods, and the stretches with another state."""
        shown = {moment: self._state_at(moment) for moment in registered}
        # only the registered moments and those right after them can start or stop starting a period
        edges = set(registered) | {self._next(moment) for moment in registered} - {None}
        before = {start: self._period(start) for start in edges | {
            self.starts[i - 1] for i in (bisect_left(self.starts, edge) for edge in edges) if i}}
        for moment, state in registered.items():
            if moment not in self.states:
                insort(self.moments, moment)
            self.states[moment] = state
        for edge in edges:
            i = bisect_left(self.starts, edge)
            listed = i < len(self.starts) and self.starts[i] == edge
            if listed and not self._starts_period(edge):
                del self.starts[i]
            elif not listed and self._starts_period(edge):
                self.starts.insert(i, edge)
        pairs = [(old, self._period(start)) for start, old in before.items()]
        counts = [sum(old is None and new is not None for old, new in pairs),
                  sum(old is not None and new is None for old, new in pairs),
                  sum(None not in (old, new) and old != new for old, new in pairs)]
        return counts, [(moment, self._next(moment)) for moment, state in registered.items() if state != shown[moment]]


def _changes_of_operators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (operatore_id, giorno, valido_dal, state), sorted by the first two, to changes per date."""
    rows = (row for batch in batches for row in batch.to_pylist())
    out: list[tuple] = []
    schema = pa.schema([("operatore_id", pa.string()), ("giorno", pa.date32()), ("dal", pa.string()), ("al", pa.string()),
                        *[(name, pa.int32()) for name in COUNTS]])

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    for operator, own in groupby(rows, lambda row: row["operatore_id"]):
        timeline = Timeline()
        for day, registered in groupby(own, lambda row: row["giorno"]):
            counts, stretches = timeline.apply({row["valido_dal"]: tuple(row[name] for name in STATE) for row in registered})
            out.append((operator, day, None, None, *counts))
            out.extend((operator, day, start, end, 0, 0, 0) for start, end in stretches)
        if len(out) >= 10_000:
            yield batch()
            out.clear()
    yield batch()


def history_changes(history: DataFrame) -> DataFrame:
    """What each registration date changed for each operator in ``history``.

    One row per operator and date counts its periods that are new, gone or changed. Further rows,
    with ``dal`` and ``al`` (open if null), are the stretches of time for which the date changed the
    operator's state. Records of one operator, moment and date are reduced to the last before they
    are shuffled; an operator's remaining states are gone through in one task.
    """
    daily = keep_last(history.withColumn("giorno", F.to_date("registrato_il")), ["operatore_id", "valido_dal", "giorno"],
                      ["registrato_il"], STATE)
    ordered = daily.select("operatore_id", "giorno", F.col("valido_dal").cast("string").alias("valido_dal"), *STATE)
    changes = ordered.repartition("operatore_id").sortWithinPartitions("operatore_id", "giorno").mapInArrow(
        _changes_of_operators, _CHANGES)
    return changes.withColumns({name: F.col(name).cast("timestamp_ntz") for name in ("dal", "al")})


def _corrected(stretches: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests per operator, date and month that show another state since that date: all, and those received before it."""
    span = requests.agg(F.min(month_number("istante")).alias("primo"), F.max(month_number("istante")).alias("ultimo")).first()
    first, last = (F.lit(value).cast("int") for value in span)
    start = F.greatest(month_number("dal"), first)
    end = F.least(F.coalesce(month_number("al"), last), last)
    spread = stretches.where(start <= end).select(
        F.col("operatore_id").alias("_operatore"), "giorno", "dal", "al", F.explode(F.sequence(start, end)).alias("_mese"))
    keyed = requests.withColumn("_m", month_number("istante"))
    met = keyed.join(spread, (F.col("operatore_id") == F.col("_operatore")) & (F.col("_m") == F.col("_mese"))
                     & (F.col("dal") <= F.col("istante")) & (F.col("al").isNull() | (F.col("istante") < F.col("al"))))
    earlier = F.to_date("ricevuto_il") < F.col("giorno")
    return met.groupBy("operatore_id", "giorno", "mese").agg(F.count(F.when(earlier, 1)).alias("richieste_corrette"))


def history_log(store: StarStore) -> DataFrame:
    """One row per registration date: periods new, gone and changed, and earlier requests corrected."""
    sums = [F.sum(name).cast("bigint").alias(name) for name in (*COUNTS, "richieste_corrette")]
    return store.table("conto_operatori").groupBy(F.col("giorno").alias("giorno_registrazione")).agg(*sums)


def refresh_operator_history(spark: SparkSession, root: str, history: DataFrame, richieste: DataFrame,
                             days_per_load: int | None = None, stop_after: int | None = None) -> DataFrame:
    """Apply every registration date with records not yet applied, oldest first; returns :func:`history_log`.

    ``storico_operatori`` under ``root`` then has the validity periods, as
    :func:`~servstar.operators.staff.operator_history_scd2` gives them for all records applied, and
    ``richieste_operatori`` every timed request with its operator's zone and tier at that time. Records that land
    after their registration date are applied by the next run. Corrected requests are counted among those known when
    an operator's states were last applied. New request records alone start no load; they are published with the next one.
    All pending dates make one load, unless ``days_per_load`` limits them; ``stop_after`` ends the call after so many.
    """
    store = StarStore(spark, root)
    dated = history.withColumn("ricevuto_il", F.col("registrato_il"))
    pending = pending_loads(store, dated, days_per_load)
    for number, days in enumerate(pending[:stop_after]):
        load, known = store.start(), store.parts()
        scratch = scratch_folder(spark, "operator-history")
        day = F.to_date("registrato_il")
        later = [date for waiting in pending[number + 1:] for date in waiting]
        new = history.where(day.isin(days))
        load.add("giorni_arrivo", new.groupBy(day.alias("giorno_arrivo")).agg(
            F.count(F.lit(1)).alias("righe"), F.count(F.lit(1)).alias("record_distinti")), largest_per_day)
        touched = materialise(new.select("operatore_id").distinct(), f"{scratch}/touched")
        own = history.where(~day.isin(later)).join(touched, "operatore_id", "left_semi")

        requests = materialise(fact_from_current(current_requests(richieste), "ricevuto_il").where("istante IS NOT NULL").select(
            "richiesta_id", "operatore_id", "istante", "ricevuto_il", F.date_format("istante", "yyyyMM").alias("mese")),
            f"{scratch}/requests")
        changes = materialise(history_changes(own), f"{scratch}/changes")
        corrected = materialise(_corrected(changes.where("dal IS NOT NULL"), requests), f"{scratch}/corrected")
        account = changes.where("dal IS NULL").select("operatore_id", "giorno", *COUNTS, F.lit(0).alias("richieste_corrette")).unionByName(
            corrected.select("operatore_id", "giorno", *[F.lit(0).alias(name) for name in COUNTS], "richieste_corrette"))
        account = account.groupBy("operatore_id", "giorno").agg(*[
            F.sum(name).alias(name) for name in (*COUNTS, "richieste_corrette")])
        periods = operator_history_scd2(own)
        if known:
            others = lambda name: store.table(name).join(touched, "operatore_id", "left_anti")
            account, periods = account.unionByName(others("conto_operatori")), periods.unionByName(others("storico_operatori"))
        load.replace("conto_operatori", account)
        periods = load.replace("storico_operatori", periods)

        # months whose requests are other ones than before, or show another state since one of these dates
        content = load.replace("mesi", requests.groupBy("mese").agg(
            F.count(F.lit(1)).alias("richieste"),
            F.sum(F.xxhash64("richiesta_id", "operatore_id", "istante").cast("decimal(38,0)")).alias("impronta")))
        months = content.select("mese")
        if known:
            moved = content.exceptAll(store.table("mesi")).select("mese").union(store.table("mesi").exceptAll(content).select("mese"))
            months = moved.union(corrected.where(F.col("giorno").isin(days)).select("mese"))
        months = [row.mese for row in months.distinct().collect()]
        shown = requests_with_operator_as_of(requests.where(F.col("mese").isin(months)), periods)
        load.replace_parts("richieste_operatori", shown.withColumn("mese", F.date_format("data_ora", "yyyyMM")), "mese", months)
        load.publish()
    return history_log(store)
