"""Operators built for hot keys stay exact when one customer holds a third of the rows."""

from __future__ import annotations

import datetime as dt
import random

from servstar.operators import customers, fact, staff
from servstar.schemas import RICHIESTE, VARIAZIONI_OPERATORI


def hot_requests(spark, n=3000, seed=5):
    # requests made up for the test: CLI_HOT holds a third of them, some at equal times
    rng = random.Random(seed)
    start = dt.datetime(2025, 4, 1)
    rows = []
    for i in range(n):
        who = "CLI_HOT" if i % 3 == 0 else f"CLI_{rng.randint(1, 200):04d}"
        when = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 40))
        if i % 50 == 0 and rows:
            when = dt.datetime.strptime(rows[-1][4], "%Y-%m-%d %H:%M:%S")
        rows.append((f"REQ_{i:06d}", who, "FOR_1", f"OPE_{i % 7}", when.strftime("%Y-%m-%d %H:%M:%S"),
                     10.0, 30.0, "Completata", when + dt.timedelta(hours=2)))
    return rows, spark.createDataFrame(rows, RICHIESTE)


def test_request_gaps_with_a_hot_customer(spark):
    rows, richieste = hot_requests(spark)
    got = {r.richiesta_id: r.minuti_dal_precedente
           for r in customers.customer_request_gaps(fact.fact_with_time(richieste)).collect()}
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r[1], []).append((r[4], r[0]))
    expected = {}
    for items in by_customer.values():
        items.sort()
        prev = None
        for text, rid in items:
            t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            expected[rid] = None if prev is None else int((t - prev).total_seconds() // 60)
            prev = t
    assert got == expected


def test_as_of_join_with_a_hot_operator(spark):
    rows, richieste = hot_requests(spark)
    # operator history made up for the test: OPE_0 changes zone every few days
    changes = [("OPE_0", f"Z{k % 3}", "Standard", dt.datetime(2025, 3, 25) + dt.timedelta(days=3 * k),
                dt.datetime(2025, 3, 25) + dt.timedelta(days=3 * k, hours=1)) for k in range(20)]
    history = spark.createDataFrame(changes, VARIAZIONI_OPERATORI)
    periods = staff.operator_history_scd2(history)
    got = {r.richiesta_id: r.zona_competenza for r in staff.requests_with_operator_as_of(
        fact.fact_with_time(richieste), periods).collect()}
    for r in rows:
        t = dt.datetime.strptime(r[4], "%Y-%m-%d %H:%M:%S")
        zone = None
        if r[3] == "OPE_0":
            for _, z, _, start, _ in changes:
                if start <= t:
                    zone = z
        assert got[r[0]] == zone


def test_history_periods_match_brute_force(spark):
    # history made up for the test: several changes a day, later corrections, repeated states
    rng = random.Random(11)
    rows = []
    for op in ("OPE_A", "OPE_B", "OPE_C"):
        for k in range(300 if op == "OPE_A" else 20):
            start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 60))
            zone = rng.choice(["Centro", "Sud", None])
            tier = rng.choice(["Standard", "Premium"])
            rows.append((op, zone, tier, start, start + dt.timedelta(hours=rng.randint(0, 48))))
    history = spark.createDataFrame(rows, VARIAZIONI_OPERATORI)
    got = {(r[0], r[3]): tuple(r) for r in staff.operator_history_scd2(history).collect()}

    def key(v):
        return (v is not None, v or "")

    expected = []
    for op in sorted({r[0] for r in rows}):
        best = {}
        for r in rows:
            if r[0] != op:
                continue
            rank = (r[4], key(r[1]), key(r[2]))
            if r[3] not in best or rank > best[r[3]][0]:
                best[r[3]] = (rank, r)
        kept, prev = [], None
        for start in sorted(best):
            r = best[start][1]
            if prev is None or (r[1], r[2]) != prev:
                kept.append(r)
            prev = (r[1], r[2])
        for i, r in enumerate(kept):
            end = kept[i + 1][3] if i + 1 < len(kept) else None
            expected.append((op, r[1], r[2], r[3], end, end is None))
    assert got == {(e[0], e[3]): e for e in expected}


def test_current_record_of_a_hot_request(spark):
    from servstar.operators.versions import current_requests
    rows, _ = hot_requests(spark, n=900)
    # one request made up for the test, redelivered as a third of the feed with ties
    base = dt.datetime(2025, 5, 1)
    for k in range(450):
        rows.append(("REQ_HOT", "CLI_0001", "FOR_1", "OPE_1", "2025-05-01 10:00:00",
                     float(k % 7), None if k % 5 == 0 else 30.0,
                     ["Completata", "In Corso", None][k % 3], base + dt.timedelta(hours=k % 40)))
    df = spark.createDataFrame(rows, RICHIESTE)
    got = {r.richiesta_id: tuple(r) for r in current_requests(df).collect()}

    def rank(r):
        key = lambda v: (v is not None, v if v is not None else 0)
        return (r[8], key(r[7]), key(r[5]), key(r[6]), key(r[4]), key(r[1]), key(r[2]), key(r[3]))

    best, counts = {}, {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == {k: (*v, counts[k]) for k, v in best.items()}


def test_join_splits_a_hot_customer(spark, scratch_dir):
    """Several tasks share the rows of one customer when a dimension is too large to broadcast."""
    from servstar.operators.dimensions import dimension_lookup
    from servstar.schemas import CLIENTI
    # requests and customers made up for the test: CLI_0 has most requests
    rows = spark.range(400_000).selectExpr("IF(id % 4 = 0, concat('CLI_', id % 1000), 'CLI_0') AS cliente_id", "sha2(string(id), 256) AS nota")
    rows.write.parquet(f"{scratch_dir}/requests")
    clienti = spark.createDataFrame([(f"CLI_{i}", "Sud", None) for i in range(1000)], CLIENTI)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2m"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = dimension_lookup(spark.read.parquet(f"{scratch_dir}/requests"), clienti)
        joined.write.format("noop").mode("overwrite").save()
        count = joined.where("zona = 'Sud'")
        assert len(count.collect()) == 400_000
        assert "skew=true" in count._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_neighbours_in_small_and_large_groups(spark, monkeypatch):
    """Groups dealt out whole and groups split by day find the same neighbours; small ones need no table of days."""
    from pyspark.sql import functions as F
    from servstar.operators import windows
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 'hot', string(id % 100)) AS chi", "id",
                                        "timestamp_ntz'2025-04-01' + make_dt_interval(0, id * 7 % 900) AS quando")
    found = []
    for largest in (0, 500, 100_000):
        monkeypatch.setattr(windows, "LARGE_GROUP", largest)
        near = windows.neighbour_in_group(rows, "chi", ["quando", "id"], F.to_date("quando"), ["id"], "dopo", previous=False)
        found.append({row.id: row.dopo and row.dopo.id for row in near.collect()})
    assert found[0] == found[1] == found[2] and sum(after is None for after in found[0].values()) == 101
    assert near._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Window") == 1
