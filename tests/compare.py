"""Compare a Spark result with the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ["richieste", "clienti", "fornitori", "operatori", "variazioni_operatori"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _unmatched(rows: Counter, others: Counter) -> list:
    """Rows of ``rows`` without a row in ``others`` that differs by rounding only."""
    left = list((others - rows).elements())
    missing = []
    for row in (rows - others).elements():
        match = next((i for i, other in enumerate(left) if all(map(_close, row, other))), None)
        if match is None:
            missing.append(row)
        else:
            left.pop(match)
    return missing


def row_multiset(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    names, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == names, (spark_df.columns, names)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in expected]
        return
    g, e = row_multiset(got), row_multiset(expected)
    only_spark, only_sql = _unmatched(g, e)[:5], _unmatched(e, g)[:5]
    if only_spark or only_sql:
        raise AssertionError(f"rows differ: {len(got)} vs {len(expected)}; "
                             f"only in Spark {only_spark}; only in SQL {only_sql}")


def counting(df, column):
    """``df`` with an accumulator that counts how many of its rows are computed, repeats included, where ``column`` is used."""
    from pyspark.sql import functions as F
    computed = df.sparkSession.sparkContext.accumulator(0)

    def seen(value):
        computed.add(1)
        return value

    return df.withColumn(column, F.udf(seen, df.schema[column].dataType)(column)), computed
