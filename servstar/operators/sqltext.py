"""Shared fragments of the DuckDB reference SQL that tests compare queries with."""

from __future__ import annotations

# White space stripped from both ends of request-time text, as a regex class.
_EDGE = r"[ \t\n\r\f\x0B]"


def parsed_time_sql(column: str) -> str:
    """DuckDB expression: request-time text → TIMESTAMP, NULL unless a real time."""
    stripped = f"regexp_replace({column}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({stripped}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND CAST(substr({stripped}, 18, 2) AS INTEGER) < 60 "
            f"THEN try_strptime({stripped}, '%Y-%m-%d %H:%M:%S') END)")


def blank_sql(column: str) -> str:
    """DuckDB predicate: NULL, empty or all-white-space text."""
    return f"({column} IS NULL OR regexp_replace({column}, '^{_EDGE}+|{_EDGE}+$', '', 'g') = '')"


def ratio_sql(numerator: str, denominator: str, places: int = 2) -> str:
    """DuckDB expression: numerator / denominator rounded half away from zero, exactly.

    Inputs are scaled to integers (6 decimals) and divided as HUGEINT.
    """
    scale = 10 ** places
    num = f"CAST(round(CAST({numerator} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    den = f"CAST(round(CAST({denominator} AS DECIMAL(38,6)) * 1000000) AS HUGEINT)"
    whole = f"((abs({num}) * {2 * scale} + abs({den})) // (2 * abs({den})))"
    return (f"(CASE WHEN {denominator} IS NULL OR {denominator} = 0 THEN NULL "
            f"ELSE CAST(sign({num}) * sign({den}) * {whole} AS DOUBLE) / {float(scale)} END)")


def money_sql(expression: str) -> str:
    """DuckDB expression: a decimal sum rounded to cents, as DOUBLE."""
    return f"CAST(round({expression}, 2) AS DOUBLE)"


def as_money_sql(column: str) -> str:
    return f"CAST({column} AS DECIMAL(38,6))"
