"""Zoneless request-time parsing and the hourly calendar key.

Request times arrive as text without a zone. They are read into
``TIMESTAMP_NTZ`` from their calendar fields, so neither the session time
zone nor daylight-saving gaps can move them: 2026-03-29 02:30 stays in hour 2
even where that local hour does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout, YYYY-MM-DD HH:MM:SS, after stripping edge white space.
REQUEST_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# White space stripped from both ends of the request-time text.
EDGE_SPACE = " \t\n\r\f\x0b"


def strip_edges(text: Column) -> Column:
    """Text without leading or trailing white space (tabs and newlines too)."""
    return F.btrim(text, F.lit(EDGE_SPACE))


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_request_time(text: Column) -> Column:
    """Request-time text → TIMESTAMP_NTZ, or NULL if it is not a real time.

    The text must read exactly YYYY-MM-DD HH:MM:SS once its edges are
    stripped, and name a real calendar date with hour 0-23 and minute and
    second 0-59; anything else (empty, blank, ``n/d``, 2025-02-30, 24:10)
    gives NULL instead of failing the job. The layout is checked first, then
    the text is cast to a zoneless timestamp, which rejects impossible dates.
    """
    s = strip_edges(text)
    return F.when(s.rlike(REQUEST_TIME_REGEX), s.try_cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return text.isNull() | (strip_edges(text) == "")


def hour_key(text: Column, parsed: Column) -> Column:
    """The 10-character hourly key YYYYMMDDHH, NULL when the time does not parse.

    Built from the text's own calendar fields, never through a zone-aware
    formatter.
    """
    s = strip_edges(text)
    return F.when(parsed.isNotNull(), F.concat(
        F.substring(s, 1, 4), F.substring(s, 6, 2), F.substring(s, 9, 2),
        F.substring(s, 12, 2)))


def weekday_name(date: Column) -> Column:
    """Full English weekday name of a date (Monday ... Sunday)."""
    return F.date_format(date, "EEEE")


def key_date(tempo_id: Column) -> Column:
    """The calendar date named by an hourly key."""
    return F.make_date(_field(tempo_id, 1, 4), _field(tempo_id, 5, 2), _field(tempo_id, 7, 2))


def time_attributes(tempo_id: Column) -> list[Column]:
    """anno, mese, giorno, ora and giorno_settimana of an hourly key, no lookup needed."""
    return [
        _field(tempo_id, 1, 4).alias("anno"),
        _field(tempo_id, 5, 2).alias("mese"),
        _field(tempo_id, 7, 2).alias("giorno"),
        _field(tempo_id, 9, 2).alias("ora"),
        weekday_name(key_date(tempo_id)).alias("giorno_settimana"),
    ]


def zoneless_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp, read from its fields.

    Differences of these counts are wall-clock differences: no session time
    zone or daylight-saving change can add or remove an hour.
    """
    days = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    minutes = (F.hour(ts) * 60 + F.minute(ts)).cast("long") * F.lit(60_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return days + minutes + seconds


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zoneless timestamps)."""
    return zoneless_micros(end) - zoneless_micros(start)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (``end`` not earlier), zoneless."""
    micros = micros_between(start, end)
    return ((micros - micros % F.lit(60_000_000)) / F.lit(60_000_000)).cast("long")
