"""Time handling that does not depend on the session time zone.

Revision times are UTC wall-clock values stored as TIMESTAMP_NTZ.  Several
built-ins (``date_trunc``, ``date_format``, ``unix_millis``) either reject
that type or route it through the session zone, which shifts times that fall
into a daylight-saving gap.  The helpers here only use casts and interval
arithmetic on TIMESTAMP_NTZ, which are zone-free.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of a time argument: yyyy-MM-ddTHH:mm:ssZ, read as UTC.
UTC_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_UTC_TEXT = re.compile(UTC_TEXT_PATTERN)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_utc_text(text: str, name: str = "time") -> _dt.datetime:
    """Validate a ``yyyy-MM-ddTHH:mm:ssZ`` argument and return it as a naive UTC datetime.

    Raises ``ValueError`` for anything else: other layouts, padding, lower
    case, words, or impossible dates such as 2024-13-45.
    """
    if not isinstance(text, str) or not _UTC_TEXT.match(text):
        raise ValueError(f"{name} must be yyyy-MM-ddTHH:mm:ssZ, got {text!r}")
    try:
        return _dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError as exc:
        raise ValueError(f"{name} is not a real UTC time: {text!r}") from exc


def utc_literal(text: str, name: str = "time") -> Column:
    """A validated UTC text argument as a TIMESTAMP_NTZ literal column."""
    value = parse_utc_text(text, name)
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column (exact)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (col - F.expr(_EPOCH)).cast("decimal(24,6)")
    return (seconds * F.lit(1000000)).cast("bigint")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a TIMESTAMP_NTZ column, rounded down."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (col - F.expr(_EPOCH)).cast("decimal(24,6)")
    return F.floor(seconds * F.lit(1000)).cast("bigint")


def from_epoch_millis(ms: Column | str) -> Column:
    """TIMESTAMP_NTZ of a count of epoch milliseconds (UTC)."""
    col = F.col(ms) if isinstance(ms, str) else ms
    return F.expr(_EPOCH) + col * F.expr("INTERVAL '0.001' SECOND")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP_NTZ column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a TIMESTAMP_NTZ column."""
    return F.trunc(utc_day(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ column cut down to the hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )


def second_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a TIMESTAMP_NTZ column, cut to whole seconds."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.translate(F.substring(col.cast("string"), 1, 19), " ", "T"), F.lit("Z"))


def as_instant(ts: Column | str) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the TIMESTAMP of the same instant (zone-free).

    Event-time watermarks and windows need TIMESTAMP; going through epoch
    microseconds keeps the conversion independent of the session zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(instant: Column | str) -> Column:
    """A TIMESTAMP as its UTC wall-clock TIMESTAMP_NTZ (zone-free)."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.expr(_EPOCH) + F.make_interval(
        secs=(F.unix_micros(col).cast("decimal(24,6)") / F.lit(1000000))
    )
