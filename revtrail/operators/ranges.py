"""Time-range predicates.  Every bound is strict: start < ts < end, ts < instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.timecols import parse_utc_text, utc_literal


def check_range(start: str, end: str) -> None:
    """Validate both bounds; raises ValueError before any job runs."""
    parse_utc_text(start, "start")
    parse_utc_text(end, "end")


def filter_between(revs: DataFrame, start: str, end: str, ts_col: str = "ts") -> DataFrame:
    """Keep rows with start < ts < end.  Equal or reversed bounds keep nothing."""
    check_range(start, end)
    ts = F.col(ts_col)
    return revs.where((ts > utc_literal(start, "start")) & (ts < utc_literal(end, "end")))


def filter_before(revs: DataFrame, instant: str, ts_col: str = "ts") -> DataFrame:
    """Keep rows with ts < instant."""
    return revs.where(F.col(ts_col) < utc_literal(instant, "instant"))
