"""Writers: result tables, keyed merges and text reports."""

from revtrail.sinks.results import upsert_results, write_table
from revtrail.sinks.reports import (
    count_lines,
    list_lines,
    pair_lines,
    snapshot_lines,
    write_report,
)

__all__ = [
    "upsert_results",
    "write_table",
    "count_lines",
    "list_lines",
    "pair_lines",
    "snapshot_lines",
    "write_report",
]
