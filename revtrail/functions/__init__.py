"""Column expressions and argument checks shared by the operators."""

from revtrail.functions.timecols import (
    epoch_micros,
    epoch_millis,
    from_epoch_millis,
    parse_utc_text,
    second_text,
    utc_day,
    utc_hour,
    utc_literal,
    utc_month,
)
from revtrail.functions.bytecols import int32_to_bytes, int64_from_bytes, int64_to_bytes
from revtrail.functions.args import check_count, check_nonnegative

__all__ = [
    "epoch_micros",
    "epoch_millis",
    "from_epoch_millis",
    "parse_utc_text",
    "second_text",
    "utc_day",
    "utc_hour",
    "utc_literal",
    "utc_month",
    "int32_to_bytes",
    "int64_from_bytes",
    "int64_to_bytes",
    "check_count",
    "check_nonnegative",
]
