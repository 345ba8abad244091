"""Big-endian binary encodings of ids, counts and times used by cell tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int64_from_bytes(b: Column | str) -> Column:
    """Signed big-endian 8-byte value as BIGINT (base -10 keeps the sign)."""
    return F.conv(F.hex(_col(b)), 16, -10).cast("bigint")


def int64_to_bytes(v: Column | str) -> Column:
    """BIGINT as 8 signed big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_col(v).cast("bigint")), 16, "0"))


def int32_to_bytes(v: Column | str) -> Column:
    """A count as 4 signed big-endian bytes; a value beyond INT range raises."""
    col = _col(v).cast("bigint")
    checked = F.when(
        (col > F.lit(INT32_MAX)) | (col < F.lit(-INT32_MAX - 1)),
        F.raise_error(F.concat(F.lit("count does not fit in 4 bytes: "), col.cast("string"))),
    ).otherwise(col)
    # hex() of a negative number yields 16 digits; keep the low 4 bytes.
    return F.unhex(F.substring(F.lpad(F.hex(checked), 16, "0"), 9, 8))
