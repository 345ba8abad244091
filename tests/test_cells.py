"""Decoding revision cells on hand-made cells, against a direct computation."""

import datetime as dt
import struct

from revtrail.operators.cells import decode_revisions

EPOCH = dt.datetime(1970, 1, 1)


def _key(article, revision):
    return struct.pack(">qq", article, revision)


def test_decode_takes_the_first_cell_in_column_order(spark):
    # Cells made up for the test: (row_key, family, qualifier, cell_ts, value).
    cells = [
        (_key(1, 10), "WD", "len", 1_700_000_000_000, b"\x00\x00\x00\x05"),
        (_key(1, 10), "WD", "comment", 1_700_000_005_000, b"newer hidden summary"),
        (_key(1, 10), "WD", "comment", 1_700_000_001_000, b"first"),
        (_key(1, 10), "AA", "zz", 1_600_000_000_000, b"x"),  # earliest family wins
        (_key(2, 20), "WD", "sha1", 5, b"s"),
        (_key(2, 20), "WD", "minor", -42, b"\x01"),  # negative versions decode exactly
        (_key(2, 20), "WD", "minor", -42, b"\x01"),  # an exact repeat
        (_key(3, 30), "WD", "contributor", 1_704_067_200_000, b"someone"),
        (b"\x00" * 15, "WD", "len", 1, b"\x00"),  # a 15-byte key is left out
    ]
    df = spark.createDataFrame(
        cells, "row_key binary, family string, qualifier string, cell_ts long, value binary"
    )
    got = sorted(tuple(r) for r in decode_revisions(df).collect())

    def ts(ms):
        return EPOCH + dt.timedelta(milliseconds=ms)

    assert got == [
        (1, 10, ts(1_600_000_000_000)),
        (2, 20, ts(-42)),
        (3, 30, ts(1_704_067_200_000)),
    ]
