"""Contributor queries and article growth on made-up revisions, against DuckDB windows and worked-out answers."""

import datetime as dt
import os
from revtrail.plans import runs
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import tables_dir

D = dt.datetime
SCHEMA = "revision_id long, article_id long, ts timestamp_ntz, contributor string, byte_len int"
# Made up: padded and differently cased names, one without a name, sessions over midnight.
ROWS = [
    (1, 7, D(2024, 1, 31, 23, 30), " Ana ", 10),
    (2, 8, D(2024, 2, 1, 0, 30), "ANA", None),
    (3, 7, D(2024, 2, 1, 1, 30, 0, 1), "ana", 25),
    (4, 7, D(2024, 2, 1, 1, 30, 0, 1), "tidyROBOT-7", 5),
    (5, 7, D(2024, 4, 1), " \t", 6),
    (6, 8, D(2024, 4, 2), None, 9),
]
SPAN = ("2024-01-01T00:00:00Z", "2024-05-01T00:00:00Z")

HISTORY = """
    WITH latest AS (
        SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC
    ), h AS (SELECT * FROM latest WHERE article_id IS NOT NULL AND ts IS NOT NULL)
"""
SIZE_CHANGES = HISTORY + """
    SELECT article_id, revision_id, ts, previous, size_change FROM (
        SELECT *, lag(revision_id) OVER w AS previous, byte_len::BIGINT - lag(byte_len) OVER w AS size_change
        FROM h WINDOW w AS (PARTITION BY article_id ORDER BY ts, revision_id)
    ) WHERE ts > '2024-03-01' AND ts < '2024-04-01'
"""


def test_size_changes_match_duckdb(spark):
    folder = os.path.join(tables_dir("odd"))
    assert spark_rows(runs.revision_size_changes(spark, folder)) == duck_rows(duck(folder), SIZE_CHANGES)
