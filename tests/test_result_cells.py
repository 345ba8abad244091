"""Result cells to the byte, their merge into stored ones, and sizes after changes; all rows are made up."""

import datetime as dt

from revtrail.operators.changes import live_article_sizes
from revtrail.plans import jobs

D = dt.datetime
HISTORY = "revision_id long, article_id long, ts timestamp_ntz"


def _number(value, size=8):
    return value.to_bytes(size, "big", signed=True)


def _export(spark, scratch, name, rows, stored=None):
    path = f"{scratch}/{name}-history"
    spark.createDataFrame(rows, HISTORY).write.parquet(path)
    out = jobs.export_result_cells_job(
        spark, path, "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", 2, 1, "2024-07-01T00:00:00Z", 5,
        f"{scratch}/{name}", stored_path=stored, raw_feed=False,
    )["result"]
    cells = {(bytes(r.row_key), f"{r.family}:{r.qualifier}"): bytes(r.value) for r in spark.read.parquet(out).collect()}
    return out, cells


def test_cells_and_their_replacement(spark, scratch):
    march = D(2024, 3, 5)
    millis = _number(int(march.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    path, cells = _export(spark, scratch, "first", [(12, 7, march), (9, 7, march), (3, 8, march), (4, 6, D(2025, 1, 1))])
    seven, eight = _number(7), _number(8)
    assert cells == {
        (seven, "q1:revid"): _number(12), (seven, "q2:revstr"): b"2 9 12", (seven, "q4:modify_int"): _number(2, 4),
        (seven, "q3:modify"): _number(2, 4), (seven, "q4:modify"): _number(2, 4), (seven, "q5:revidts"): _number(12) + millis,
        (eight, "q1:revid"): _number(3), (eight, "q2:revstr"): b"1 3", (eight, "q4:modify_int"): _number(1, 4),
        (eight, "q5:revidts"): _number(3) + millis,
    }
    _, later = _export(spark, scratch, "second", [(20, 8, march)], stored=path)
    changed = {
        (eight, "q1:revid"): _number(20), (eight, "q2:revstr"): b"1 20", (eight, "q4:modify"): _number(1, 4),
        (eight, "q5:revidts"): _number(20) + millis,
    }
    assert later == cells | changed


def test_sizes_after_changes(spark):
    history = spark.createDataFrame(
        [(1, 7, D(2024, 1, 1), 10), (2, 7, D(2024, 1, 2), 20), (3, 8, D(2024, 1, 1), None), (4, 9, D(2024, 1, 1), 5)], HISTORY + ", byte_len int"
    )
    changes = spark.createDataFrame(
        [
            (1, 2, 0, "delete", D(2024, 2, 1), None),  # article 7 falls back to revision 1
            (2, 5, 9, "create", D(2024, 2, 1), 50), (3, 5, 9, "delete", D(2024, 2, 2), None), (4, 5, 9, "restore", D(2024, 2, 3), None),
            (5, 3, 0, "restore", D(2024, 2, 3), None),
        ],
        "change_id long, revision_id long, article_id long, kind string, ts timestamp_ntz, byte_len int",
    )
    got = {tuple(r) for r in live_article_sizes(history, changes).collect()}
    assert got == {(7, 1, D(2024, 1, 1), 10), (8, 3, D(2024, 1, 1), None), (9, 5, D(2024, 2, 1), 50)}
