"""An incremental index refresh equals a full rebuild, also after a stopped run."""

import datetime as dt
import os
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from revtrail.operators.timeindex import (
    index_rows,
    latest_manifest,
    new_generation,
    read_time_index,
    scan_time_index,
    write_index_days,
    write_manifest,
)
from revtrail.plans.refresh import build_indexed_history, refresh_report, refresh_time_index
from revtrail.sources.feed import clean_history, read_revision_feed
from tests.conftest import tables_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select("ts", "article_id", "revision_id", "day").collect())


def test_refresh_after_a_stop_equals_a_rebuild(spark):
    feed = read_revision_feed(spark, os.path.join(tables_dir("odd"), "revisions.parquet"))
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    index = f"{work}/index"
    build_indexed_history(spark, feed, index, "2024-01-01 00:00:00")
    # A stopped refresh: day folders written under a generation that was never committed.
    stray = index_rows(clean_history(feed)).where(F.col("day") >= F.lit("2024-06-01").cast("date"))
    write_index_days(stray, index, new_generation())
    assert refresh_time_index(spark, feed, index) is not None
    want = _rows(index_rows(clean_history(feed)))
    assert _rows(read_time_index(spark, index)) == want
    # A second run finds nothing new and changes nothing.
    assert refresh_time_index(spark, feed, index) is None
    assert _rows(read_time_index(spark, index)) == want


def test_refresh_moves_and_removes_rows(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    schema = (
        "revision_id long, article_id long, ts timestamp_ntz, parent_id long, contributor string, "
        "is_minor boolean, byte_len int, comment string, ingested_at timestamp_ntz"
    )
    d = dt.datetime
    # Feed rows made up for the test: three early deliveries, then corrections.
    first = [
        (1, 10, d(2024, 1, 1, 5), None, "a", False, 1, None, d(2024, 1, 2)),
        (2, 10, d(2024, 1, 3, 5), 1, "a", False, 1, None, d(2024, 1, 4)),
        (3, 11, d(2024, 1, 3, 6), None, "b", False, 1, None, d(2024, 1, 4)),
    ]
    later = [
        (2, 10, d(2024, 1, 5, 5), 1, "a", False, 1, "moved", d(2024, 2, 1)),  # new time
        (3, None, d(2024, 1, 3, 6), None, "b", False, 1, None, d(2024, 2, 1)),  # leaves
        (4, 12, d(2024, 1, 7), None, "c", False, 1, None, d(2024, 2, 1)),  # new
    ]
    path = f"{work}/feed"
    spark.createDataFrame(first + later, schema).write.parquet(path)
    feed = read_revision_feed(spark, path)
    index = f"{work}/index"
    build_indexed_history(spark, feed, index, "2024-01-10 00:00:00")
    refresh_time_index(spark, feed, index)
    got = [(r[2], r[1]) for r in _rows(read_time_index(spark, index))]
    assert got == [(1, 10), (2, 10), (4, 12)]
    days = {r["revision_id"]: r["day"] for r in read_time_index(spark, index).collect()}
    assert days[2] == dt.date(2024, 1, 5)


FEED = (
    "revision_id long, article_id long, ts timestamp_ntz, parent_id long, contributor string, "
    "is_minor boolean, byte_len int, comment string, ingested_at timestamp_ntz"
)


def _feed(spark, rows):
    """Made-up deliveries from (revision_id, article_id, ts, ingested_at)."""
    return spark.createDataFrame([(r, a, ts, None, "a", False, 1, None, at) for r, a, ts, at in rows], FEED)


def test_an_index_can_become_empty_and_grow_again(spark):
    d, index = dt.datetime, tempfile.mkdtemp(prefix="revtrail-test-") + "/index"
    rows = [(1, 10, d(2024, 1, 1), d(2024, 1, 2))]
    build_indexed_history(spark, _feed(spark, rows), index)
    # What a stop during the manifest of the next version leaves.
    os.makedirs(f"{index}/_manifest/v00000001-stopped/_temporary/0")
    rows.append((1, None, d(2024, 1, 1), d(2024, 1, 3)))
    refresh_time_index(spark, _feed(spark, rows), index)
    assert _rows(read_time_index(spark, index)) == []
    rows.append((2, 11, d(2024, 1, 5), d(2024, 1, 6)))
    refresh_time_index(spark, _feed(spark, rows), index)
    assert [r[2] for r in _rows(read_time_index(spark, index))] == [2]


def test_refresh_from_an_index_without_rows(spark):
    d, index = dt.datetime, tempfile.mkdtemp(prefix="revtrail-test-") + "/index"
    feed = _feed(spark, [(1, 10, d(2024, 1, 1), d(2024, 1, 2))])
    build_indexed_history(spark, feed, index, "2023-01-01 00:00:00")
    refresh_time_index(spark, feed, index)
    assert [r[2] for r in _rows(read_time_index(spark, index))] == [1]


def test_an_end_at_midnight_reads_no_day_of_its_own(spark):
    d, index = dt.datetime, tempfile.mkdtemp(prefix="revtrail-test-") + "/index"
    build_indexed_history(spark, _feed(spark, [(i, 10, d(2024, 3, 30 + i), d(2024, 5, 1)) for i in (0, 1)] + [(2, 10, d(2024, 4, 1), d(2024, 5, 1))]), index)
    rows = scan_time_index(spark, index, "2024-03-30T00:00:00Z", "2024-04-01T00:00:00Z")
    assert not any("day=2024-04-01" in f for f in rows.inputFiles())
    assert [r.revision_id for r in rows.collect()] == [1]


def test_report_names_the_rewritten_days(spark):
    """Deliveries made up for the test: one each that arrives, leaves, moves, is corrected, only repeats."""
    d, index = dt.datetime, tempfile.mkdtemp(prefix="revtrail-test-") + "/index"
    first, later = d(2024, 2, 1), d(2024, 3, 1)
    rows = [
        (1, 10, d(2024, 1, 1, 5), first), (1, 10, d(2024, 1, 2, 5), later),
        (2, 10, d(2024, 1, 3, 5), first), (2, None, d(2024, 1, 3, 5), later),
        (3, 10, d(2024, 1, 4, 5), first), (3, 11, d(2024, 1, 4, 5), later),
        (4, 10, d(2024, 1, 5, 5), first), (4, 10, d(2024, 1, 5, 5), later),
        (5, 10, d(2024, 1, 4, 6), later),
    ]
    feed = _feed(spark, rows)
    report = {r.day.day: tuple(r)[1:] for r in refresh_report(feed, "2024-02-15 00:00:00").collect()}
    assert report == {
        1: (1, 0, 0, 0, 0, 1, 0), 2: (0, 1, 0, 0, 1, 0, 0), 3: (1, 0, 0, 1, 0, 0, 0), 4: (1, 2, 1, 0, 0, 0, 1),
    }
    build_indexed_history(spark, feed, index, "2024-02-15 00:00:00")
    before = dict(latest_manifest(spark, index)[1].where("day is not null").select("day", "gen").collect())
    refresh_time_index(spark, feed, index)
    after = dict(latest_manifest(spark, index)[1].where("day is not null").select("day", "gen").collect())
    assert {day.day for day in before | after if before.get(day) != after.get(day)} == set(report)


def test_a_version_is_written_apart_from_the_search_for_its_days(spark, scratch):
    """The days' folders are searched by several tasks, and only the found days meet in one."""
    task = F.udf(lambda day: str(TaskContext.get().partitionId()))
    days = spark.range(0, 8, 1, 4).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    write_manifest(spark, scratch, 3, days.withColumn("gen", task("day")), None)
    version, rows = latest_manifest(spark, scratch)
    found = rows.where("day is not null").collect()
    assert version == 3 and len(found) == 8 and len({r["gen"] for r in found}) == 4
    assert len(rows.inputFiles()) == 1
