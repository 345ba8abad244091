"""What single runs store, and the index that the indexed queries share."""

import datetime as dt

import pytest

from revtrail.plans import jobs, runs
from revtrail.sources.schemas import REVISION_FEED

D = dt.datetime


def _feed(spark, path, rows, mode="append"):
    """Made-up deliveries from (revision_id, article_id, ts)."""
    full = [(r, a, ts, None, "a", False, 1, None, D(2024, 5, r)) for r, a, ts in rows]
    spark.createDataFrame(full, REVISION_FEED).write.mode(mode).parquet(path)


def test_a_run_returns_and_reports_its_own_rows(spark, scratch):
    feed, out = f"{scratch}/feed", f"{scratch}/out"
    _feed(spark, feed, [(1, 7, D(2024, 1, 5)), (2, 8, D(2024, 1, 6)), (3, 7, D(2024, 2, 5)), (4, 7, D(2024, 2, 6))])
    months = [("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"), ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z")]
    wanted = [({7: [1], 8: [2]}, ["7 1 1", "8 1 2"], []), ({7: [3, 4]}, ["7 2 3 4"], ["7 2"])]
    for i, (month, (ids, lines, frequent)) in enumerate(zip(months, wanted)):
        lists = jobs.revision_lists_job(spark, feed, *month, f"{out}/lists-{i}")
        counts = jobs.frequent_articles_job(spark, feed, *month, 2, f"{out}/counts-{i}")
        assert {r.article_id: r.revision_ids for r in spark.read.parquet(lists["result"]).collect()} == ids
        assert [r.value for r in spark.read.text(lists["report"]).collect()] == lines
        assert [r.value for r in spark.read.text(counts["report"]).collect()] == frequent
        assert spark.read.parquet(counts["result"]).count() == len(frequent)


@pytest.mark.parametrize("mode, expected", [("append", {1, 2}), ("overwrite", {2})])
def test_the_shared_index_follows_its_feed(spark, scratch, mode, expected):
    feed = f"{scratch}/revisions.parquet"
    _feed(spark, feed, [(1, 7, D(2024, 3, 5))])
    assert {r.revision_id for r in runs.revisions_in_range_indexed_job(spark, scratch).collect()} == {1}
    path = runs._current_index(spark, scratch)
    assert runs._current_index(spark, scratch) == path
    _feed(spark, feed, [(2, 7, D(2024, 3, 6))], mode)
    assert {r.revision_id for r in runs.revisions_in_range_indexed_job(spark, scratch).collect()} == expected
    assert (runs._current_index(spark, scratch) == path) == (mode == "append")


def test_a_file_with_old_deliveries_reaches_all_indexed_queries(spark, scratch):
    """The second file is made up to hold deliveries before, between and after those of the first."""
    feed = f"{scratch}/revisions.parquet"

    def land(rows):
        full = [(r, a, ts, None, "a", False, 1, None, at) for r, a, ts, at in rows]
        spark.createDataFrame(full, REVISION_FEED).write.mode("append").parquet(feed)

    many = [(100 + i, 9, D(2024, 3, 9, 1, i), D(2024, 5, 1)) for i in range(30)]
    land([*many, (1, 7, D(2024, 3, 5), D(2024, 5, 10)), (2, 7, D(2024, 3, 6), D(2024, 5, 10)), (3, 8, D(2024, 3, 7), D(2024, 5, 10))])
    queries = ["revisions_in_range", "revision_lists", "frequent_articles", "top_articles", "snapshot_as_of"]
    answers = lambda suffix: [sorted(map(str, getattr(runs, q + suffix)(spark, scratch).collect())) for q in queries]
    assert answers("_indexed_job") == answers("_job")
    land([
        (1, 8, D(2024, 3, 1, 5), D(2024, 4, 1)),  # older than the delivery that the index holds
        (2, 7, D(2024, 2, 6), D(2024, 6, 1)),  # leaves the range
        (3, None, D(2024, 3, 7), D(2024, 6, 1)),  # leaves the history
        *[(200 + i, 7, D(2024, 3, 20, 1, i), D(2024, 4, 2)) for i in range(26)],
    ])
    before = runs._INDEXES[(runs.checkpoint_root(spark), feed)].path
    assert answers("_indexed_job") == answers("_job")
    assert runs._current_index(spark, scratch) == before


def test_bounds_may_lie_before_the_year_1000(spark, scratch):
    feed = f"{scratch}/feed"
    _feed(spark, feed, [(1, 7, D(2024, 3, 5)), (2, 8, D(2024, 3, 6))])
    index = jobs.build_time_index_job(spark, feed, f"{scratch}/index", f"{scratch}/index-report")["index"]
    for name, more in (("revisions_in_range", ()), ("revision_lists", ()), ("frequent_articles", (1,)), ("top_articles", (5,))):
        job, found = getattr(jobs, f"{name}_job"), []
        for i, (year, path) in enumerate((("0001", None), ("1000", None), ("0001", index))):
            out = job(spark, feed, f"{year}-01-01T00:00:00Z", "2025-01-01T00:00:00Z", *more, f"{scratch}/{name}-{i}", index_path=path)
            found.append(sorted(map(str, spark.read.parquet(out["result"]).collect())))
        assert found[0] == found[1] == found[2] and len(found[0]) == 2
    none = jobs.snapshot_as_of_job(spark, feed, "0001-01-01T00:00:00Z", f"{scratch}/snapshot")
    assert spark.read.parquet(none["result"]).count() == 0
