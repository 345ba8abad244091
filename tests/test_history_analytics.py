"""Small made-up histories with answers worked out by hand."""

import datetime as dt

from revtrail.operators import aggregates, cells
from revtrail.operators.approx import contributors_in_last_days, daily_contributor_summaries
from revtrail.operators.changes import consolidate_history
from revtrail.operators.communities import article_communities
from revtrail.operators.timeindex import unique_time_index

D = dt.datetime
HISTORY = "revision_id long, article_id long, ts timestamp_ntz"
CELLS = "row_key binary, family string, qualifier string, cell_ts long, value binary"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cells_are_selected_resolved_deleted_and_paired(spark):
    key = lambda n: n.to_bytes(8, "big")
    rows = [
        (key(1), "q1", "in_artid", 5, key(10)), (key(1), "q1", "in_artid", 9, key(11)), (key(1), "q1", "in_revid", 5, key(100)),
        (key(2), "q1", "in_artid", 5, key(12)), (key(3), "WD", "len", 5, b""),
    ]
    table = spark.createDataFrame(rows, CELLS)
    assert _rows(cells.select_cells(table, ["q1:in_revid", "WD:len"]).select("row_key", "qualifier")) == _rows(table.where("qualifier in ('in_revid', 'len')").select("row_key", "qualifier"))
    latest = {bytes(r[0]): r[1] for r in cells.latest_cells(table, "q1", ["in_artid"]).collect()}
    assert bytes(latest[key(1)]) == key(11) and bytes(latest[key(2)]) == key(12)
    left = cells.delete_cells(table, cells.orphan_article_cells(table))
    assert left.count() == 4 and left.where("qualifier = 'in_artid'").count() == 2
    entries = cells.list_index_entries(table).collect()
    assert [(r.ts, r.article_id, r.revision_id) for r in entries] == [(D(1970, 1, 1, 0, 0, 0, 1000), 11, 100)]


def test_highest_revision_and_one_revision_for_each_instant(spark):
    revs = spark.createDataFrame([(5, 1, D(2024, 1, 2)), (9, 1, D(2024, 1, 2)), (7, 2, D(2024, 1, 2)), (99, 1, D(2024, 1, 5))], HISTORY)
    assert _rows(aggregates.highest_revision_in_range(revs, "2024-01-01T00:00:00Z", "2024-01-05T00:00:00Z")) == [(1, 9), (2, 7)]
    assert _rows(unique_time_index(revs).select("article_id", "revision_id")) == [(1, 99), (2, 7)]


def test_each_revision_comes_from_its_first_source(spark):
    changes = [(1, 1, 10, "create", D(2024, 1, 1)), (2, 2, 10, "delete", D(2024, 1, 1)), (3, 3, 99, "restore", D(2024, 1, 1))]
    changes = spark.createDataFrame(changes, "change_id long, revision_id long, article_id long, kind string, ts timestamp_ntz")
    feed = spark.createDataFrame([(1, 20, D(2024, 2, 1)), (2, 20, D(2024, 2, 1)), (3, 20, D(2024, 2, 1))], HISTORY)
    old = spark.createDataFrame([(3, 30, D(2024, 3, 1)), (4, 30, D(2024, 3, 1)), (4, 31, D(2024, 3, 1)), (4, 90, D(2024, 2, 1))], HISTORY)
    index = spark.createDataFrame([(4, 40, D(2025, 1, 1)), (5, 40, D(2025, 1, 1))], HISTORY)
    merged = consolidate_history(changes, feed, old, index).select("revision_id", "article_id", "source")
    assert _rows(merged) == [(1, 10, "changes"), (3, 20, "feed"), (4, 31, "cells"), (5, 40, "index")]


def test_contributors_of_the_last_days_and_communities(spark):
    rows = [(1, D(2024, 1, 1), "Ann"), (1, D(2024, 1, 2), " ann"), (2, D(2024, 1, 2), "bob"), (3, D(2024, 1, 4), "cy"), (4, D(2024, 1, 4), None), (5, D(2024, 1, 4), "CY")]
    revs = spark.createDataFrame(rows, "article_id long, ts timestamp_ntz, contributor string")
    found = contributors_in_last_days(daily_contributor_summaries(revs), 3)
    assert [(d.day, round(n)) for d, n in _rows(found)] == [(1, 1), (2, 2), (4, 3)]
    assert _rows(article_communities(revs, "2023-12-01T00:00:00Z", "2024-02-01T00:00:00Z")) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 3)]
