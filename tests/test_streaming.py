"""Streaming jobs over small hand-made change files, including a restart with replays."""

import datetime as dt
import tempfile

from revtrail.operators.changes import apply_changes, live_revisions, revision_states
from revtrail.operators.timeindex import latest_manifest, read_time_index
from revtrail.sources.changes import clean_changes
from revtrail.sources.schemas import CHANGES
from revtrail.streaming import changes as stream

D = dt.datetime


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, CHANGES).coalesce(1).write.parquet(f"{folder}/{name}")


# Made-up changes: create, delete, restore, a late change that lands in its
# event-time place, replays (in the same file and the next one) and an
# unknown kind.
FIRST = [
    (1, 100, 7, "create", D(2024, 11, 1, 10), 50, D(2024, 11, 1, 10, 0, 1)),
    (2, 101, 7, " Create", D(2024, 11, 1, 11), 60, D(2024, 11, 1, 11, 0, 1)),
    (2, 101, 7, " Create", D(2024, 11, 1, 11), 60, D(2024, 11, 1, 11, 0, 1)),
    (3, 101, 7, "DELETE", D(2024, 11, 1, 12), None, D(2024, 11, 1, 12, 0, 1)),
    (4, 102, 8, "create", D(2024, 11, 1, 12), 10, D(2024, 11, 1, 12, 0, 2)),
    (5, 102, 8, "oops", D(2024, 11, 1, 12), 10, D(2024, 11, 1, 12, 0, 3)),
]
SECOND = [
    (4, 102, 8, "create", D(2024, 11, 1, 12), 10, D(2024, 11, 1, 12, 0, 2)),
    (6, 101, 7, "restore", D(2024, 11, 1, 13), None, D(2024, 11, 1, 13, 0, 1)),
    # Happened before the restore but arrives after it: the restore still wins.
    (7, 101, 7, "delete", D(2024, 11, 1, 12, 30), None, D(2024, 11, 3, 0, 0, 0)),
    (8, 103, 8, "create", D(2024, 11, 1, 9), 5, D(2024, 11, 3, 0, 0, 1)),
    (9, 100, 7, "delete", D(2024, 11, 2), None, D(2024, 11, 3, 0, 0, 2)),
]


def test_states_survive_a_restart_and_match_the_batch_answer(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, states, ckpt = f"{work}/landing", f"{work}/states", f"{work}/ckpt"
    files = f"{landing}/*"
    _land(spark, landing, "a", FIRST)
    stream.maintain_revision_states(spark, files, states, ckpt)
    _land(spark, landing, "b", SECOND)
    stream.maintain_revision_states(spark, files, states, ckpt)  # a restart
    stream.maintain_revision_states(spark, files, states, ckpt)  # nothing new
    got = sorted(tuple(r) for r in stream.read_revision_states(spark, states).collect())
    batch = spark.createDataFrame(FIRST + SECOND, CHANGES)
    want = sorted(tuple(r) for r in revision_states(clean_changes(batch)).collect())
    assert got == want
    live = sorted(tuple(r) for r in stream.current_revision_view(spark, states).collect())
    assert live == [(7, 101, D(2024, 11, 1, 11)), (8, 102, D(2024, 11, 1, 12))]
    counts = sorted(tuple(r) for r in stream.live_counts_view(spark, states).collect())
    assert counts == [(7, 1), (8, 2)]


def test_ingestion_keeps_each_change_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    files = f"{landing}/*"
    _land(spark, landing, "a", FIRST)
    stream.ingest_changes(spark, files, out, ckpt)
    _land(spark, landing, "b", SECOND)
    stream.ingest_changes(spark, files, out, ckpt)
    ids = [r["change_id"] for r in stream.read_ingested(spark, out).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 6, 7, 8, 9]
    kinds = {r["change_id"]: r["kind"] for r in stream.read_ingested(spark, out).collect()}
    assert kinds[2] == "create" and kinds[3] == "delete"
    bad = [(r["change_id"], r["kind"]) for r in stream.read_ingested(spark, out, "quarantine").collect()]
    assert bad == [(5, "oops")]


def test_late_changes_are_routed(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    files = f"{landing}/*"
    _land(spark, landing, "a", FIRST)
    _land(spark, landing, "b", SECOND)
    stream.route_late_changes(spark, files, out, ckpt)
    got = sorted((r["change_id"], r["lateness_us"]) for r in spark.read.parquet(out).collect())
    assert got == [(7, 127800000000), (8, 140401000000), (9, 86402000000)]


def test_current_revisions_are_upserted_per_batch(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing = f"{work}/landing"
    files = f"{landing}/*"
    args = (f"{work}/states", f"{work}/current", f"{work}/ckpt")
    counts = f"{work}/counts"
    _land(spark, landing, "a", FIRST)
    stream.maintain_current_revisions(spark, files, *args, counts_path=counts)
    first = sorted(tuple(r) for r in stream.read_current_revisions(spark, args[1]).collect())
    assert first == [(7, 100, D(2024, 11, 1, 10)), (8, 102, D(2024, 11, 1, 12))]
    _land(spark, landing, "b", SECOND)
    stream.maintain_current_revisions(spark, files, *args, counts_path=counts)  # a restart
    got = sorted(tuple(r) for r in stream.read_current_revisions(spark, args[1]).collect())
    # Deleting 100 and restoring 101 makes 101 current for article 7.
    assert got == [(7, 101, D(2024, 11, 1, 11)), (8, 102, D(2024, 11, 1, 12))]
    live = sorted(tuple(r) for r in stream.read_live_counts(spark, counts).collect())
    assert live == [(7, 1), (8, 2)]


def _change(i, ts, arrived, kind="create"):
    """A made-up change of revision 200 + i of article 7."""
    return (i, 200 + i, 7, kind, ts, 1, arrived)


def test_a_change_that_lands_days_late_is_kept_and_its_replay_dropped(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    late = _change(1, D(2024, 11, 1), D(2024, 11, 1))
    for name, rows in (("a", [_change(2, D(2024, 11, 9), D(2024, 11, 9))]), ("b", [late]), ("c", [_change(3, D(2024, 11, 20), D(2024, 11, 20))]), ("d", [late])):
        _land(spark, landing, name, rows)
        stream.ingest_changes(spark, f"{landing}/*", out, ckpt)
    assert sorted(r["change_id"] for r in stream.read_ingested(spark, out).collect()) == [1, 2, 3]


def test_an_open_hour_counts_its_changes_once(spark):
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    early, now = _change(1, D(2024, 11, 1, 11, 10), D(2024, 11, 1, 13)), D(2024, 11, 1, 12, 31)
    # The watermark stands at 11:31 when the change of 11:10 comes, twice; the last change closes its hour.
    for name, rows in (("a", [_change(2, now, now)]), ("b", [early, early]), ("c", [early]), ("d", [_change(3, D(2024, 11, 2), D(2024, 11, 2))]), ("e", [_change(4, D(2024, 11, 3), D(2024, 11, 3))])):
        _land(spark, landing, name, rows)
        stream.count_creates_by_hour_watermarked(spark, f"{landing}/*", out, ckpt)
    counts = {r["window_start"]: r["creates"] for r in spark.read.parquet(out).collect()}
    assert counts[D(2024, 11, 1, 11)] == 1 and counts[D(2024, 11, 1, 12)] == 1


def test_index_and_history_follow_every_batch_and_a_restart(spark):
    """The made-up changes, and a revision of the history that is deleted and restored without a create."""
    work = tempfile.mkdtemp(prefix="revtrail-test-")
    landing, index, merged = f"{work}/landing", f"{work}/index", f"{work}/merged"
    rows = [(1, 7, D(2024, 1, 1)), (2, 9, D(2024, 1, 2)), (100, 7, D(2020, 1, 1))]
    history = spark.createDataFrame(rows, "revision_id long, article_id long, ts timestamp_ntz")
    third = [
        (20, 1, 7, "restore", D(2024, 12, 2), None, D(2024, 12, 2)),
        (21, 104, 9, "create", D(2024, 12, 2), 1, D(2024, 12, 2)),
    ]
    seen, days = [], []
    deleted = (19, 1, 7, "delete", D(2024, 12, 1), None, D(2024, 12, 1))
    for name, changes in (("a", [*FIRST, deleted]), ("b", SECOND), ("c", third)):
        _land(spark, landing, name, changes)
        seen += changes
        for _ in range(2):  # the second run finds nothing new
            stream.maintain_time_index(spark, f"{landing}/*", index, f"{work}/ckpt-index")
            stream.maintain_merged_history(spark, history, f"{landing}/*", merged, f"{work}/ckpt-merged")
        states = revision_states(clean_changes(spark.createDataFrame(seen, CHANGES)))
        live = {(r.revision_id, r.article_id, r.ts) for r in live_revisions(states).collect()}
        got = read_time_index(spark, index).select("revision_id", "article_id", "ts").collect()
        assert len(got) == len(live) and {tuple(r) for r in got} == live
        want = sorted(tuple(r) for r in apply_changes(history, states).collect())
        assert sorted(tuple(r) for r in stream.read_merged_history(spark, merged).collect()) == want
        days.append({r.day.isoformat(): r.gen for r in latest_manifest(spark, index)[1].where("day is not null").collect()})
    # The last batch has created a revision on a day of its own and left the other day as it was.
    assert days[2].keys() == {"2024-11-01", "2024-12-02"} and days[2]["2024-11-01"] == days[1]["2024-11-01"]
