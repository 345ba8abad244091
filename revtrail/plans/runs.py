"""Ready-to-run queries over a folder of tables, with their default bindings.

Each function takes a SparkSession and the folder that holds the tables
(``revisions.parquet``, ``revision_cells.parquet`` and so on) and returns a
DataFrame.  Jobs that write put their output in a fresh folder under the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.operators import aggregates as agg
from revtrail.operators import approx
from revtrail.operators import cells as cellops
from revtrail.operators import changes as chg
from revtrail.operators import contributors as people
from revtrail.operators import periods
from revtrail.operators.chains import chain_roots
from revtrail.operators import requests as reqops
from revtrail.operators import timeindex as tix
from revtrail.operators.communities import article_communities as _article_communities
from revtrail.operators.monthstates import counts_from_months, snapshot_from_months
from revtrail.operators.ranges import check_range
from revtrail.operators.related import related_articles as _related_articles
from revtrail.operators.reverts import edit_wars as _edit_wars
from revtrail.operators.reverts import undone_revisions
from revtrail.operators.snapshot import snapshot_as_of
from revtrail.operators.snapshot import snapshot_diff as _snapshot_diff
from revtrail.operators.undorisk import learn_undo_risk, undo_risk
from revtrail.plans import jobs
from revtrail.plans import refresh as _refresh
from revtrail.plans.history import open_history
from revtrail.sinks.reports import list_lines, snapshot_lines, write_report
from revtrail.sources.cells import read_cells
from revtrail.sources.feed import delivery_corrections as _delivery_corrections
from revtrail.sources.feed import read_revision_feed
from revtrail.sources.feed import revision_quarantine as _revision_quarantine
from revtrail.sources.requests import read_requests
from revtrail.sources.schemas import CONTENTS
from revtrail.sources import changes as changesrc
from revtrail.sources.feed import clean_history_with_details, clean_history_with_parents
from revtrail.workspace import checkpoint_root, fresh_folder

# Default bindings of the range, count and instant parameters.
START = "2024-03-01T00:00:00Z"
END = "2024-04-01T00:00:00Z"
MIN_COUNT = 25
TOP_K = 10
INSTANT = "2024-07-01T00:00:00Z"
PREVIEW_N = 10


def feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/revisions.parquet"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_history(spark, feed_path(tables_dir))


# --- clean history ---------------------------------------------------------


def load_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.load_revisions_job(spark, feed_path(tables_dir), fresh_folder(spark, "history"))
    return spark.read.parquet(out["history"])


def revision_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _revision_quarantine(read_revision_feed(spark, feed_path(tables_dir)))


def delivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delivery_corrections(read_revision_feed(spark, feed_path(tables_dir)))


# --- the five queries as jobs -------------------------------------------


def revisions_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.revisions_in_range_job(
        spark, feed_path(tables_dir), START, END, fresh_folder(spark, "q1")
    )
    return spark.read.parquet(out["result"])


def revision_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.revision_lists_job(
        spark, feed_path(tables_dir), START, END, fresh_folder(spark, "q2")
    )
    return spark.read.parquet(out["result"])


def frequent_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.frequent_articles_job(
        spark, feed_path(tables_dir), START, END, MIN_COUNT, fresh_folder(spark, "q3")
    )
    return spark.read.parquet(out["result"])


def top_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.top_articles_job(
        spark, feed_path(tables_dir), START, END, TOP_K, fresh_folder(spark, "q4")
    )
    return spark.read.parquet(out["result"]).orderBy("rank")


def snapshot_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.snapshot_as_of_job(spark, feed_path(tables_dir), INSTANT, fresh_folder(spark, "q5"))
    return spark.read.parquet(out["result"])


def preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.preview_job(spark, feed_path(tables_dir), PREVIEW_N)


# --- plain operators with default bindings -----------------------------------


def revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.revision_counts(history(spark, tables_dir), START, END)


def highest_revision_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.highest_revision_in_range(history(spark, tables_dir), START, END)


def _written_report(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    return spark.read.text(write_report(lines, fresh_folder(spark, name))).toDF("line")


def revision_lists_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as written text files, read back."""
    lines = list_lines(agg.revision_lists(history(spark, tables_dir), START, END))
    return _written_report(spark, lines, "lists-report")


def snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as written text files, read back."""
    lines = snapshot_lines(snapshot_as_of(history(spark, tables_dir), INSTANT))
    return _written_report(spark, lines, "snapshot-report")


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot_diff(history(spark, tables_dir), "2024-01-01T00:00:00Z", INSTANT)


def unique_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tix.unique_time_index(history(spark, tables_dir))


def index_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tix.index_collisions(history(spark, tables_dir))


# --- contributors and article growth -----------------------------------------


def _detailed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_history_with_details(read_revision_feed(spark, feed_path(tables_dir)))


def contributor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.contributor_activity(_detailed_history(spark, tables_dir), START, END)


def contributor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.contributor_retention(_detailed_history(spark, tables_dir))


def contributor_overlap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.contributor_overlap_by_month(_detailed_history(spark, tables_dir))


def edit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.edit_sessions(_detailed_history(spark, tables_dir))


def revision_size_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.revision_size_changes(_detailed_history(spark, tables_dir), START, END)


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _related_articles(_detailed_history(spark, tables_dir), START, END)


# --- time index ------------------------------------------------------------


INDEX_START_STATE_BEFORE = "2024-01-01 00:00:00"
CELL_WRITE_TIME = 1735689600000  # 2025-01-01T00:00:00Z in epoch millis


class _FeedIndex(NamedTuple):
    """An index, and the state of the feed's files that it reflects: rows, and the latest change."""

    path: str
    rows: int
    changed: dt.datetime | None


# The time index of each feed, per checkpoint root, built once in this process.
_INDEXES: dict[tuple[str, str], _FeedIndex] = {}


def _built_index(spark: SparkSession, tables_dir: str) -> str:
    folder = fresh_folder(spark, "time-index")
    out = jobs.build_time_index_job(
        spark, feed_path(tables_dir), f"{folder}/index", f"{folder}/report"
    )
    return out["index"]


def _current_index(spark: SparkSession, tables_dir: str) -> str:
    """The feed's time index for the indexed queries, brought up to date with the feed.

    The first indexed query in a process builds it.  Later ones use it as it
    is, take in the feed's new files, however old the deliveries in them, and build
    it anew if files were replaced.  Rows and times come from the files'
    footers and the listing.
    """
    check_range(START, END)
    key = (checkpoint_root(spark), feed_path(tables_dir))
    changed = F.col("_metadata.file_modification_time")
    files = spark.read.parquet(feed_path(tables_dir)).select(changed.alias("changed"))
    known = _INDEXES.get(key)
    before = F.count_if(F.col("changed") <= F.lit(known.changed if known else None).cast("timestamp"))
    rows, latest, old_rows = files.agg(F.count("*"), F.max("changed"), before).first()
    if known is None or old_rows != known.rows:
        path = _built_index(spark, tables_dir)
    else:
        path = known.path
        if rows > old_rows:
            feed = read_revision_feed(spark, feed_path(tables_dir))
            new = feed.where(changed > F.lit(known.changed).cast("timestamp"))
            _refresh.index_deliveries(spark, feed, new, path)
    _INDEXES[key] = _FeedIndex(path, rows, latest)
    return path


def build_time_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tix.read_time_index(spark, _built_index(spark, tables_dir))


def refresh_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "refresh")
    index_path = f"{folder}/index"
    feed = read_revision_feed(spark, feed_path(tables_dir))
    _refresh.build_indexed_history(spark, feed, index_path, INDEX_START_STATE_BEFORE)
    _refresh.refresh_time_index(spark, feed, index_path)
    return tix.read_time_index(spark, index_path)


def index_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_revision_feed(spark, feed_path(tables_dir))
    return _refresh.refresh_report(feed, INDEX_START_STATE_BEFORE)


def revisions_in_range_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_path = _current_index(spark, tables_dir)
    out = jobs.revisions_in_range_job(
        spark, None, START, END, fresh_folder(spark, "q1-indexed"), index_path=index_path
    )
    return spark.read.parquet(out["result"])


def revision_lists_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_path = _current_index(spark, tables_dir)
    out = jobs.revision_lists_job(
        spark, None, START, END, fresh_folder(spark, "q2-indexed"), index_path=index_path
    )
    return spark.read.parquet(out["result"])


def frequent_articles_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_path = _current_index(spark, tables_dir)
    out = jobs.frequent_articles_job(
        spark, None, START, END, MIN_COUNT, fresh_folder(spark, "q3-indexed"), index_path=index_path
    )
    return spark.read.parquet(out["result"])


def top_articles_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_path = _current_index(spark, tables_dir)
    out = jobs.top_articles_job(
        spark, None, START, END, TOP_K, fresh_folder(spark, "q4-indexed"), index_path=index_path
    )
    return spark.read.parquet(out["result"]).orderBy("rank")


def snapshot_as_of_indexed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    index_path = _current_index(spark, tables_dir)
    out = jobs.snapshot_as_of_job(
        spark, None, INSTANT, fresh_folder(spark, "q5-indexed"), index_path=index_path
    )
    return spark.read.parquet(out["result"])


def index_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    from revtrail.operators.consistency import compare_answers

    index_path = _current_index(spark, tables_dir)
    base = history(spark, tables_dir)
    pairs = [
        (
            "revisions_in_range",
            agg.revisions_in_range(base, START, END),
            agg.revisions_in_range(tix.scan_time_index(spark, index_path, START, END), START, END),
        ),
        (
            "revision_lists",
            agg.revision_lists(base, START, END),
            agg.revision_lists(tix.scan_time_index(spark, index_path, START, END), START, END),
        ),
        (
            "frequent_articles",
            agg.frequent_articles(base, START, END, MIN_COUNT),
            agg.frequent_articles(
                tix.scan_time_index(spark, index_path, START, END), START, END, MIN_COUNT
            ),
        ),
        (
            "top_articles",
            agg.top_articles(base, START, END, TOP_K),
            agg.top_articles(tix.scan_time_index(spark, index_path, START, END), START, END, TOP_K),
        ),
        (
            "snapshot_as_of",
            snapshot_as_of(base, INSTANT),
            snapshot_as_of(tix.scan_time_index(spark, index_path, None, INSTANT), INSTANT),
        ),
    ]
    return compare_answers(pairs)


# --- cell tables -------------------------------------------------------------


def _revision_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cells(spark, table_path(tables_dir, "revision_cells"))


def _index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cells(spark, table_path(tables_dir, "index_cells"))


def cells_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.decode_revisions(_revision_cells(spark, tables_dir))


def import_revision_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.import_revision_cells_job(
        spark, table_path(tables_dir, "revision_cells"), fresh_folder(spark, "cells-import")
    )
    return spark.read.parquet(out["result"])


def cell_key_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.cell_key_quarantine(_revision_cells(spark, tables_dir))


def select_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.select_cells(_revision_cells(spark, tables_dir), ["WD:len", "WD:minor"])


def latest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.latest_cells(
        _revision_cells(spark, tables_dir), "WD", cellops.REVISION_QUALIFIERS
    )


def delete_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.delete_orphan_article_cells_job(
        spark, table_path(tables_dir, "index_cells"), fresh_folder(spark, "cells-delete")
    )
    return spark.read.parquet(out["result"])


def import_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.import_index_cells_job(
        spark, table_path(tables_dir, "index_cells"), fresh_folder(spark, "index-import")
    )
    return tix.read_time_index(spark, out["index"])


def index_entry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.index_entry_quarantine(_index_cells(spark, tables_dir))


def encode_snapshot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot_as_of(history(spark, tables_dir), INSTANT)
    return cellops.encode_snapshot_cells(snap, CELL_WRITE_TIME)


def encode_count_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = agg.revision_counts(history(spark, tables_dir), START, END)
    return cellops.encode_count_cells(counts, CELL_WRITE_TIME)


def encode_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cellops.encode_index_cells(history(spark, tables_dir), CELL_WRITE_TIME)


def export_result_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.export_result_cells_job(
        spark, feed_path(tables_dir), START, END, MIN_COUNT, TOP_K, INSTANT, CELL_WRITE_TIME,
        fresh_folder(spark, "result-cells"),
    )
    return spark.read.parquet(out["result"])


def revisions_in_range_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.revisions_in_range(cells_history(spark, tables_dir), START, END)


def revision_counts_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.revision_counts(cells_history(spark, tables_dir), START, END)


def top_articles_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.top_articles(cells_history(spark, tables_dir), START, END, TOP_K)


def snapshot_as_of_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_as_of(cells_history(spark, tables_dir), INSTANT)


# --- submitted requests ------------------------------------------------------


def _checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.validate_requests(read_requests(spark, table_path(tables_dir, "range_requests")))


def validate_range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checked_requests(spark, tables_dir)


def revisions_in_range_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.revisions_in_range_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def revision_counts_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.revision_counts_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def revision_lists_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.revision_lists_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def frequent_articles_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.frequent_articles_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def top_articles_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.top_articles_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def snapshot_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.snapshot_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


def preview_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reqops.preview_by_request(
        history(spark, tables_dir), _checked_requests(spark, tables_dir)
    )


# --- the change stream as a table -------------------------------------------

CHANGES_INSTANT = "2024-12-15T00:00:00Z"


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changesrc.read_changes(spark, table_path(tables_dir, "revision_changes"))


def change_kind_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changesrc.change_kind_quarantine(_changes(spark, tables_dir))


def apply_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.apply_changes_job(
        spark, feed_path(tables_dir), table_path(tables_dir, "revision_changes"),
        fresh_folder(spark, "history-with-changes"),
    )
    return spark.read.parquet(out["history"])


def snapshot_as_of_with_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = chg.revision_states(changesrc.clean_changes(_changes(spark, tables_dir)))
    merged = chg.apply_changes(history(spark, tables_dir), states)
    return snapshot_as_of(merged, CHANGES_INSTANT)


def live_article_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = changesrc.clean_changes(_changes(spark, tables_dir))
    return chg.live_article_sizes(_detailed_history(spark, tables_dir), changes)


# --- per-period analytics, chains and merges ----------------------------------


def revision_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.revision_counts_by_day(history(spark, tables_dir), START, END)


def burst_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.burst_edits(history(spark, tables_dir))


def top_articles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.top_articles_by_month(history(spark, tables_dir), TOP_K)


def snapshot_series_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    instants = periods.month_starts(spark, "2021-02-01T00:00:00Z", "2025-01-01T00:00:00Z")
    return periods.snapshot_series(history(spark, tables_dir), instants)


def revision_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_revision_feed(spark, feed_path(tables_dir))
    return chain_roots(clean_history_with_parents(feed))


def repair_parent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.repair_parent_links_job(spark, feed_path(tables_dir), fresh_folder(spark, "parent-links"))
    return spark.read.parquet(out["history"]).drop("ts")


def upsert_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = history(spark, tables_dir)
    out = jobs.upsert_results_job(
        spark,
        agg.revision_counts(base, "2024-01-01T00:00:00Z", "2024-03-01T00:00:00Z"),
        agg.revision_counts(base, "2024-02-01T00:00:00Z", END),
        ["article_id"],
        fresh_folder(spark, "upsert"),
    )
    return spark.read.parquet(out["result"])


# --- approximate statistics ----------------------------------------------------


def approx_active_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_articles(history(spark, tables_dir), START, END)


def approx_active_articles_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_articles_by_day(history(spark, tables_dir), START, END)


def approx_top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_articles(history(spark, tables_dir), START, END, TOP_K)


def approx_revision_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_revision_count_quantiles(history(spark, tables_dir), START, END)


# --- texts that return, restated months, shared contributors ----------------------


def _undone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return undone_revisions(spark.read.schema(CONTENTS).parquet(table_path(tables_dir, "revision_contents")))


def reverted_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = ["article_id", "revision_id", "ts", "undone_by", "undone_at", "restored_revision_id"]
    return _undone(spark, tables_dir).select(*columns)


def edit_wars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edit_wars(_undone(spark, tables_dir))


# Reverts before this instant are learned from; revisions from it on are scored.
LEARNED_UNTIL = "2024-01-01T00:00:00Z"


def undo_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newer revisions with their risk of being undone, for patrollers to sort by."""
    contents = spark.read.schema(CONTENTS).parquet(table_path(tables_dir, "revision_contents"))
    model_path = fresh_folder(spark, "undo-risk-model")
    learn_undo_risk(contents, LEARNED_UNTIL, model_path)
    return undo_risk(spark, contents, LEARNED_UNTIL, model_path)


def restated_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.restated_monthly_counts_job(spark, feed_path(tables_dir), fresh_folder(spark, "restated"))
    return spark.read.parquet(out["result"])


def revision_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.revision_cube(_detailed_history(spark, tables_dir))


def article_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _article_communities(_detailed_history(spark, tables_dir), START, END)


def approx_active_contributors_30_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.contributor_summaries_job(spark, feed_path(tables_dir), fresh_folder(spark, "summaries"))
    return approx.contributors_in_last_days(spark.read.parquet(out["summaries"]), 30)


def consolidate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("revision_changes", "revision_cells", "index_cells")
    paths = [table_path(tables_dir, name) for name in names]
    out = jobs.consolidate_history_job(spark, feed_path(tables_dir), *paths, fresh_folder(spark, "consolidated"))
    return spark.read.parquet(out["history"])


# --- answers from stored months -----------------------------------------------

# A range of years and an instant that don't begin or end with a month.
LONG_START = "2021-06-10T12:00:00Z"
LONG_END = "2024-05-20T06:00:00Z"


def _month_states(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    index_path = _current_index(spark, tables_dir)
    return jobs.month_states_job(spark, index_path, fresh_folder(spark, "months"))["states"], index_path


def revision_counts_from_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_from_months(spark, *_month_states(spark, tables_dir), LONG_START, LONG_END)


def snapshot_as_of_from_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_from_months(spark, *_month_states(spark, tables_dir), LONG_END)
