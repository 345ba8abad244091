"""The batch jobs of the package.

Each job checks its arguments before it reads anything, computes one
answer as a single Spark plan, and writes the answer (Parquet) and, where
it has one, a text report in key order.  Jobs return the paths they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.functions.args import check_count, check_nonnegative
from revtrail.functions.timecols import parse_utc_text
from revtrail.operators import aggregates as agg
from revtrail.operators.preview import preview
from revtrail.operators.ranges import check_range
from revtrail.operators.snapshot import snapshot_as_of
from revtrail.operators.timeindex import read_time_index, scan_time_index, write_time_index
from revtrail.plans.history import open_history
from revtrail.sinks.reports import (
    count_lines,
    index_lines,
    list_lines,
    pair_lines,
    snapshot_lines,
    write_report,
)
from revtrail.sinks.results import write_table
from revtrail.sources.feed import read_revision_feed, revision_quarantine, clean_history


def load_revisions_job(spark: SparkSession, feed_path: str, out_dir: str) -> dict:
    """Resolve repeated deliveries and write the clean history and its quarantine."""
    feed = read_revision_feed(spark, feed_path)
    history = write_table(clean_history(feed), f"{out_dir}/history")
    quarantine = write_table(revision_quarantine(feed), f"{out_dir}/quarantine")
    return {"history": history, "quarantine": quarantine}


def _range_source(spark, history_path, start, end, raw_feed, index_path):
    """History rows for a range query: the full history, or a pruned index scan."""
    if index_path is not None:
        return scan_time_index(spark, index_path, start, end)
    return open_history(spark, history_path, raw_feed)


def revisions_in_range_job(
    spark: SparkSession,
    history_path: str,
    start: str,
    end: str,
    out_dir: str,
    raw_feed: bool = True,
    index_path: str | None = None,
) -> dict:
    """Every revision strictly inside the range, as a table and a report."""
    check_range(start, end)
    revs = _range_source(spark, history_path, start, end, raw_feed, index_path)
    result = write_table(agg.revisions_in_range(revs, start, end), f"{out_dir}/result")
    report = write_report(pair_lines(spark.read.parquet(result)), f"{out_dir}/report")
    return {"result": result, "report": report}


def revision_lists_job(
    spark: SparkSession,
    history_path: str,
    start: str,
    end: str,
    out_dir: str,
    raw_feed: bool = True,
    index_path: str | None = None,
) -> dict:
    """Per article, the count and ascending list of its revisions in the range, as a table and a report."""
    check_range(start, end)
    revs = _range_source(spark, history_path, start, end, raw_feed, index_path)
    result = write_table(agg.revision_lists(revs, start, end), f"{out_dir}/result")
    report = write_report(list_lines(spark.read.parquet(result)), f"{out_dir}/report")
    return {"result": result, "report": report}


def frequent_articles_job(
    spark: SparkSession,
    history_path: str,
    start: str,
    end: str,
    min_count: int,
    out_dir: str,
    raw_feed: bool = True,
    index_path: str | None = None,
) -> dict:
    """Articles with at least min_count revisions in the range, as a table and a report."""
    check_range(start, end)
    check_count(min_count, "min_count")
    revs = _range_source(spark, history_path, start, end, raw_feed, index_path)
    result = write_table(agg.frequent_articles(revs, start, end, min_count), f"{out_dir}/result")
    report = write_report(count_lines(spark.read.parquet(result)), f"{out_dir}/report")
    return {"result": result, "report": report}


def top_articles_job(
    spark: SparkSession,
    history_path: str,
    start: str,
    end: str,
    k: int,
    out_dir: str,
    raw_feed: bool = True,
    index_path: str | None = None,
) -> dict:
    """Store every article's count in the range, then the top k, and report them.

    The counts are written once and the top k is taken from the written
    counts, so the history is scanned and aggregated a single time.
    """
    check_range(start, end)
    check_count(k, "k")
    revs = _range_source(spark, history_path, start, end, raw_feed, index_path)
    counts = write_table(agg.revision_counts(revs, start, end), f"{out_dir}/counts")
    top = write_table(agg.rank_top(spark.read.parquet(counts), k), f"{out_dir}/result")
    report = write_report(count_lines(spark.read.parquet(top)), f"{out_dir}/report")
    return {"counts": counts, "result": top, "report": report}


def snapshot_as_of_job(
    spark: SparkSession,
    history_path: str,
    instant: str,
    out_dir: str,
    raw_feed: bool = True,
    index_path: str | None = None,
) -> dict:
    """Each article's current revision at the instant, as a table and a report."""
    parse_utc_text(instant, "instant")
    if index_path is not None:
        revs = scan_time_index(spark, index_path, None, instant)
    else:
        revs = open_history(spark, history_path, raw_feed)
    result = write_table(snapshot_as_of(revs, instant), f"{out_dir}/result")
    report = write_report(snapshot_lines(spark.read.parquet(result)), f"{out_dir}/report")
    return {"result": result, "report": report}


def preview_job(
    spark: SparkSession, history_path: str, n: int = 10, raw_feed: bool = True
) -> DataFrame:
    """The first n revisions in key order (0 = all); negative n fails before reading."""
    check_nonnegative(n, "n")
    return preview(open_history(spark, history_path, raw_feed), n)


def build_time_index_job(
    spark: SparkSession,
    feed_path: str,
    index_path: str,
    report_path: str,
    ingested_before: str | None = None,
) -> dict:
    """Write the lossless day-partitioned index of the clean history and its listing report.

    The index records which deliveries it reflects, so ``refresh_time_index``
    can later bring it up to date incrementally.
    """
    from revtrail.plans.refresh import build_indexed_history

    feed = read_revision_feed(spark, feed_path)
    build_indexed_history(spark, feed, index_path, ingested_before)
    write_report(index_lines(read_time_index(spark, index_path)), report_path)
    return {"index": index_path, "report": report_path}


def import_revision_cells_job(spark: SparkSession, cells_path: str, out_dir: str) -> dict:
    """Decode a revision-cell export into a revision table; quarantine undecodable keys."""
    from revtrail.operators.cells import cell_key_quarantine, decode_revisions
    from revtrail.sources.cells import read_cells

    cells = read_cells(spark, cells_path)
    result = write_table(decode_revisions(cells), f"{out_dir}/result")
    quarantine = write_table(cell_key_quarantine(cells), f"{out_dir}/quarantine")
    return {"result": result, "quarantine": quarantine}


def import_index_cells_job(spark: SparkSession, cells_path: str, out_dir: str) -> dict:
    """Reassemble a legacy index from its cells into a day-partitioned index and a listing."""
    from revtrail.operators.cells import index_entry_quarantine, list_index_entries
    from revtrail.sources.cells import read_cells

    cells = read_cells(spark, cells_path)
    index = write_time_index(list_index_entries(cells), f"{out_dir}/index")
    quarantine = write_table(index_entry_quarantine(cells), f"{out_dir}/quarantine")
    report = write_report(index_lines(spark.read.parquet(index)), f"{out_dir}/report")
    return {"index": index, "quarantine": quarantine, "report": report}


def delete_orphan_article_cells_job(spark: SparkSession, cells_path: str, out_dir: str) -> dict:
    """Remove the article cells of index keys that lack a revision cell; write to a new place."""
    from revtrail.operators.cells import delete_cells, orphan_article_cells
    from revtrail.sources.cells import read_cells

    cells = read_cells(spark, cells_path)
    result = write_table(delete_cells(cells, orphan_article_cells(cells)), f"{out_dir}/result")
    return {"result": result}


def apply_changes_job(spark: SparkSession, feed_path: str, changes_path: str, out_dir: str) -> dict:
    """Merge the change table into the clean history and write it as a new version.

    Replays are dropped and unknown kinds quarantined (written beside the
    history); the history is written to ``out_dir``, never over its input.
    """
    from revtrail.operators.changes import apply_changes, revision_states
    from revtrail.sources.changes import change_kind_quarantine, clean_changes, read_changes

    changes = read_changes(spark, changes_path)
    quarantine = write_table(change_kind_quarantine(changes), f"{out_dir}/quarantine")
    states = revision_states(clean_changes(changes))
    merged = apply_changes(open_history(spark, feed_path), states)
    return {"history": write_table(merged, f"{out_dir}/history"), "quarantine": quarantine}


def repair_parent_links_job(spark: SparkSession, feed_path: str, out_dir: str) -> dict:
    """Write the history with repaired parent links, the recorded ones and what was wrong with them."""
    from revtrail.operators.links import repair_parent_links
    from revtrail.sources.feed import clean_history_with_parents

    revs = clean_history_with_parents(read_revision_feed(spark, feed_path))
    return {"history": write_table(repair_parent_links(revs), f"{out_dir}/history")}


def upsert_results_job(
    spark: SparkSession, existing: DataFrame, updates: DataFrame, keys, out_dir: str
) -> dict:
    """Write the keyed merge of ``updates`` into ``existing`` to a new location."""
    from revtrail.sinks.results import upsert_results

    return {"result": write_table(upsert_results(existing, updates, keys), f"{out_dir}/result")}


def export_result_cells_job(
    spark: SparkSession,
    history_path: str,
    start: str,
    end: str,
    min_count: int,
    k: int,
    instant: str,
    cell_ts: int,
    out_dir: str,
    stored_path: str | None = None,
    raw_feed: bool = True,
) -> dict:
    """Store the results of the five queries as cells, as a new version of the result table.

    Cells of ``stored_path``, an earlier version, stay unless this run has a
    value for the same row and column.
    """
    from revtrail.operators.cells import encode_result_cells
    from revtrail.sinks.results import upsert_results

    check_range(start, end)
    check_count(min_count, "min_count")
    check_count(k, "k")
    parse_utc_text(instant, "instant")
    revs = open_history(spark, history_path, raw_feed)
    lists = spark.read.parquet(write_table(agg.revision_lists(revs, start, end), f"{out_dir}/lists"))
    top = agg.rank_top(lists, k)
    cells = encode_result_cells(lists, top, snapshot_as_of(revs, instant), min_count, cell_ts)
    if stored_path is not None:
        new = spark.read.parquet(write_table(cells, f"{out_dir}/new"))
        cells = upsert_results(
            spark.read.parquet(stored_path), new, ["row_key", "family", "qualifier"]
        )
    return {"result": write_table(cells, f"{out_dir}/result")}


def restated_monthly_counts_job(spark: SparkSession, feed_path: str, out_dir: str) -> dict:
    """Write the monthly counts that changed after they were reported."""
    from revtrail.operators.restatements import restated_monthly_counts

    restated = restated_monthly_counts(read_revision_feed(spark, feed_path))
    return {"result": write_table(restated, f"{out_dir}/result")}


def contributor_summaries_job(spark: SparkSession, feed_path: str, out_dir: str) -> dict:
    """Store one summary of contributors for each day, from which any range of days can be answered."""
    from revtrail.operators.approx import daily_contributor_summaries
    from revtrail.sources.feed import clean_history_with_details

    summaries = daily_contributor_summaries(clean_history_with_details(read_revision_feed(spark, feed_path)))
    return {"summaries": write_table(summaries, f"{out_dir}/summaries")}


def consolidate_history_job(
    spark: SparkSession, feed_path: str, changes_path: str, revision_cells_path: str, index_cells_path: str, out_dir: str
) -> dict:
    """Write one history from four sources, and beside it the cells that can't be decoded."""
    from revtrail.operators.cells import cell_key_quarantine, decode_revisions, index_entry_quarantine, list_index_entries
    from revtrail.operators.changes import consolidate_history
    from revtrail.sources.cells import read_cells
    from revtrail.sources.changes import clean_changes, read_changes

    revision_cells, index_cells = read_cells(spark, revision_cells_path), read_cells(spark, index_cells_path)
    history = consolidate_history(
        clean_changes(read_changes(spark, changes_path)),
        open_history(spark, feed_path),
        decode_revisions(revision_cells),
        list_index_entries(index_cells),
    )
    return {
        "history": write_table(history, f"{out_dir}/history"),
        "cell_quarantine": write_table(cell_key_quarantine(revision_cells), f"{out_dir}/cell-quarantine"),
        "index_quarantine": write_table(index_entry_quarantine(index_cells), f"{out_dir}/index-quarantine"),
    }


def month_states_job(spark: SparkSession, index_path: str, out_dir: str) -> dict:
    """Store every article's state at the start of each month, for snapshots and counts that read few days."""
    from revtrail.operators.monthstates import month_states

    states = month_states(read_time_index(spark, index_path)).repartition("month")
    return {"states": write_table(states, f"{out_dir}/states", partition_by=["month"])}
