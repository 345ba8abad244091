"""Per-article counts, lists and top-k over a range of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.args import check_count
from revtrail.operators.preview import LARGEST_LIMIT, number_rows
from revtrail.operators.ranges import filter_between


def revisions_in_range(revs: DataFrame, start: str, end: str) -> DataFrame:
    """Every revision strictly inside the range: (article_id, revision_id)."""
    return filter_between(revs, start, end).select("article_id", "revision_id")


def count_revisions(revs: DataFrame, keys=("article_id",)) -> DataFrame:
    """Revision count per key; keys without revisions are absent."""
    return revs.groupBy(*keys).agg(F.count(F.lit(1)).alias("revision_count"))


def revision_counts(revs: DataFrame, start: str, end: str) -> DataFrame:
    """(article_id, revision_count) for articles with revisions in the range."""
    return count_revisions(filter_between(revs, start, end))


def frequent_articles(revs: DataFrame, start: str, end: str, min_count: int) -> DataFrame:
    """Articles with at least ``min_count`` revisions in the range (inclusive)."""
    min_count = check_count(min_count, "min_count")
    return revision_counts(revs, start, end).where(F.col("revision_count") >= F.lit(min_count))


def list_revisions(revs: DataFrame, keys=("article_id",)) -> DataFrame:
    """Count and ascending id list per key.

    The list of one key is one row, so its length is bounded only by that
    key's revisions in the input; ``revisions_in_range`` is the unbounded
    alternative when lists are not needed.
    """
    return revs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("revision_count"),
        F.sort_array(F.collect_list("revision_id")).alias("revision_ids"),
    )


def revision_lists(revs: DataFrame, start: str, end: str) -> DataFrame:
    """(article_id, revision_count, revision_ids) for articles with revisions in the range."""
    return list_revisions(filter_between(revs, start, end))


def highest_revision_in_range(revs: DataFrame, start: str, end: str) -> DataFrame:
    """Per article, the greatest revision id in the range (what a one-value store keeps)."""
    return (
        filter_between(revs, start, end)
        .groupBy("article_id")
        .agg(F.max("revision_id").alias("revision_id"))
    )


def rank_top(counts: DataFrame, k: int) -> DataFrame:
    """The first k rows by revision_count descending, then article_id ascending.

    Ties at the cut are not expanded.  ``orderBy().limit()`` plans as
    ``TakeOrderedAndProject``: each task keeps its own k best rows, so only
    k rows per task reach the final merge.  The rank is numbered over at most
    k rows.  Beyond ``LARGEST_LIMIT`` the ranks are numbered across partitions
    instead.  k <= 0 gives no rows.
    """
    k = max(check_count(k, "k"), 0)
    order = [F.col("revision_count").desc(), F.col("article_id").asc()]
    if k > LARGEST_LIMIT:
        ranked = number_rows(counts.select("article_id", "revision_count"), order)
        return ranked.where(F.col("position") <= F.lit(k)).select(
            F.col("position").alias("rank"), "article_id", "revision_count"
        )
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "article_id",
        "revision_count",
    )


def top_articles(revs: DataFrame, start: str, end: str, k: int) -> DataFrame:
    """(rank, article_id, revision_count) of the k most revised articles in the range."""
    check_count(k, "k")
    return rank_top(revision_counts(revs, start, end), k).orderBy("rank")


def rank_top_per_group(counts: DataFrame, group_cols, k: int) -> DataFrame:
    """Top k rows per group by revision_count descending, then article_id ascending.

    The rank filter lets Spark insert a partial ``WindowGroupLimit`` before
    the shuffle, so each map task forwards at most k rows per group.
    """
    k = check_count(k, "k")
    w = Window.partitionBy(*group_cols).orderBy(
        F.col("revision_count").desc(), F.col("article_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= F.lit(k))
    )
