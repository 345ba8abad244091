"""Parent links checked against the order in which an article's revisions were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.timecols import utc_month
from revtrail.operators.contributors import with_previous


def repair_parent_links(revs: DataFrame) -> DataFrame:
    """Every revision with the link it should have and what was wrong with the recorded one.

    (revision_id, article_id, ts, recorded_parent_id, parent_id, status):
    parent_id is the article's revision just before by (ts, revision_id), null
    for its first.  A recorded link is ``correct``, ``missing``, ``unknown``
    (no such revision), of an ``other_article`` or a ``wrong_revision``.
    """
    rows = revs.select("revision_id", "article_id", "ts", "parent_id")
    followed = with_previous(rows, "article_id", utc_month("ts"), ["ts", "revision_id"], ["revision_id"])
    linked = followed.select(
        "revision_id",
        "article_id",
        "ts",
        F.col("parent_id").alias("recorded_parent_id"),
        F.col("previous.revision_id").alias("parent_id"),
    )
    named = revs.select(
        F.col("revision_id").alias("recorded_parent_id"), F.col("article_id").alias("_named_article")
    )
    status = (
        F.when(F.col("recorded_parent_id").eqNullSafe(F.col("parent_id")), "correct")
        .when(F.col("recorded_parent_id").isNull(), "missing")
        .when(F.col("_named_article").isNull(), "unknown")
        .when(F.col("_named_article") != F.col("article_id"), "other_article")
        .otherwise("wrong_revision")
    )
    return linked.join(named, "recorded_parent_id", "left").select(*linked.columns, status.alias("status"))
