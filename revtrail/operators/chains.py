"""Following parent links to the first revision of each chain (pointer doubling).

A link is valid when the parent is another revision of the same article
whose time is not later.  Each round every unfinished revision jumps to its
pointer's pointer and adds up the links passed, so a chain of length d is
resolved in about log2(d) rounds, each a join of the unfinished rows with
a one-row-per-revision lookup.  Each round's result is checkpointed to the
session's shared checkpoint folder to cut the lineage.  A round that
finishes no revision means that the rest lead into a cycle: their root and
depth stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.workspace import ensure_checkpoint_dir


def parent_links(revs: DataFrame) -> DataFrame:
    """(revision_id, article_id, parent): parent is null when the link is missing or invalid."""
    child = revs.select("revision_id", "article_id", "ts", "parent_id")
    parent = revs.select(
        F.col("revision_id").alias("parent"),
        F.col("article_id").alias("_p_article"),
        F.col("ts").alias("_p_ts"),
    )
    joined = child.join(
        parent,
        (F.col("parent_id") == F.col("parent"))
        & (F.col("_p_article") == F.col("article_id"))
        & (F.col("_p_ts") <= F.col("ts"))
        & (F.col("parent") != F.col("revision_id")),
        "left",
    )
    return joined.select("revision_id", "article_id", "parent")


def chain_roots(revs: DataFrame) -> DataFrame:
    """(revision_id, article_id, root_revision_id, depth) for every revision.

    ``revs`` needs revision_id (unique), article_id, ts and parent_id.
    """
    spark = revs.sparkSession
    ensure_checkpoint_dir(spark)
    links = parent_links(revs).checkpoint()
    roots = links.where(F.col("parent").isNull()).select(
        "revision_id",
        "article_id",
        F.col("revision_id").alias("root_revision_id"),
        F.lit(0).cast("bigint").alias("depth"),
    )
    # Unfinished: (revision_id, article_id, ptr, dist) with ptr a revision `dist` links up.
    pending = links.where(F.col("parent").isNotNull()).select(
        "revision_id", "article_id", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("dist")
    )
    done_parts = [roots.checkpoint()]
    while pending.count() > 0:
        finished_so_far = done_parts[0]
        for part in done_parts[1:]:
            finished_so_far = finished_so_far.unionByName(part)
        known = finished_so_far.select(
            F.col("revision_id").alias("ptr"),
            F.col("root_revision_id").alias("_root"),
            F.col("depth").alias("_depth"),
        )
        hop = pending.select(
            F.col("revision_id").alias("ptr"),
            F.col("ptr").alias("_ptr2"),
            F.col("dist").alias("_dist2"),
        )
        step = pending.join(known, "ptr", "left").join(hop, "ptr", "left").checkpoint()
        finished = (
            step.where(F.col("_root").isNotNull())
            .select(
                "revision_id",
                "article_id",
                F.col("_root").alias("root_revision_id"),
                (F.col("dist") + F.col("_depth")).alias("depth"),
            )
        )
        if finished.isEmpty():
            break
        done_parts.append(finished)
        pending = (
            step.where(F.col("_root").isNull())
            .select(
                "revision_id",
                "article_id",
                F.col("_ptr2").alias("ptr"),
                (F.col("dist") + F.col("_dist2")).alias("dist"),
            )
        )
    cyclic = pending.select(
        "revision_id",
        "article_id",
        F.lit(None).cast("bigint").alias("root_revision_id"),
        F.lit(None).cast("bigint").alias("depth"),
    )
    out = done_parts[0]
    for part in done_parts[1:]:
        out = out.unionByName(part)
    return out.unionByName(cyclic)
