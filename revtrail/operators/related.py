"""Related articles: which articles share most contributors.

Counting shared contributors pairs up the articles of each contributor, and a
contributor with very many articles would give the square of their number.
Such busy contributors are handled by set instead: articles edited by the same
busy contributors are alike in that respect, so each set is compared once with
the others and keeps only its first articles, which are all that a ranking by
busy contributors alone can show.  Articles that share another contributor are
paired and get their full count.  Together they hold the exact answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.operators.contributors import BOTS, normalised_name
from revtrail.operators.ranges import filter_between
from revtrail.workspace import ensure_checkpoint_dir

# A contributor with more articles than this in the range is compared by set.
BUSY_ARTICLES = 200


def _first_per(rows: DataFrame, key: str, order: Sequence, n: int) -> DataFrame:
    """The first n rows of each key with their ``rank``; each task forwards at most n a key."""
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= n)


def related_articles(
    revs: DataFrame,
    start: str,
    end: str,
    n: int = 10,
    bots: Sequence[str] = BOTS,
    busy_articles: int = BUSY_ARTICLES,
) -> DataFrame:
    """(article_id, rank, related_article_id, shared_contributors) of the n closest articles of each.

    Only edits in the range count, each contributor once an article; bots and
    edits without a name are left out.  Ties go to the smaller article id.
    """
    ensure_checkpoint_dir(revs.sparkSession)
    named = filter_between(revs, start, end).select(
        "article_id", normalised_name(F.col("contributor")).alias("contributor")
    )
    for bot in bots:
        named = named.where(F.col("contributor") != normalised_name(F.lit(bot)))
    edits = named.where(F.col("contributor").isNotNull()).distinct().checkpoint()
    busy = edits.groupBy("contributor").count().where(F.col("count") > busy_articles)
    others = edits.join(busy, "contributor", "left_anti")
    sets = (
        edits.join(busy, "contributor", "left_semi")
        .groupBy("article_id")
        .agg(F.sort_array(F.collect_list("contributor")).alias("busy"))
    )
    scored = _paired(others, sets).unionByName(_closest_by_set(sets, n))
    best = scored.groupBy("article_id", "related_article_id").agg(
        F.max("shared").alias("shared_contributors")
    )
    order = [F.col("shared_contributors").desc(), F.col("related_article_id")]
    return _first_per(best, "article_id", order, n).select(
        "article_id", "rank", "related_article_id", "shared_contributors"
    )


def _paired(edits: DataFrame, sets: DataFrame) -> DataFrame:
    """Every two articles that share one of these contributors, with all that they share."""
    other = edits.select(F.col("article_id").alias("related_article_id"), "contributor")
    pairs = (
        edits.join(other, "contributor")
        .where(F.col("article_id") != F.col("related_article_id"))
        .groupBy("article_id", "related_article_id")
        .agg(F.count("*").alias("shared"))
    )
    theirs = sets.select(F.col("article_id").alias("related_article_id"), F.col("busy").alias("_theirs"))
    both = F.size(F.array_intersect("busy", "_theirs"))
    return (
        pairs.join(sets, "article_id", "left")
        .join(theirs, "related_article_id", "left")
        .withColumn("_both", F.when(F.col("busy").isNotNull() & F.col("_theirs").isNotNull(), both))
        .select(
            "article_id",
            "related_article_id",
            (F.col("shared") + F.coalesce("_both", F.lit(0))).alias("shared"),
        )
    )


def _closest_by_set(sets: DataFrame, n: int) -> DataFrame:
    """Each article's n closest by busy contributors alone.

    One more is kept on the way, as an article is the closest to itself.
    """
    first = _first_per(sets, "busy", ["article_id"], n + 1).select("busy", "article_id")
    members = sets.select("busy").distinct().select("busy", F.explode("busy").alias("contributor"))
    theirs = members.select(F.col("busy").alias("_theirs"), "contributor")
    alike = members.join(theirs, "contributor").groupBy("busy", "_theirs").agg(F.count("*").alias("shared"))
    candidates = alike.join(
        first.select(F.col("busy").alias("_theirs"), F.col("article_id").alias("related_article_id")), "_theirs"
    )
    order = [F.col("shared").desc(), F.col("related_article_id")]
    closest = _first_per(candidates, "busy", order, n + 1)
    return (
        sets.join(closest, "busy")
        .where(F.col("article_id") != F.col("related_article_id"))
        .select("article_id", "related_article_id", "shared")
    )
