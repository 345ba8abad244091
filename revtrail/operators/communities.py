"""Articles grouped by the contributors they share, by label propagation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.operators.contributors import BOTS, normalised_name
from revtrail.operators.ranges import filter_between
from revtrail.workspace import ensure_checkpoint_dir


def _most_frequent(labels: DataFrame, key: str) -> DataFrame:
    """Each key's most frequent label, ties to the smallest.  Equal labels are counted before they meet in one group."""
    counts = labels.groupBy(key, "label").agg(F.count("*").alias("n"))
    return counts.groupBy(key).agg(F.max(F.struct("n", (-F.col("label")).alias("low"))).alias("best")).select(key, (-F.col("best.low")).alias("label"))


def article_communities(revs: DataFrame, start: str, end: str, rounds: int = 20, bots: Sequence[str] = BOTS) -> DataFrame:
    """(article_id, community_id) of every article with a revision in the range.

    Every article starts with its own id as label.  In a round each contributor takes the
    most frequent label of its articles, then each article that of its contributors.  It ends when no label changes, or after ``rounds``.
    """
    ensure_checkpoint_dir(revs.sparkSession)
    kept = filter_between(revs, start, end).select("article_id", normalised_name(F.col("contributor")).alias("contributor"))
    kept = kept.distinct().checkpoint()
    people = F.col("contributor").isNotNull()
    for bot in bots:
        people = people & (F.col("contributor") != normalised_name(F.lit(bot)))
    links = kept.where(people)
    labels = links.select("article_id", F.col("article_id").alias("label")).distinct()
    for _ in range(rounds):
        by_contributor = _most_frequent(links.join(labels, "article_id"), "contributor")
        renewed = _most_frequent(links.join(by_contributor, "contributor"), "article_id").checkpoint()
        moved = renewed.join(labels.withColumnRenamed("label", "old"), "article_id").where("label <> old")
        done, labels = moved.isEmpty(), renewed
        if done:
            break
    articles = kept.select("article_id").distinct()
    return articles.join(labels, "article_id", "left").select("article_id", F.coalesce("label", "article_id").alias("community_id"))
