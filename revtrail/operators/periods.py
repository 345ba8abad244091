"""Counts, rankings and snapshots per calendar period (UTC days and months)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.timecols import parse_utc_text, utc_day, utc_hour, utc_month
from revtrail.operators.aggregates import rank_top_per_group
from revtrail.operators.ranges import filter_between
from revtrail.operators.snapshot import snapshots_at_instants


def revision_counts_by_day(revs: DataFrame, start: str, end: str) -> DataFrame:
    """(article_id, day, revision_count) for revisions strictly inside the range."""
    return (
        filter_between(revs, start, end)
        .groupBy("article_id", utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("revision_count"))
    )


def burst_edits(revs: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """(article_id, hour, revisions, usual) of UTC hours with a burst of edits, as in an edit war.

    An hour counts with at least ``least`` revisions and ``times`` as many as
    ``usual``, the article's mean over all hours in which it was edited.
    """
    hours = revs.groupBy("article_id", utc_hour("ts").alias("hour")).agg(F.count("*").alias("revisions"))
    whole = hours.groupBy("article_id").agg(F.sum("revisions").alias("all"), F.count("*").alias("hours"))
    busy = hours.where(F.col("revisions") >= least).join(whole, "article_id")
    return busy.where(F.col("revisions") * F.col("hours") >= times * F.col("all")).select(
        "article_id", "hour", "revisions", (F.col("all") / F.col("hours")).alias("usual")
    )


def top_articles_by_month(revs: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month of the history, its k most revised articles, ties to the smaller id."""
    counts = revs.groupBy(utc_month("ts").alias("month"), "article_id").agg(
        F.count(F.lit(1)).alias("revision_count")
    )
    return rank_top_per_group(counts, ["month"], k).select(
        "month", "rank", "article_id", "revision_count"
    )


def month_starts(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per month start from ``first`` through ``last`` (both month starts), as ``instant``."""
    a = parse_utc_text(first, "first").strftime("%Y-%m-%d")
    b = parse_utc_text(last, "last").strftime("%Y-%m-%d")
    days = F.sequence(F.lit(a).cast("date"), F.lit(b).cast("date"), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(days).alias("d")).select(
        F.col("d").cast("timestamp_ntz").alias("instant")
    )


def snapshot_series(revs: DataFrame, instants: DataFrame) -> DataFrame:
    """(instant, article_id, revision_id, ts): each article's current revision at every instant."""
    return snapshots_at_instants(revs, instants).select("instant", "article_id", "revision_id", "ts")
