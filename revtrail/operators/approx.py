"""Approximate range statistics: distinct articles, heavy hitters, count quantiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
keeps a fixed-size sketch and only sketches are shuffled, so memory does
not grow with the number of articles.  Quantiles use Spark's
``percentile_approx`` (a Greenwald-Khanna summary merged across tasks).

The heavy hitters are counted exactly: per-article counting is already a
map-side combined hash aggregation whose shuffle holds at most one row per
article and task, so a sketch would save no shuffle and only add error.
Their estimates therefore carry no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.args import check_count
from revtrail.functions.timecols import utc_day
from revtrail.operators.aggregates import rank_top, revision_counts
from revtrail.operators.contributors import normalised_name
from revtrail.operators.ranges import filter_between

# HyperLogLog++ relative standard deviations: about 1 in 100 for the whole
# range (2% allowed) and 1 in 50 per day (5% allowed); the allowed errors
# are then two and a half standard deviations or more.
RANGE_RSD = 0.008
DAY_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


# Size of a day's summary as a power of two: a relative standard deviation of 0.4 percent.
SUMMARY_BITS = 16


def daily_contributor_summaries(revs: DataFrame) -> DataFrame:
    """(day, summary): a sketch of each day's contributors that can be merged with those of other days."""
    named = revs.select(utc_day("ts").alias("day"), normalised_name(F.col("contributor")).alias("contributor"))
    return named.where("contributor is not null").groupBy("day").agg(F.hll_sketch_agg("contributor", F.lit(SUMMARY_BITS)).alias("summary"))


def contributors_in_last_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(day, contributors_estimate) for every summarised day and the ``days`` - 1 calendar days before it.

    Reads only the summaries.  Each is handed to the days that include it, and merged there.
    """
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    merged = summaries.select(reached, "summary").groupBy(F.col("until").alias("day")).agg(F.hll_union_agg("summary").alias("all"))
    estimate = F.hll_sketch_estimate("all").cast("double").alias("contributors_estimate")
    return merged.join(summaries.select("day"), "day", "left_semi").select("day", estimate)


def approx_active_articles(revs: DataFrame, start: str, end: str) -> DataFrame:
    """One row: articles_estimate, the estimated number of distinct articles in the range."""
    return filter_between(revs, start, end).agg(
        F.approx_count_distinct("article_id", RANGE_RSD).cast("double").alias("articles_estimate")
    )


def approx_active_articles_by_day(revs: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC day with revisions in the range, the estimated number of distinct articles."""
    return (
        filter_between(revs, start, end)
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.approx_count_distinct("article_id", DAY_RSD).cast("double").alias("articles_estimate"))
    )


def approx_top_articles(revs: DataFrame, start: str, end: str, k: int) -> DataFrame:
    """(rank, article_id, revision_count_estimate) of the k most revised articles."""
    check_count(k, "k")
    top = rank_top(revision_counts(revs, start, end), k)
    return top.select(
        "rank", "article_id", F.col("revision_count").cast("double").alias("revision_count_estimate")
    )


def approx_revision_count_quantiles(revs: DataFrame, start: str, end: str, quantiles=QUANTILES) -> DataFrame:
    """(q, revision_count) for each q: a per-article count at about rank q * n."""
    counts = revision_counts(revs, start, end)
    qs = [float(q) for q in quantiles]
    summary = counts.agg(
        F.percentile_approx("revision_count", qs, QUANTILE_ACCURACY).alias("values")
    )
    return (
        summary.where(F.col("values").isNotNull())
        .select(
            F.explode(
                F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("v"))
            ).alias("p")
        )
        .select(F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias("revision_count"))
    )
