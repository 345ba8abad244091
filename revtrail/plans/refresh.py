"""Building the time index with a delivery bound, and refreshing it incrementally.

The index manifest records ``ingested_before``: every feed row delivered
before it is reflected in the index.  A refresh takes the later deliveries,
finds the revisions whose index row they alter and the days these were and are
on, writes the complete new content of exactly those days as a new
generation of day folders, and then commits a new manifest version that
points those days at the new generation and advances the bound.  Other days
are never rewritten, also not for a delivery that only changed a comment, and
nothing is deleted.

Restarts: a run that stops before its manifest commit leaves only
unreferenced folders, which readers never see; the next run recomputes the
same content under a new generation.  A run that stopped after the commit
has nothing left to do.  Running the refresh again with no new deliveries
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.functions.timecols import utc_day
from revtrail.operators.timeindex import latest_manifest, update_index, write_time_index
from revtrail.sources.feed import clean_history, latest_deliveries


def _next_bound(feed: DataFrame) -> str | None:
    """One microsecond past the latest delivery time, as text (None for no rows)."""
    row = feed.agg(
        (F.max("ingested_at") + F.expr("INTERVAL 1 MICROSECOND")).cast("string").alias("b")
    ).first()
    return row["b"]


def build_indexed_history(
    spark: SparkSession, feed: DataFrame, index_path: str, ingested_before: str | None = None
) -> str | None:
    """Write the index of the clean history of the feed rows delivered before a bound.

    ``ingested_before`` is ``yyyy-MM-dd HH:mm:ss[.ffffff]`` UTC text; without
    it every row counts and the bound becomes the latest delivery.  Returns
    the bound recorded.
    """
    if ingested_before is not None:
        feed = feed.where(F.col("ingested_at") < F.lit(ingested_before).cast("timestamp_ntz"))
        bound = ingested_before
    else:
        bound = _next_bound(feed)
    write_time_index(clean_history(feed), index_path, bound)
    return bound


def refresh_time_index(spark: SparkSession, feed: DataFrame, index_path: str) -> str | None:
    """Bring the index up to date with the feed; returns the new bound, or None if nothing was new."""
    version, manifest = latest_manifest(spark, index_path)
    bound = manifest.agg(F.max("ingested_before")).first()[0]
    new = feed if bound is None else feed.where(
        F.col("ingested_at") >= F.lit(bound).cast("timestamp_ntz")
    )
    next_bound = _next_bound(new)
    if next_bound is None:
        return None
    # Later deliveries all postdate the indexed ones, so the latest new
    # delivery of a revision is its current state (possibly without a time).
    update_index(spark, index_path, _states(latest_deliveries(new)), version + 1, next_bound)
    return next_bound


def _states(current: DataFrame) -> DataFrame:
    """Revisions with the index row that their latest delivery gives them, null for none."""
    valid = F.col("article_id").isNotNull() & F.col("ts").isNotNull()
    return current.select("revision_id", F.when(valid, F.struct("ts", "article_id")).alias("now"))


def index_deliveries(
    spark: SparkSession, feed: DataFrame, new: DataFrame, index_path: str
) -> None:
    """Bring the index up to date with some new rows of the feed, whenever they were delivered.

    ``feed`` holds ``new`` and all other deliveries.  A new row can be older than
    one that the index reflects, so the current state of its revision is
    worked out from all of the revision's deliveries.
    """
    version, manifest = latest_manifest(spark, index_path)
    bound = manifest.agg(F.max("ingested_before")).first()[0]
    touched = new.select("revision_id").distinct()
    states = _states(latest_deliveries(feed.join(touched, "revision_id", "left_semi")))
    bounds = [b for b in (bound, _next_bound(new)) if b is not None]
    update_index(spark, index_path, states, version + 1, max(bounds, default=None))


def refresh_report(feed: DataFrame, ingested_before: str) -> DataFrame:
    """What a refresh alters in an index of the deliveries before a bound, per day that it rewrites.

    (day, rows_before, rows_after, arrived, departed, moved_in, moved_out,
    corrected).  ``corrected`` revisions stay on their day with another time
    or article.  One pass over the feed: a revision's state before and after
    are two aggregates of its deliveries.
    """
    early = F.col("ingested_at") < F.lit(ingested_before).cast("timestamp_ntz")
    state = F.struct("ts", "article_id")
    states = feed.groupBy("revision_id").agg(
        F.max_by(state, F.when(early, F.col("ingested_at"))).alias("was"),
        F.max_by(state, "ingested_at").alias("now"),
    )

    def if_valid(name: str):
        valid = F.col(f"{name}.ts").isNotNull() & F.col(f"{name}.article_id").isNotNull()
        return F.when(valid, F.col(name)).alias(name)

    states = states.select(if_valid("was"), if_valid("now"))
    old_day, new_day = utc_day("was.ts"), utc_day("now.ts")
    same_day = F.coalesce(old_day == new_day, F.lit(False))
    corrected = same_day & (F.col("was") != F.col("now"))
    left = F.struct(
        old_day.alias("day"),
        F.when(new_day.isNull(), "departed").when(~same_day, "moved_out").when(corrected, "corrected").alias("event"),
        F.lit(1).alias("before"),
        F.when(same_day, 1).otherwise(0).alias("after"),
    )
    came = F.struct(
        new_day.alias("day"),
        F.when(old_day.isNull(), "arrived").otherwise("moved_in").alias("event"),
        F.lit(0).alias("before"),
        F.lit(1).alias("after"),
    )
    sides = F.array(F.when(old_day.isNotNull(), left), F.when(new_day.isNotNull() & ~same_day, came))
    counts = [
        F.count_if(F.coalesce(F.col("event") == name, F.lit(False))).alias(name)
        for name in ("arrived", "departed", "moved_in", "moved_out", "corrected")
    ]
    return (
        states.select(F.inline(F.filter(sides, lambda s: s.isNotNull())))
        .groupBy("day")
        .agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), *counts, F.count("event").alias("_events"))
        .where("_events > 0")
        .drop("_events")
    )
