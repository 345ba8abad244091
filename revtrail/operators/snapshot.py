"""As-of lookups: which revision of each article was current at an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import utc_day
from revtrail.operators.ranges import filter_before


def latest_per_key(revs: DataFrame, keys) -> DataFrame:
    """Per key, the row with the greatest ts; equal ts goes to the greater revision_id.

    A rank-1 filter over a window: Spark places a partial ``WindowGroupLimit``
    before the shuffle, so a hot article contributes one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc(), F.col("revision_id").desc())
    return revs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def snapshot_as_of(revs: DataFrame, instant: str) -> DataFrame:
    """(article_id, revision_id, ts): each article's latest revision strictly before the instant."""
    before = filter_before(revs, instant).select("article_id", "revision_id", "ts")
    return latest_per_key(before, ["article_id"])


def snapshot_diff(revs: DataFrame, instant_a: str, instant_b: str) -> DataFrame:
    """Articles whose current revision differs between two instants, with both revisions."""
    a = snapshot_as_of(revs, instant_a).select(
        "article_id", F.col("revision_id").alias("revision_id_a"), F.col("ts").alias("ts_a")
    )
    b = snapshot_as_of(revs, instant_b).select(
        "article_id", F.col("revision_id").alias("revision_id_b"), F.col("ts").alias("ts_b")
    )
    return (
        b.join(a, "article_id", "left")
        .where(~F.col("revision_id_a").eqNullSafe(F.col("revision_id_b")))
        .select("article_id", "revision_id_a", "ts_a", "revision_id_b", "ts_b")
    )


# The list of instants is joined by broadcast when it has at most this many.
BROADCAST_INSTANTS = 100_000


def _next_instants(revs: DataFrame, numbered: DataFrame) -> DataFrame:
    """Per UTC day of the history: the instants on it in order, and the position of the first after it.

    Days and instants are calendar-sized lists, whatever the number of revisions.
    """
    by_day = numbered.groupBy(utc_day("instant").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("instant", "pos"))).alias("that_day"),
        F.min("pos").alias("first_pos"),
    )
    days = revs.select(utc_day("ts").alias("day")).distinct()
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return days.join(by_day, "day", "full").select(
        "day", "that_day", F.min("first_pos").over(later).alias("after_day")
    )


def snapshots_at_instants(revs: DataFrame, instants: DataFrame) -> DataFrame:
    """Snapshots of every article at many instants at once.

    ``instants`` has one column ``instant`` (TIMESTAMP_NTZ).  Rather than
    pairing every revision with every instant, each revision is assigned to
    the first instant after it, found by its day, reduced to the latest revision
    per article and instant, and carried forward per article across the later
    instants.  The carry touches at most one row per article and instant,
    which is the size of the answer.
    """
    numbered = (
        instants.select("instant")
        .where(F.col("instant").isNotNull())
        .distinct()
        .withColumn("pos", F.row_number().over(Window.orderBy("instant")))
    )
    n = numbered.count()
    if n <= BROADCAST_INSTANTS:
        numbered = F.broadcast(numbered)
    same_day = F.get(F.filter("that_day", lambda x: x["instant"] > F.col("ts")), F.lit(0))["pos"]
    bucketed = (
        revs.select("article_id", "revision_id", "ts", utc_day("ts").alias("day"))
        .join(_next_instants(revs, numbered), "day")
        .withColumn("pos", F.coalesce(same_day, "after_day"))
        .where(F.col("pos").isNotNull())
        .select("article_id", "revision_id", "ts", "pos")
    )
    per_bucket = latest_per_key(bucketed, ["article_id", "pos"])
    following = F.lead("pos", 1, n + 1).over(Window.partitionBy("article_id").orderBy("pos"))
    carried = per_bucket.withColumn("_until", following - 1).select(
        "article_id", "revision_id", "ts", F.explode(F.sequence("pos", "_until")).alias("pos")
    )
    return carried.join(numbered, "pos").select("instant", "article_id", "revision_id", "ts")
