"""What every article looked like at the start of each month, and answers from that.

The table has one row per article and month from its first revision on: the revision that was
current when the month began and the number of revisions until then.  A
snapshot then needs one month of it and the days since, and the counts of a
long range are the difference of two months and the days at its edges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import parse_utc_text, utc_month
from revtrail.operators.aggregates import count_revisions
from revtrail.operators.snapshot import latest_per_key
from revtrail.operators.timeindex import index_folders, read_index_folders

LAST_MONTH = dt.datetime(9999, 12, 1)
STATES_SCHEMA = "article_id long, revision_id long, ts timestamp_ntz, revision_count long, month date"


def month_states(revs: DataFrame) -> DataFrame:
    """(article_id, revision_id, ts, revision_count, month) until the month after the last revision of all.

    An article's revisions are first reduced to one row for each month, so the rest handles at
    most as many rows of it as there are months.
    """
    by_month = revs.groupBy("article_id", utc_month("ts").alias("made")).agg(
        F.count("*").alias("n"), F.max(F.struct("ts", "revision_id")).alias("latest")
    )
    end = F.add_months(F.lit(by_month.agg(F.max("made")).first()[0]).cast("date"), 1)
    own = Window.partitionBy("article_id").orderBy("made")
    return by_month.withColumn("total", F.sum("n").over(own)).withColumn("until", F.coalesce(F.lead("made").over(own), end)).select(
        "article_id",
        "latest.revision_id",
        "latest.ts",
        F.col("total").alias("revision_count"),
        F.explode(F.sequence(F.add_months("made", 1), F.col("until"), F.expr("interval 1 month"))).alias("month"),
    )


def _read_month(spark: SparkSession, states_path: str, month: dt.date) -> DataFrame:
    states = spark.read.schema(STATES_SCHEMA).parquet(states_path)
    return states.where(F.col("month") == F.lit(month)).drop("month")


def _last_month(spark: SparkSession, states_path: str) -> dt.date | None:
    """The last month the states reach, from their folders' names."""
    return spark.read.schema(STATES_SCHEMA).parquet(states_path).agg(F.max("month")).first()[0]


def _days(spark: SparkSession, index_path: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Index rows with start <= ts < end, read from their days only."""
    if start >= end:
        return read_index_folders(spark, index_path, [])
    last = (end - dt.timedelta(microseconds=1)).date()
    rows = read_index_folders(spark, index_path, index_folders(spark, index_path, start.date(), last))
    return rows.where((F.col("ts") >= F.lit(start.isoformat(" ")).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end.isoformat(" ")).cast("timestamp_ntz")))


def _month_start(time: dt.datetime) -> dt.datetime:
    return time.replace(day=1, hour=0, minute=0, second=0)


def snapshot_from_months(spark: SparkSession, states_path: str, index_path: str, instant: str) -> DataFrame:
    """(article_id, revision_id, ts) as of the instant, from one month's states and the days since.

    The states must come from the same history as the index.
    """
    until = parse_utc_text(instant, "instant")
    last = _last_month(spark, states_path)
    start = _month_start(until)
    if last is not None and start.date() > last:
        start = dt.datetime.combine(last, dt.time())
    columns = ["article_id", "revision_id", "ts"]
    stored = _read_month(spark, states_path, start.date()).select(*columns)
    return latest_per_key(stored.unionByName(_days(spark, index_path, start, until).select(*columns)), ["article_id"])


def counts_from_months(spark: SparkSession, states_path: str, index_path: str, start: str, end: str) -> DataFrame:
    """(article_id, revision_count) with start < ts < end, from two months' states and the days at the edges."""
    after = parse_utc_text(start, "start") + dt.timedelta(microseconds=1)
    until = parse_utc_text(end, "end")
    last = _last_month(spark, states_path)
    first_month = _month_start(_month_start(after) + dt.timedelta(days=31)) if after < LAST_MONTH else until
    last_month = _month_start(until)
    if last is not None and last_month.date() > last:
        last_month = dt.datetime.combine(last, dt.time())
    if first_month >= last_month:
        return count_revisions(_days(spark, index_path, after, until))
    edges = _days(spark, index_path, after, first_month).unionByName(_days(spark, index_path, last_month, until))
    totals = [_read_month(spark, states_path, m.date()).select("article_id", "revision_count") for m in (first_month, last_month)]
    parts = count_revisions(edges).unionByName(totals[1]).unionByName(totals[0].withColumn("revision_count", -F.col("revision_count")))
    return parts.groupBy("article_id").agg(F.sum("revision_count").alias("revision_count")).where("revision_count > 0")
