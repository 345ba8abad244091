"""Monthly counts that changed after they were reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import utc_month


def restated_monthly_counts(feed: DataFrame) -> DataFrame:
    """(month, article_id, reported_count, current_count) where the two differ.

    A month is reported at 00:00 on the 2nd of the next one, from what was
    delivered until then.  A delivery is in the report of its month if it came in time and the
    revision's next one did not, and it is current if there is no next one.
    So each delivery is judged once, beside the few others of its revision.
    """
    deliveries = feed.groupBy("revision_id", "ingested_at").agg(F.first("article_id").alias("article_id"), F.first("ts").alias("ts"))
    following = F.lead("ingested_at").over(Window.partitionBy("revision_id").orderBy("ingested_at"))
    month = utc_month("ts")
    reported_at = F.date_add(F.add_months(month, 1), 1).cast("timestamp_ntz")
    open_then = F.coalesce(F.col("next") >= reported_at, F.lit(True))
    return (
        deliveries.withColumn("next", following)
        .where(F.col("article_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(month.alias("month"), "article_id")
        .agg(
            F.count_if((F.col("ingested_at") < reported_at) & open_then).alias("reported_count"),
            F.count_if(F.col("next").isNull()).alias("current_count"),
        )
        .where("reported_count <> current_count")
    )
