"""Opening the history a job runs on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.sources.feed import clean_history, read_revision_feed
from revtrail.sources.schemas import REVISIONS


def open_history(spark: SparkSession, path: str, raw_feed: bool = True) -> DataFrame:
    """The clean history H as (revision_id, article_id, ts).

    ``raw_feed=True`` reads the raw revision feed and resolves repeated
    deliveries on the fly; ``False`` reads a clean history table written by
    ``load_revisions_job``.
    """
    if raw_feed:
        return clean_history(read_revision_feed(spark, path))
    return spark.read.schema(REVISIONS).parquet(path)
