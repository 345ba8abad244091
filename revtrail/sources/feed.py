"""The raw revision feed and the clean history derived from it.

A revision may be delivered several times; its latest delivery (greatest
``ingested_at``) is its current state, and rows equal in
``(revision_id, ingested_at)`` are exact copies.  The clean history keeps one
row per revision, unless that latest delivery lacks an article or a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.sources.schemas import REVISION_FEED


def read_revision_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed with its declared schema."""
    return spark.read.schema(REVISION_FEED).parquet(path)


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per revision_id: its latest delivery (revision_id, article_id, ts), nulls kept.

    A hash aggregation with map-side partial aggregation: each revision has
    only a handful of deliveries, so the shuffle carries at most one row per
    revision and map task, and no group can grow large.  Copies at the
    latest ``ingested_at`` are identical, so the two ``max_by`` picks agree.
    """
    return feed.groupBy("revision_id").agg(
        F.max_by("article_id", "ingested_at").alias("article_id"),
        F.max_by("ts", "ingested_at").alias("ts"),
        F.max_by("parent_id", "ingested_at").alias("parent_id"),
    )


def clean_history(feed: DataFrame) -> DataFrame:
    """The clean history H: (revision_id, article_id, ts), one row per revision.

    Rows whose latest delivery has a null article_id or ts are left out.
    """
    return (
        latest_deliveries(feed)
        .where(F.col("article_id").isNotNull() & F.col("ts").isNotNull())
        .select("revision_id", "article_id", "ts")
    )


def clean_history_with_parents(feed: DataFrame) -> DataFrame:
    """The clean history with the parent link of each revision's latest delivery."""
    return (
        latest_deliveries(feed)
        .where(F.col("article_id").isNotNull() & F.col("ts").isNotNull())
        .select("revision_id", "article_id", "ts", "parent_id")
    )


def clean_history_with_details(feed: DataFrame) -> DataFrame:
    """The clean history with the contributor and size of each revision's latest delivery."""
    latest = F.max_by(F.struct("article_id", "ts", "contributor", "byte_len"), "ingested_at")
    return (
        feed.groupBy("revision_id")
        .agg(latest.alias("_latest"))
        .select("revision_id", "_latest.*")
        .where(F.col("article_id").isNotNull() & F.col("ts").isNotNull())
    )


def _delivery_rank() -> Column:
    w = Window.partitionBy("revision_id").orderBy(F.col("ingested_at").desc())
    return F.row_number().over(w)


def revision_quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row left out of the clean history, with the reason.

    Reasons: ``superseded`` (an older delivery), ``repeat`` (a further copy
    of the latest delivery), ``null_article`` / ``null_ts`` (the latest
    delivery lacks it).  Quarantined rows plus clean rows equal input rows.
    """
    w = Window.partitionBy("revision_id")
    ranked = feed.select(
        "revision_id",
        "article_id",
        "ts",
        "ingested_at",
        F.max("ingested_at").over(w).alias("latest"),
        _delivery_rank().alias("copy"),
    )
    reason = (
        F.when(F.col("ingested_at") < F.col("latest"), F.lit("superseded"))
        .when(F.col("copy") > 1, F.lit("repeat"))
        .when(F.col("article_id").isNull(), F.lit("null_article"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
    )
    return (
        ranked.select("revision_id", "ingested_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def delivery_corrections(feed: DataFrame) -> DataFrame:
    """Revisions delivered more than once, and whether time or article changed.

    Exact repeats are one delivery.  A null differs from any value and equals
    another null: a column changed when its non-null values differ, or when
    some deliveries carry a value and others a null.
    """

    def changed(name: str) -> Column:
        values_differ = F.min(name) != F.max(name)
        some_null = (F.count(name) > 0) & (F.count(name) < F.count(F.lit(1)))
        return F.coalesce(values_differ, F.lit(False)) | some_null

    deliveries = feed.groupBy("revision_id", "ingested_at").agg(
        F.first("ts").alias("ts"), F.first("article_id").alias("article_id")
    )
    return (
        deliveries.groupBy("revision_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            changed("ts").alias("ts_changed"),
            changed("article_id").alias("article_changed"),
        )
        .where(F.col("deliveries") >= 2)
    )


def scan_revisions(
    source: DataFrame,
    article_col: str = "article_id",
    revision_col: str = "revision_id",
    ts_col: str = "ts",
) -> DataFrame:
    """Any table of revisions as (revision_id, article_id, ts), given its column names.

    Rows with a null in any of the three columns are dropped.  Only the
    three columns are selected, so a Parquet source reads no others.
    """
    return source.select(
        F.col(revision_col).cast("bigint").alias("revision_id"),
        F.col(article_col).cast("bigint").alias("article_id"),
        F.col(ts_col).alias("ts"),
    ).dropna(subset=["revision_id", "article_id", "ts"])
