"""Rows per key in a plain Parquet table that batches add to.

Every batch appends to a folder of its own number, divided into buckets.  Reading
takes, per key, the row of the latest batch.  A batch that is repeated after a stop
gives the same rows again, which then count once, so nothing has to be
recorded beside the table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids that share a bucket.  Ids are given at arrival, so a late batch meets few buckets.
IDS_PER_BUCKET = 1 << 22
HASH_BUCKETS = 32


def id_bucket(name: str) -> Column:
    """The bucket of an id that grows with arrival."""
    return F.floor(F.col(name) / F.lit(IDS_PER_BUCKET)).cast("long")


def hash_bucket(name: str) -> Column:
    """The bucket of a key that any batch may hold."""
    return F.pmod(F.xxhash64(name), F.lit(HASH_BUCKETS)).cast("long")


def buckets_of(rows: DataFrame, bucket: Column) -> list[int]:
    """The buckets that the rows fall into: a short list, whatever the number of rows."""
    return [r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect()]


def append_batch(rows: DataFrame, batch: int, path: str, bucket: Column | None = None) -> None:
    """Add a batch's rows, one for each key."""
    numbered = rows.select("*", F.lit(batch).cast("long").alias("batch"), (F.lit(0) if bucket is None else bucket).alias("bucket"))
    # Adaptive execution gives a large bucket several files and small ones one.
    numbered.hint("rebalance", "bucket").write.mode("append").partitionBy("batch", "bucket").parquet(path)


def read_batches(
    spark: SparkSession, path: str, schema: str, buckets: Iterable[int] | None = None
) -> DataFrame:
    """All rows with their ``batch``, from the given buckets only; none if no batch was written yet."""
    full = f"{schema}, batch long, bucket long"
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        rows = spark.createDataFrame([], full)
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(list(buckets)))
    return rows.drop("bucket")


def read_latest(
    spark: SparkSession, path: str, keys, schema: str, buckets: Iterable[int] | None = None
) -> DataFrame:
    """Per key, the row of the latest batch."""
    rows = read_batches(spark, path, schema, buckets)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
