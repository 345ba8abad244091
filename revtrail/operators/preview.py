"""The first rows of the history in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.args import check_nonnegative
from revtrail.workspace import ensure_checkpoint_dir

KEY_ORDER = ("article_id", "revision_id")

# The most rows that a limit is used for; more are numbered across partitions.
# Beside it a top-n keeps n rows in one task, which a million short rows allow.
LARGEST_LIMIT = 1_000_000


def preview(revs: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows by (article_id, revision_id); n = 0 means all rows.

    A negative n raises ValueError.  For n > 0 this is a top-n
    (``TakeOrderedAndProject``) up to ``LARGEST_LIMIT`` rows and numbered
    across partitions beyond; for n = 0 a distributed range sort.
    """
    n = check_nonnegative(n, "n")
    rows = revs.select("article_id", "revision_id", "ts")
    if n == 0:
        return rows.orderBy(*KEY_ORDER)
    if n > LARGEST_LIMIT:
        first = numbered_all(rows).where(F.col("position") <= F.lit(n))
        return first.drop("position").orderBy(*KEY_ORDER)
    return rows.orderBy(*KEY_ORDER).limit(n)


def numbered_prefix(revs: DataFrame, n: int) -> DataFrame:
    """The first n rows by key with ``position`` 1..n (n > 0; at most n rows numbered)."""
    top = revs.select("article_id", "revision_id", "ts").orderBy(*KEY_ORDER).limit(n)
    return top.withColumn(
        "position", F.row_number().over(Window.orderBy(*KEY_ORDER)).cast("bigint")
    )


def numbered_all(revs: DataFrame) -> DataFrame:
    """Every row with its global ``position`` in key order, without a one-task window."""
    return number_rows(revs.select("article_id", "revision_id", "ts"), KEY_ORDER)


def number_rows(rows: DataFrame, order) -> DataFrame:
    """Every row with its ``position`` from 1 in the given order.

    The rows are range-partitioned and sorted on the key; within each
    partition ``monotonically_increasing_id`` counts rows in order (its low
    33 bits) and names the partition (its high bits).  The partition sizes
    (one row per partition) give each partition's offset.  The numbered rows
    are checkpointed first so both uses see the same partitioning.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_rows = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .select(
            "*",
            F.shiftright("_id", 33).alias("_part"),
            (F.col("_id") - F.shiftleft(F.shiftright("_id", 33), 33)).alias("_idx"),
        )
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint").alias("position"),
    )


def order_by_key(df: DataFrame, keys=KEY_ORDER) -> DataFrame:
    """A result in key order: a distributed range sort, so written files keep the order."""
    return df.orderBy(*keys)
