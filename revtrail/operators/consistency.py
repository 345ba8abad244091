"""Comparing two answers to the same question as multisets of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_answers(pairs) -> DataFrame:
    """One row per (name, base, other): both row counts and whether the multisets are equal.

    Both answers are tagged and grouped on all their columns in one
    aggregation; a row value occurs equally often on both sides exactly when
    the multisets match.  Only the summary numbers per pair come back.
    """
    rows = []
    for name, base, other in pairs:
        cols = base.columns
        tagged = base.select(*cols, F.lit(1).alias("_b"), F.lit(0).alias("_o")).unionByName(
            other.select(*cols, F.lit(0).alias("_b"), F.lit(1).alias("_o"))
        )
        per_value = tagged.groupBy(*cols).agg(F.sum("_b").alias("_b"), F.sum("_o").alias("_o"))
        rows.append(
            per_value.agg(
                F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("base_rows"),
                F.coalesce(F.sum("_o"), F.lit(0)).cast("bigint").alias("indexed_rows"),
                F.coalesce(F.sum(F.when(F.col("_b") != F.col("_o"), 1).otherwise(0)), F.lit(0))
                .alias("_differing"),
            ).select(
                F.lit(name).alias("query"),
                "base_rows",
                "indexed_rows",
                (F.col("_differing") == 0).alias("same"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
