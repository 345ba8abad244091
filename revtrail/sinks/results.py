"""Result tables and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write a result as Parquet to a new path (an existing path is an error, never replaced)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert_results(existing: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Keyed merge: every update, plus every existing row whose key is not updated.

    ``updates`` must be unique on ``keys``.  The anti join shuffles both sides
    on the key (or broadcasts ``updates`` when adaptive execution finds it
    small).  Applying the same updates twice gives the same rows.  Write the
    result to a new location, never the one ``existing`` was read from.
    """
    keys = list(keys)
    kept = existing.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))
