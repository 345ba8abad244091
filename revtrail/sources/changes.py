"""The revision change stream as a table: reading, replay removal and kind checks.

Delivery is at least once, so a change may appear several times; copies
share their ``change_id`` and are identical.  Kinds arrive in any case and
with padding; after trimming spaces and lower-casing, only create, delete
and restore are changes, and every other kind goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.sources.schemas import CHANGES

# The change kinds the stream defines.
VALID_KINDS = ("create", "delete", "restore")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a change table with its declared schema."""
    return spark.read.schema(CHANGES).parquet(path)


def normalised_kind(kind: Column | str = "kind") -> Column:
    col = F.col(kind) if isinstance(kind, str) else kind
    return F.lower(F.trim(col))


def is_valid_kind(kind: Column | str = "kind") -> Column:
    """True for a known kind; null kinds count as unknown."""
    return F.coalesce(normalised_kind(kind).isin(*VALID_KINDS), F.lit(False))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (replays are identical, so any copy will do)."""
    return changes.dropDuplicates(["change_id"])


def normalise_changes(changes: DataFrame) -> DataFrame:
    """Known changes with their kind normalised; works on batch and streaming frames alike."""
    return changes.where(is_valid_kind("kind")).withColumn("kind", normalised_kind("kind"))


def clean_changes(changes: DataFrame) -> DataFrame:
    """D: one row per change_id, kind normalised, unknown kinds left out."""
    return normalise_changes(distinct_changes(changes))


def unknown_kinds(changes: DataFrame) -> DataFrame:
    """Changes whose kind is not a known one, kind exactly as delivered."""
    return changes.where(~is_valid_kind("kind")).select(
        "change_id", "kind", "revision_id", "article_id", "arrived_at"
    )


def change_kind_quarantine(changes: DataFrame) -> DataFrame:
    """The quarantine of unknown kinds, one row per change_id."""
    return unknown_kinds(distinct_changes(changes))
