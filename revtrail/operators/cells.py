"""Wide-column cell tables: decoding, selecting, resolving, deleting and encoding cells.

A cell table holds ``(row_key, family, qualifier, cell_ts, value)`` rows with
binary keys and values, several versions per column.  Revision keys are an
8-byte big-endian article id followed by an 8-byte revision id; index keys
are 8-byte epoch milliseconds.  All decoding and encoding are column
expressions, so they run inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtrail.functions.bytecols import int32_to_bytes, int64_from_bytes, int64_to_bytes
from revtrail.functions.timecols import epoch_millis, from_epoch_millis, utc_day

REVISION_KEY_BYTES = 16
INDEX_KEY_BYTES = 8
# The qualifiers of a revision row in the export, in column order.
REVISION_QUALIFIERS = ("comment", "contributor", "len", "minor", "sha1")


def _columns_predicate(columns) -> Column:
    """OR of tests for 'family' (whole family) or 'family:qualifier' names."""
    tests = []
    for name in columns:
        family, _, qualifier = name.partition(":")
        test = F.col("family") == F.lit(family)
        if qualifier:
            test = test & (F.col("qualifier") == F.lit(qualifier))
        tests.append(test)
    if not tests:
        raise ValueError("name at least one family or family:qualifier column")
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def select_cells(cells: DataFrame, columns) -> DataFrame:
    """Cells of the named columns ('family' or 'family:qualifier'), all versions kept."""
    return cells.where(_columns_predicate(columns))


def decode_revisions(cells: DataFrame) -> DataFrame:
    """Revisions of a revision-cell table: (article_id, revision_id, ts).

    Each 16-byte row key is one revision.  Its time is the version of the
    row's first cell in (family, qualifier ascending, newest version first)
    order, which is neither the smallest nor the greatest version in
    general.  Keys of other lengths are left out (see ``cell_key_quarantine``).
    Exact repeated cells change nothing.

    One pass over the cells: the first cell is a minimum, combined map-side.
    The complement of a version orders the newest first without overflow.
    """
    first = F.min(F.struct("family", "qualifier", F.bitwise_not("cell_ts").alias("newest")))
    return (
        cells.where(F.length("row_key") == REVISION_KEY_BYTES)
        .groupBy("row_key")
        .agg(first.alias("_first"))
        .select(
            int64_from_bytes(F.substring("row_key", 1, 8)).alias("article_id"),
            int64_from_bytes(F.substring("row_key", 9, 8)).alias("revision_id"),
            from_epoch_millis(F.bitwise_not("_first.newest")).alias("ts"),
        )
    )


def cell_key_quarantine(cells: DataFrame, key_bytes: int = REVISION_KEY_BYTES) -> DataFrame:
    """Row keys that cannot be decoded because their length is wrong, with their cell count."""
    return (
        cells.where(F.length("row_key") != key_bytes)
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("cells"))
        .select("row_key", F.length("row_key").alias("key_length"), "cells")
    )


def latest_cells(cells: DataFrame, family: str, qualifiers) -> DataFrame:
    """One row per row key with the newest value of each named column of a family.

    Newest means the greatest version; equal versions go to the greater
    value (bytes compared unsigned).  A key without such a cell gets null;
    an empty value stays empty.
    """
    outs = []
    for q in qualifiers:
        hit = (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(q))
        newest = F.max(F.when(hit, F.struct("cell_ts", "value")))
        outs.append(newest.getField("value").alias(q))
    return cells.groupBy("row_key").agg(*outs)


def delete_cells(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Cells without any version of the target columns (row_key, family, qualifier)."""
    keys = ["row_key", "family", "qualifier"]
    return cells.join(targets.select(*keys).distinct(), keys, "left_anti")


def orphan_article_cells(index_cells: DataFrame) -> DataFrame:
    """Targets (row_key, q1, in_artid) of index keys that have no q1:in_revid cell."""
    is_rev = (F.col("family") == "q1") & (F.col("qualifier") == "in_revid")
    return (
        index_cells.groupBy("row_key")
        .agg(F.max(is_rev.cast("int")).alias("has_rev"))
        .where(F.col("has_rev") == 0)
        .select("row_key", F.lit("q1").alias("family"), F.lit("in_artid").alias("qualifier"))
    )


def _index_entry_parts(index_cells: DataFrame) -> DataFrame:
    """Per index key: its length and the newest article and revision values."""
    return latest_cells(index_cells, "q1", ["in_artid", "in_revid"]).select(
        "row_key",
        F.length("row_key").alias("key_length"),
        "in_artid",
        "in_revid",
    )


def list_index_entries(index_cells: DataFrame) -> DataFrame:
    """Entries of a legacy time index: (ts, article_id, revision_id, day).

    Columns are paired by key, never by position; each key gives at most
    one entry, taking the newest version of each column, so a rebuilt key
    takes its newer article.  Broken entries go to ``index_entry_quarantine``.
    """
    parts = _index_entry_parts(index_cells)
    good = parts.where(
        (F.col("key_length") == INDEX_KEY_BYTES)
        & (F.length("in_artid") == 8)
        & (F.length("in_revid") == 8)
    )
    ts = from_epoch_millis(int64_from_bytes("row_key"))
    return good.select(
        ts.alias("ts"),
        int64_from_bytes("in_artid").alias("article_id"),
        int64_from_bytes("in_revid").alias("revision_id"),
    ).withColumn("day", utc_day("ts"))


def index_entry_quarantine(index_cells: DataFrame) -> DataFrame:
    """Legacy index keys that give no entry, with the first reason that applies."""
    parts = _index_entry_parts(index_cells)
    reason = (
        F.when(F.col("key_length") != INDEX_KEY_BYTES, F.lit("bad_key"))
        .when(F.col("in_artid").isNull(), F.lit("no_article"))
        .when(F.col("in_revid").isNull(), F.lit("no_revision"))
        .when(
            (F.length("in_artid") != 8) | (F.length("in_revid") != 8), F.lit("bad_value")
        )
    )
    return parts.select("row_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def _cells(row_key: Column, family: str, qualifier: str, cell_ts: Column, value: Column):
    return (
        row_key.alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        cell_ts.cast("bigint").alias("cell_ts"),
        value.alias("value"),
    )


def encode_snapshot_cells(snapshot: DataFrame, cell_ts: int) -> DataFrame:
    """Snapshot rows as q5:revidts cells: key = article id, value = revision id + epoch ms."""
    value = F.concat(int64_to_bytes("revision_id"), int64_to_bytes(epoch_millis("ts")))
    return snapshot.select(
        *_cells(int64_to_bytes("article_id"), "q5", "revidts", F.lit(cell_ts), value)
    )


def encode_count_cells(counts: DataFrame, cell_ts: int) -> DataFrame:
    """Per-article counts as q4:modify_int cells with a 4-byte count; a count over INT fails."""
    return counts.select(
        *_cells(
            int64_to_bytes("article_id"),
            "q4",
            "modify_int",
            F.lit(cell_ts),
            int32_to_bytes("revision_count"),
        )
    )


def encode_index_cells(revs: DataFrame, cell_ts: int) -> DataFrame:
    """A time-keyed index as cells: per epoch millisecond, the greatest (article, revision).

    Two cells per key, q1:in_artid and q1:in_revid.  One aggregation picks
    the winner per millisecond (partial aggregation absorbs bursts), and one
    ``inline`` emits both cells of a key without a second pass.
    """
    per_ms = revs.groupBy(epoch_millis("ts").alias("ms")).agg(
        F.max(F.struct("article_id", "revision_id")).alias("best")
    )
    key = int64_to_bytes("ms")
    pairs = F.array(
        F.struct(F.lit("in_artid").alias("qualifier"), int64_to_bytes("best.article_id").alias("value")),
        F.struct(F.lit("in_revid").alias("qualifier"), int64_to_bytes("best.revision_id").alias("value")),
    )
    return per_ms.select(key.alias("row_key"), F.inline(pairs)).select(
        "row_key",
        F.lit("q1").alias("family"),
        "qualifier",
        F.lit(cell_ts).cast("bigint").alias("cell_ts"),
        "value",
    )


def encode_result_cells(
    lists: DataFrame, top: DataFrame, snapshot: DataFrame, min_count: int, cell_ts: int
) -> DataFrame:
    """The results of the range queries and the snapshot as cells of one row per article.

    From ``lists`` (article_id, revision_count, revision_ids): the greatest
    revision id, the count and ids as text, and the count, also under the
    threshold's column if it is at least ``min_count`` and under the top's
    column if the article is in ``top``.  The snapshot's cells are those of
    ``encode_snapshot_cells``.
    """
    count = int32_to_bytes("revision_count")
    ids = F.array_join(F.transform("revision_ids", lambda x: x.cast("string")), " ")
    text = F.concat_ws(" ", F.col("revision_count").cast("string"), ids)

    def cell(family: str, qualifier: str, value: Column) -> Column:
        return F.struct(
            F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value")
        )

    cells = F.array(
        cell("q1", "revid", int64_to_bytes(F.element_at("revision_ids", -1))),
        cell("q2", "revstr", text.cast("binary")),
        cell("q4", "modify_int", count),
        cell("q3", "modify", F.when(F.col("revision_count") >= F.lit(min_count), count)),
        cell("q4", "modify", F.when(F.col("_top"), count)),
    )
    marked = lists.join(top.select("article_id", F.lit(True).alias("_top")), "article_id", "left")
    ranged = marked.select(int64_to_bytes("article_id").alias("row_key"), F.inline(cells)).where(
        "value is not null"
    )
    return ranged.select(
        "row_key", "family", "qualifier", F.lit(cell_ts).cast("bigint").alias("cell_ts"), "value"
    ).unionByName(encode_snapshot_cells(snapshot, cell_ts))
