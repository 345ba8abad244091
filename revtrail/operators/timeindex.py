"""The time index: the history re-keyed by time and partitioned by UTC day.

The index keeps every revision, including revisions that share a time.
Reading a range prunes to the days that can hold it, then applies the
strict time bounds; the indexed queries are the base queries run over that
pruned scan, with no second copy of their logic.

Layout: ``<index>/day=D/gen=G/`` folders of Parquet files, plus a
versioned manifest (``<index>/_manifest/vNNNNNNNN/``) naming the current
generation of every day and the delivery bound the index reflects.  A
write only ever adds folders and a new manifest version, which is the
commit point; readers follow the newest manifest, so a refresh replaces
the days it touches without deleting or rewriting anything else.

``<index>/_revision_days`` tells, by revision id, the days on which a revision
has ever been, so a refresh finds the rows it replaces without a search.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revtrail.functions.timecols import parse_utc_text, utc_day, utc_literal
from revtrail.sinks.batches import append_batch, buckets_of, id_bucket, read_batches
from revtrail.sources.schemas import TIME_INDEX
from revtrail.workspace import ensure_checkpoint_dir

INDEX_COLUMNS = ("ts", "article_id", "revision_id")


def index_rows(revs: DataFrame) -> DataFrame:
    """History rows in index form: (ts, article_id, revision_id, day)."""
    return revs.select(*INDEX_COLUMNS, utc_day("ts").alias("day"))


# The manifest folder of an index (hidden from Parquet readers by its underscore).
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "day date, gen string, ingested_before string"


def new_generation() -> str:
    """A fresh generation name; every write of day folders uses its own."""
    return uuid.uuid4().hex[:16]


def write_index_days(rows: DataFrame, path: str, gen: str) -> None:
    """Add day folders ``day=D/gen=<gen>`` holding ``rows`` (ts, article_id, revision_id, day).

    Rows are range-partitioned on (day, ts, article_id, revision_id) so each
    task writes a contiguous run of days, sorted by time inside each file;
    a busy day is split across tasks instead of landing on one.  Sorted
    files give the Parquet min/max statistics a narrow range per row group.
    Existing folders are never touched: the write only adds.
    """
    (
        rows.select(*INDEX_COLUMNS, "day")
        .withColumn("gen", F.lit(gen))
        .repartitionByRange("day", *INDEX_COLUMNS)
        .sortWithinPartitions("day", *INDEX_COLUMNS)
        .write.mode("append")
        .partitionBy("day", "gen")
        .parquet(path)
    )


def write_manifest(
    spark: SparkSession, path: str, version: int, days: DataFrame, ingested_before: str | None
) -> None:
    """Commit a manifest version: which generation holds each day, and the delivery bound.

    A row without a day carries the bound, so an index without days is one
    too.  Each attempt has its own folder: one that a stop left half-written
    shows no rows and is no obstacle to the next.  Only the finished rows, one
    for each day, meet in the task that writes them; the search for the days
    stays spread over many.
    """
    head = spark.createDataFrame([(None, None)], "day date, gen string")
    head.unionByName(days.select("day", "gen")).withColumn(
        "ingested_before", F.lit(ingested_before).cast("string")
    ).repartition(1).write.json(
        f"{path.rstrip('/')}/{MANIFEST}/v{version:08d}-{uuid.uuid4().hex[:8]}"
    )


def latest_manifest(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The newest committed manifest version and its rows (day, gen, ingested_before).

    One row has no day: it carries the bound alone.
    """
    versions = (
        spark.read.schema(MANIFEST_SCHEMA)
        .option("recursiveFileLookup", "true")
        .json(f"{path.rstrip('/')}/{MANIFEST}")
        .withColumn("_v", F.regexp_extract(F.input_file_name(), r"/v([0-9]+)-", 1).cast("int"))
    )
    newest = versions.agg(F.max("_v")).first()[0]
    if newest is None:
        raise ValueError(f"{path} holds no committed time index")
    return newest, versions.where(F.col("_v") == newest).drop("_v")


def write_time_index(revs: DataFrame, path: str, ingested_before: str | None = None) -> str:
    """Write the lossless index of a history at a new path, partitioned by day.

    Every day folder gets one generation; the manifest written last makes
    the index visible, so a stopped write leaves no half index behind.
    """
    spark = revs.sparkSession
    gen = new_generation()
    rows = index_rows(revs)
    write_index_days(rows, path, gen)
    written = _written_rows(spark, path, gen)
    if written is not None:
        _add_revision_days(written, path, 0)
    write_manifest(spark, path, 0, written_days(spark, path, gen), ingested_before)
    return path


REVISION_DAYS = "_revision_days"
REVISION_DAYS_SCHEMA = "revision_id long, day date"


def _add_revision_days(rows: DataFrame, path: str, version: int) -> None:
    """Note the days of revisions; always done before a version that puts them there is committed."""
    noted = rows.select("revision_id", "day")
    append_batch(noted, version, f"{path.rstrip('/')}/{REVISION_DAYS}", id_bucket("revision_id"))


def days_of_revisions(spark: SparkSession, path: str, revisions: DataFrame) -> set[_dt.date]:
    """All days that can hold index rows of the revisions, at most one for each calendar day."""
    buckets = buckets_of(revisions, id_bucket("revision_id"))
    noted = read_batches(spark, f"{path.rstrip('/')}/{REVISION_DAYS}", REVISION_DAYS_SCHEMA, buckets)
    found = noted.join(revisions.select("revision_id"), "revision_id", "left_semi")
    return {r["day"] for r in found.select("day").distinct().collect()}


def _written_rows(spark: SparkSession, path: str, gen: str) -> DataFrame | None:
    """The rows of a generation, or None if it has no folders."""
    root = path.rstrip("/")
    schema = StructType([*TIME_INDEX.fields, StructField("gen", StringType())])
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/day=*/gen={gen}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def written_days(spark: SparkSession, path: str, gen: str) -> DataFrame:
    """The days that a generation has folders for, read from the folders' names."""
    rows = _written_rows(spark, path, gen)
    if rows is None:
        return spark.createDataFrame([], "day date, gen string")
    return rows.select("day", "gen").distinct()


def index_folders(
    spark: SparkSession, path: str, first: _dt.date | None = None, last: _dt.date | None = None
) -> list[str]:
    """The current folder of every indexed day between ``first`` and ``last`` (inclusive).

    The manifest has one row per calendar day of the index, so the list is
    bounded by the calendar span, not by the data.
    """
    manifest = latest_manifest(spark, path)[1].where(F.col("day").isNotNull())
    if first is not None:
        manifest = manifest.where(F.col("day") >= F.lit(first.isoformat()).cast("date"))
    if last is not None:
        manifest = manifest.where(F.col("day") <= F.lit(last.isoformat()).cast("date"))
    root = path.rstrip("/")
    return sorted(
        f"{root}/day={r['day'].isoformat()}/gen={r['gen']}" for r in manifest.collect()
    )


def read_index_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], TIME_INDEX)
    return (
        spark.read.schema(TIME_INDEX).option("basePath", path.rstrip("/")).parquet(*folders)
    ).select(*[f.name for f in TIME_INDEX.fields])


def folders_of_days(spark: SparkSession, path: str, days: Iterable[_dt.date]) -> list[str]:
    """The current folders of those of the days that the index holds."""
    names = {f"day={d.isoformat()}" for d in days}
    return [f for f in index_folders(spark, path) if f.split("/")[-2] in names]


def read_time_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole current index with its declared schema."""
    return read_index_folders(spark, path, index_folders(spark, path))


def start_index(spark: SparkSession, path: str) -> None:
    """Write an index without days at a path that holds none yet."""
    try:
        latest_manifest(spark, path)
        return
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    except ValueError:
        pass  # an attempt that never committed
    write_manifest(spark, path, 0, spark.createDataFrame([], "day date, gen string"), None)


def update_index(
    spark: SparkSession,
    path: str,
    states: DataFrame,
    version: int,
    ingested_before: str | None = None,
) -> None:
    """Commit a version in which some revisions have new rows, or none.

    ``states`` has one row per revision: revision_id and ``now``, a struct of ts
    and article_id, null for a revision that leaves.  Only days on which a row
    changes are written, complete and as a new generation, and only the days on
    which the revisions ever were are read.
    """
    ensure_checkpoint_dir(spark)
    states = states.checkpoint()
    earlier = days_of_revisions(spark, path, states)
    indexed = (
        read_index_folders(spark, path, folders_of_days(spark, path, earlier))
        .join(states.select("revision_id"), "revision_id", "left_semi")
        .select("revision_id", F.struct("ts", "article_id").alias("was"))
    )
    altered = (
        states.join(indexed, "revision_id", "left")
        .where(~F.col("was").eqNullSafe(F.col("now")))
        .select("revision_id", "was", "now")
        .checkpoint()
    )
    touched = altered.select(F.explode(F.array(utc_day("was.ts"), utc_day("now.ts"))).alias("day"))
    # A calendar-bounded list, small whatever the data size.
    days = {r["day"] for r in touched.where("day is not null").distinct().collect()}
    manifest = latest_manifest(spark, path)[1].where(F.col("day").isNotNull()).select("day", "gen")
    if days:
        kept = read_index_folders(spark, path, folders_of_days(spark, path, days)).join(
            altered, "revision_id", "left_anti"
        )
        new_rows = index_rows(altered.where("now is not null").select("revision_id", "now.*"))
        gen = new_generation()
        _add_revision_days(new_rows, path, version)
        write_index_days(kept.unionByName(new_rows), path, gen)
        day_list = spark.createDataFrame([(d,) for d in sorted(days)], "day date")
        untouched = manifest.join(day_list, "day", "left_anti")
        manifest = untouched.unionByName(written_days(spark, path, gen))
    write_manifest(spark, path, version, manifest, ingested_before)


def scan_time_index(
    spark: SparkSession, path: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Index rows with start < ts < end, reading only the days that can hold them.

    The last day is that of the microsecond before ``end``: an end at midnight
    needs nothing of its own day.  The strict ts predicate then decides.
    Either bound may be omitted.
    """
    day0 = parse_utc_text(start, "start").date() if start is not None else None
    last = parse_utc_text(end, "end") if end is not None else None
    if last == _dt.datetime.min:
        return spark.createDataFrame([], TIME_INDEX)
    day1 = (last - _dt.timedelta(microseconds=1)).date() if last is not None else None
    if day0 is not None and day1 is not None and day1 < day0:
        return spark.createDataFrame([], TIME_INDEX)
    df = read_index_folders(spark, path, index_folders(spark, path, day0, day1))
    if start is not None:
        df = df.where(F.col("ts") > utc_literal(start, "start"))
    if end is not None:
        df = df.where(F.col("ts") < utc_literal(end, "end"))
    return df


def unique_time_index(revs: DataFrame, ts_col: str = "ts") -> DataFrame:
    """One revision per distinct time: the greatest (article_id, revision_id).

    This is what an index keyed by time alone keeps.  An aggregation rather
    than a window: partial aggregation collapses a burst of edits at one
    instant inside each map task, so no instant reaches one task whole.
    """
    best = F.max(F.struct("article_id", "revision_id")).alias("best")
    return (
        revs.groupBy(F.col(ts_col).alias("ts"))
        .agg(best)
        .select("ts", "best.article_id", "best.revision_id")
    )


def index_collisions(revs: DataFrame) -> DataFrame:
    """The revisions a time-keyed index loses, each with the revision that displaces it.

    The winner per time comes from ``unique_time_index`` (one row per time);
    joining it back on ts marks every other revision at that time as lost.
    Adaptive execution splits the history side if one instant is very busy.
    """
    kept = unique_time_index(revs).select(
        "ts",
        F.col("article_id").alias("kept_article_id"),
        F.col("revision_id").alias("kept_revision_id"),
    )
    return (
        revs.select("ts", "article_id", "revision_id")
        .join(kept, "ts")
        .where(
            (F.col("article_id") != F.col("kept_article_id"))
            | (F.col("revision_id") != F.col("kept_revision_id"))
        )
    )
