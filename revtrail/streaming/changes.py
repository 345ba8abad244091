"""Streaming jobs over the revision change stream.

The stream is a landing folder of Parquet files with the change schema,
read in arrival order.  Delivery is at least once: a replay is an identical
copy of a change (same change_id and arrival time) that follows it
at any distance.  Per-revision states are maxima and sets, which a replay
does not alter; the other jobs keep the change ids seen in the state store
and drop a change whose id they hold, however late it or its replay comes.

Every job runs with a checkpoint folder, so a stopped job resumes from its
last committed micro-batch.  Sinks are exactly once: the Parquet file sink
(its own commit log) for append-only outputs, and for per-key rows a table to which every
micro-batch adds a folder of its number (``revtrail.sinks.batches``).

Per-revision state is a streaming aggregation on revision_id: its last
change by (ts, change_id) and its last create.  Because the order is taken
from the event time, a late change lands in its ts place, whatever its
arrival.  The live revisions, per-article counts and current revisions, the
time index and the merged history all derive from that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revtrail.functions.timecols import as_instant, as_wall_clock, utc_hour
from revtrail.operators.changes import (
    apply_changes,
    article_bursts,
    current_revisions,
    late_changes,
    live_revision_counts,
    revision_lifetimes,
    revision_state_aggregates,
    state_columns,
)
from revtrail.operators.timeindex import latest_manifest, start_index, update_index
from revtrail.sinks.batches import (
    append_batch,
    buckets_of,
    hash_bucket,
    id_bucket,
    read_batches,
    read_latest,
)
from revtrail.sources.changes import is_valid_kind, normalise_changes, normalised_kind
from revtrail.sources.schemas import CHANGES

STATE_SCHEMA = (
    "revision_id long, last_change struct<ts: timestamp_ntz, change_id: long, kind: string>, "
    "last_create struct<ts: timestamp_ntz, change_id: long, article_id: long>, "
    "create_articles array<long>"
)
ARTICLE_REVISIONS_SCHEMA = "article_id long, revision_id long, ts timestamp_ntz"
CURRENT_SCHEMA = "article_id long, revision_id long, ts timestamp_ntz"
MERGED_SCHEMA = "revision_id long, article_id long, ts timestamp_ntz"
COUNTS_SCHEMA = "article_id long, live_revisions long"
HOURLY_SCHEMA = "article_id long, hour timestamp_ntz, creates long"


def read_change_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder as a stream with the declared change schema."""
    reader = spark.readStream.schema(CHANGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def drop_replays(changes: DataFrame) -> DataFrame:
    """One row per change_id, whatever the delay of a change or of its replays.

    The state holds every change id, spread over the shuffle partitions.
    """
    return changes.dropDuplicates(["change_id"])


def _run(writer, checkpoint: str, target: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start a stream that processes what is available now; by default wait until it stops."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(target) if target is not None else writer.start()
    if wait:
        query.awaitTermination()
    return query


# --- ingestion ---------------------------------------------------------------


def ingest_changes(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Append each new change once to the change table, unknown kinds to its quarantine.

    One file sink partitioned by ``output`` (``changes`` or ``quarantine``)
    holds both, so one read of the stream feeds both and one commit log
    makes them consistent.  Known kinds are stored normalised, unknown ones
    as delivered.
    """
    valid = is_valid_kind("kind")
    rows = drop_replays(read_change_stream(spark, landing, files_per_trigger)).select(
        "change_id",
        "revision_id",
        "article_id",
        F.when(valid, normalised_kind("kind")).otherwise(F.col("kind")).alias("kind"),
        "ts",
        "byte_len",
        "arrived_at",
        F.when(valid, F.lit("changes")).otherwise(F.lit("quarantine")).alias("output"),
    )
    writer = rows.writeStream.format("parquet").partitionBy("output").outputMode("append")
    return _run(writer, checkpoint, out)


def read_ingested(spark: SparkSession, out: str, output: str = "changes") -> DataFrame:
    """The committed rows of one output of ``ingest_changes``."""
    cols = [f.name for f in CHANGES.fields]
    return spark.read.parquet(out).where(F.col("output") == output).select(*cols)


# --- per-revision state ------------------------------------------------------


def maintain_revision_states(
    spark: SparkSession, landing: str, states_path: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Keep every revision's last change and last create up to date, exactly once."""
    changes = normalise_changes(read_change_stream(spark, landing, files_per_trigger))
    states = changes.groupBy("revision_id").agg(*revision_state_aggregates())
    writer = states.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, states_path)
    )
    return _run(writer, checkpoint)


def read_revision_states(spark: SparkSession, states_path: str) -> DataFrame:
    """The current state of every revision: revision_id, last_kind, live, article_id, ts."""
    return state_columns(read_latest(spark, states_path, ["revision_id"], STATE_SCHEMA))


def article_revisions(states: DataFrame) -> DataFrame:
    """(article_id, revision_id, ts) for every article that a create of a revision named.

    ``ts`` is null where the revision is not live, or now belongs to another article.
    """
    named = state_columns(states, "create_articles").withColumn("named", F.explode("create_articles"))
    here = F.col("live") & (F.col("article_id") == F.col("named"))
    return named.select(F.col("named").alias("article_id"), "revision_id", F.when(here, F.col("ts")).alias("ts"))


def _current_batch_writer(revisions_path: str, current_path: str, counts_path: str | None = None):
    """foreachBatch: store the batch's revisions by article, then the touched articles' answers.

    Revisions lie in buckets by article, so only the buckets of touched articles
    are read again.  An article left without a live revision gets a row with
    nulls, which removes it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = article_revisions(batch.persist()).persist()
        by_article = hash_bucket("article_id")
        append_batch(rows, batch_id, revisions_path, by_article)
        stored = read_latest(
            spark, revisions_path, ["article_id", "revision_id"], ARTICLE_REVISIONS_SCHEMA, buckets_of(rows, by_article)
        )
        latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "revision_id"))).alias("latest")
        touched = rows.select("article_id").distinct()
        answers = stored.join(touched, "article_id", "left_semi").groupBy("article_id").agg(latest, F.count("ts").alias("live"))
        answers = answers.persist()
        append_batch(answers.select("article_id", "latest.revision_id", "latest.ts"), batch_id, current_path)
        if counts_path is not None:
            counts = answers.select("article_id", F.nullif("live", F.lit(0)).alias("live_revisions"))
            append_batch(counts, batch_id, counts_path)
        for frame in (answers, rows, batch):
            frame.unpersist()

    return write


def maintain_current_revisions(
    spark: SparkSession,
    landing: str,
    revisions_path: str,
    current_path: str,
    checkpoint: str,
    files_per_trigger=None,
    counts_path: str | None = None,
) -> StreamingQuery:
    """Keep each article's revisions and, upserted per batch, its current one.

    With ``counts_path``, each article's number of live revisions is upserted too.
    """
    changes = normalise_changes(read_change_stream(spark, landing, files_per_trigger))
    states = changes.groupBy("revision_id").agg(*revision_state_aggregates())
    writer = states.writeStream.outputMode("update").foreachBatch(
        _current_batch_writer(revisions_path, current_path, counts_path)
    )
    return _run(writer, checkpoint)


def read_current_revisions(spark: SparkSession, current_path: str) -> DataFrame:
    """The upserted current revision of every article that has one."""
    latest = read_latest(spark, current_path, ["article_id"], CURRENT_SCHEMA)
    return latest.where(F.col("revision_id").isNotNull())


def read_live_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The upserted live-revision count of every article that has live revisions."""
    latest = read_latest(spark, counts_path, ["article_id"], COUNTS_SCHEMA)
    return latest.where(F.col("live_revisions").isNotNull())


def live_counts_view(spark: SparkSession, states_path: str) -> DataFrame:
    return live_revision_counts(read_revision_states(spark, states_path))


def current_revision_view(spark: SparkSession, states_path: str) -> DataFrame:
    return current_revisions(read_revision_states(spark, states_path))


# --- the index and the history, kept up to date per micro-batch ------------------


def _run_on_states(spark: SparkSession, landing: str, checkpoint: str, files_per_trigger, write) -> StreamingQuery:
    """Hand ``write`` the aggregated states of the revisions that each micro-batch changes."""
    changes = normalise_changes(read_change_stream(spark, landing, files_per_trigger))
    states = changes.groupBy("revision_id").agg(*revision_state_aggregates())

    def write_states(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write(batch, batch_id)
        batch.unpersist()

    return _run(states.writeStream.outputMode("update").foreachBatch(write_states), checkpoint)


def maintain_time_index(
    spark: SparkSession, landing: str, index_path: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Keep a day-partitioned index of the live revisions; a micro-batch writes only the days it alters.

    It also reads no more than the days on which its revisions ever were.
    Each batch commits the index version after its own number, so one that is
    replayed after a stop finds its version and is skipped.
    """
    start_index(spark, index_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if latest_manifest(session, index_path)[0] > batch_id:
            return
        now = F.when(F.col("live"), F.struct("ts", "article_id")).alias("now")
        states = state_columns(batch).select("revision_id", now)
        update_index(session, index_path, states, batch_id + 1)

    return _run_on_states(spark, landing, checkpoint, files_per_trigger, write)


def maintain_merged_history(
    spark: SparkSession,
    history: DataFrame,
    landing: str,
    merged_path: str,
    checkpoint: str,
    files_per_trigger=None,
) -> StreamingQuery:
    """Keep the history with the stream merged in; a micro-batch writes only the revisions it changes.

    The history is the first batch of the table, in buckets of revision ids, of which
    a micro-batch reads those that it touches.  A deleted revision gets a
    row with nulls; one that no create in the stream describes has the values
    of ``history`` again once it is restored.
    """
    columns = ["revision_id", "article_id", "ts"]
    by_id = id_bucket("revision_id")
    if read_batches(spark, merged_path, MERGED_SCHEMA).where(F.col("batch") > 0).isEmpty():
        append_batch(history.select(*columns), 0, merged_path, by_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        states = state_columns(batch)
        touched = states.select("revision_id")
        stored = read_batches(batch.sparkSession, merged_path, MERGED_SCHEMA, buckets_of(touched, by_id))
        # A stop before the first micro-batch leaves rows of the history twice.
        before = stored.where(F.col("batch") == 0).join(touched, "revision_id", "left_semi").distinct()
        rows = touched.join(apply_changes(before, states), "revision_id", "left")
        append_batch(rows.select(*columns), batch_id + 1, merged_path, by_id)

    return _run_on_states(spark, landing, checkpoint, files_per_trigger, write)


def read_merged_history(spark: SparkSession, merged_path: str) -> DataFrame:
    """The history with all changes so far: (revision_id, article_id, ts)."""
    latest = read_latest(spark, merged_path, ["revision_id"], MERGED_SCHEMA)
    return latest.where(F.col("ts").isNotNull())


# --- late data and hourly counts ---------------------------------------------


def route_late_changes(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Append changes that arrived more than a day after they happened to their own output."""
    changes = normalise_changes(drop_replays(read_change_stream(spark, landing, files_per_trigger)))
    writer = late_changes(changes).writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, out)


def count_creates_by_hour(
    spark: SparkSession, landing: str, counts_path: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Creates per article and event-time hour, late changes included (no watermark on ts)."""
    changes = normalise_changes(drop_replays(read_change_stream(spark, landing, files_per_trigger)))
    counts = (
        changes.where(F.col("kind") == "create")
        .groupBy("article_id", utc_hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("creates"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, counts_path)
    )
    return _run(writer, checkpoint)


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return read_latest(spark, counts_path, ["article_id", "hour"], HOURLY_SCHEMA)


def count_creates_by_hour_watermarked(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    delay: str = "1 hour",
    files_per_trigger=None,
) -> StreamingQuery:
    """Hourly create counts finalised by an event-time watermark, appended once per window.

    A change counts as long as its hour is open.  One whose hour has been
    finalised when it arrives is dropped, and the change ids of an hour are
    forgotten with it, which is what keeps the state bounded.
    """
    rows = (
        read_change_stream(spark, landing, files_per_trigger)
        .withColumn("_event", as_instant("ts"))
        .withWatermark("_event", delay)
        .withColumn("_hour", F.window("_event", "1 hour"))
        .dropDuplicates(["change_id", "_hour"])
    )
    creates = normalise_changes(rows).where(F.col("kind") == "create")
    counts = creates.groupBy("_hour", "article_id").agg(
        F.count(F.lit(1)).alias("creates")
    )
    result = counts.select(
        "article_id",
        as_wall_clock("_hour.start").alias("window_start"),
        as_wall_clock("_hour.end").alias("window_end"),
        "creates",
    )
    writer = result.writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, out)


# --- lifetimes and bursts ------------------------------------------------------

LIFETIME_SCHEMA = (
    "revision_id long, created struct<ts: timestamp_ntz, change_id: long, article_id: long>, "
    "deletes array<struct<ts: timestamp_ntz, change_id: long>>"
)


def maintain_revision_lifetimes(
    spark: SparkSession, landing: str, events_path: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Keep each revision's first create and its deletes, which replays and late changes don't upset."""
    changes = normalise_changes(read_change_stream(spark, landing, files_per_trigger))
    created = F.min(F.when(F.col("kind") == "create", F.struct("ts", "change_id", "article_id"))).alias("created")
    deletes = F.collect_set(F.when(F.col("kind") == "delete", F.struct("ts", "change_id"))).alias("deletes")
    events = changes.groupBy("revision_id").agg(created, deletes)
    writer = events.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, events_path, id_bucket("revision_id"))
    )
    return _run(writer, checkpoint)


def read_revision_lifetimes(spark: SparkSession, events_path: str) -> DataFrame:
    """How long each created revision lasted; a deletion that hasn't come is null."""
    return revision_lifetimes(read_latest(spark, events_path, ["revision_id"], LIFETIME_SCHEMA))


BURSTS_SCHEMA = "article_id long, bursts array<struct<burst_start: timestamp_ntz, burst_end: timestamp_ntz, creates: long>>"
CREATES_SCHEMA = "change_id long, article_id long, ts timestamp_ntz"


def maintain_article_bursts(
    spark: SparkSession, landing: str, creates_path: str, bursts_path: str, checkpoint: str, files_per_trigger=None
) -> StreamingQuery:
    """Keep every article's bursts of creates; a late one can extend a burst or join two.

    A micro-batch stores its creates by article and works out the bursts of the articles
    it touches anew, from the buckets that hold them.
    """
    creates = normalise_changes(read_change_stream(spark, landing, files_per_trigger)).where("kind = 'create'")

    def write(batch: DataFrame, batch_id: int) -> None:
        session, by_article = batch.sparkSession, hash_bucket("article_id")
        rows = batch.select("change_id", "article_id", "ts").distinct().persist()
        append_batch(rows, batch_id, creates_path, by_article)
        stored = read_batches(session, creates_path, CREATES_SCHEMA, buckets_of(rows, by_article)).drop("batch").distinct()
        touched = stored.join(rows.select("article_id"), "article_id", "left_semi")
        found = F.collect_list(F.struct("burst_start", "burst_end", "creates")).alias("bursts")
        append_batch(article_bursts(touched).groupBy("article_id").agg(found), batch_id, bursts_path)
        rows.unpersist()

    return _run(creates.writeStream.foreachBatch(write), checkpoint)


def read_article_bursts(spark: SparkSession, bursts_path: str) -> DataFrame:
    """(article_id, burst_start, burst_end, creates) of every burst so far."""
    latest = read_latest(spark, bursts_path, ["article_id"], BURSTS_SCHEMA)
    return latest.select("article_id", F.inline("bursts"))
