"""Applying clean changes: per-revision state, live revisions and the merged history.

Every result here derives from one per-revision state: the revision's last
change (by ts, then change_id, so a late change takes its event-time place)
and its last create.  A revision is live when it has a create and its last
change is a create or a restore; it then carries the article and time of
that last create.  The state is a hash aggregation on revision_id with
map-side partial aggregation, so a busy article does not make a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import epoch_micros
from revtrail.operators.snapshot import latest_per_key


def revision_state_aggregates():
    """The aggregate columns of the per-revision state (batch or streaming)."""
    return [
        F.max(F.struct("ts", "change_id", "kind")).alias("last_change"),
        F.max(
            F.when(F.col("kind") == "create", F.struct("ts", "change_id", "article_id"))
        ).alias("last_create"),
        # Every article a create of the revision has named (almost always one),
        # so a change can tell which articles' answers it may alter.
        F.collect_set(F.when(F.col("kind") == "create", F.col("article_id"))).alias(
            "create_articles"
        ),
    ]


def state_columns(grouped: DataFrame, *more: str) -> DataFrame:
    """Flatten the aggregated state into revision_id, last_kind, live, article_id, ts, and any ``more`` columns."""
    live = F.col("last_create").isNotNull() & F.col("last_change.kind").isin("create", "restore")
    return grouped.select(
        "revision_id",
        F.col("last_change.kind").alias("last_kind"),
        live.alias("live"),
        F.col("last_create.article_id").alias("article_id"),
        F.col("last_create.ts").alias("ts"),
        *more,
    )


def revision_states(changes: DataFrame) -> DataFrame:
    """One row per revision named in the clean changes D, with its state."""
    return state_columns(changes.groupBy("revision_id").agg(*revision_state_aggregates()))


def live_revisions(states: DataFrame) -> DataFrame:
    """(revision_id, article_id, ts) of the live revisions."""
    return states.where(F.col("live")).select("revision_id", "article_id", "ts")


def apply_changes(history: DataFrame, states: DataFrame) -> DataFrame:
    """The history after the changes: (revision_id, article_id, ts).

    A history revision stays unless its last change is a delete or it is
    live in the changes (then the live version replaces it); every live
    revision is added.  The state side is usually far smaller than the
    history; adaptive execution broadcasts it when its measured size allows
    and keeps the shuffle join otherwise.
    """
    touched = states.select("revision_id", "last_kind", "live")
    kept = (
        history.select("revision_id", "article_id", "ts")
        .join(touched, "revision_id", "left")
        .where(
            F.col("last_kind").isNull()
            | ((F.col("last_kind") != F.lit("delete")) & ~F.col("live"))
        )
        .select("revision_id", "article_id", "ts")
    )
    return kept.unionByName(live_revisions(states))


def live_revision_counts(states: DataFrame) -> DataFrame:
    """(article_id, live_revisions) for articles with at least one live revision."""
    return (
        live_revisions(states)
        .groupBy("article_id")
        .agg(F.count(F.lit(1)).alias("live_revisions"))
    )


def current_revisions(states: DataFrame) -> DataFrame:
    """Per article, its live revision with the greatest ts (ties to the greater id)."""
    return latest_per_key(live_revisions(states), ["article_id"]).select(
        "article_id", "revision_id", "ts"
    )


def late_changes(changes: DataFrame, max_delay_us: int = 86_400_000_000) -> DataFrame:
    """Changes that arrived more than ``max_delay_us`` after they happened, with the delay."""
    lateness = epoch_micros("arrived_at") - epoch_micros("ts")
    return changes.select(
        "change_id",
        "revision_id",
        "article_id",
        "kind",
        "ts",
        "arrived_at",
        lateness.alias("lateness_us"),
    ).where(F.col("lateness_us") > F.lit(max_delay_us))


def live_article_sizes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """(article_id, revision_id, ts, byte_len) of each article's current revision after the changes.

    ``history`` carries byte_len.  A revision has the size of its last
    create, so a restore, which names none, keeps it; a revision without a
    create keeps that of the history.
    """
    created = F.when(
        F.col("kind") == "create", F.struct("ts", "change_id", "article_id", "byte_len")
    )
    states = changes.groupBy("revision_id").agg(
        (F.max(F.struct("ts", "change_id", "kind"))["kind"] == "delete").alias("deleted"),
        F.max(created).alias("made"),
    )
    columns = ["revision_id", "article_id", "ts", "byte_len"]
    live = states.where(~F.col("deleted") & F.col("made").isNotNull()).select(
        "revision_id", "made.article_id", "made.ts", "made.byte_len"
    )
    replaced = states.where(F.col("deleted") | F.col("made").isNotNull()).select("revision_id")
    merged = history.select(*columns).join(replaced, "revision_id", "left_anti").unionByName(live)
    latest = F.max(F.struct("ts", "revision_id", "byte_len"))
    return merged.groupBy("article_id").agg(latest.alias("_v")).select(
        "article_id", "_v.revision_id", "_v.ts", "_v.byte_len"
    )


def consolidate_history(changes: DataFrame, feed: DataFrame, cells: DataFrame, index: DataFrame) -> DataFrame:
    """(revision_id, article_id, ts, source): each revision once, from the first source that has it.

    ``changes`` are clean changes, the other three histories.  Within a source
    the greatest ts wins, then the greatest article_id.  A revision whose last change
    is a delete is in no source.
    """
    states = revision_states(changes)
    sources = {"changes": states.where(F.col("ts").isNotNull()), "feed": feed, "cells": cells, "index": index}
    merged = None
    for place, (name, rows) in enumerate(sources.items()):
        own = rows.select("revision_id", F.struct(F.lit(-place).alias("first"), "ts", "article_id", F.lit(name).alias("source")).alias("v"))
        merged = own if merged is None else merged.unionByName(own)
    best = merged.groupBy("revision_id").agg(F.max("v").alias("v"))
    deleted = states.where("last_kind = 'delete'").select("revision_id")
    return best.join(deleted, "revision_id", "left_anti").select("revision_id", "v.article_id", "v.ts", "v.source")


def revision_lifetimes(events: DataFrame) -> DataFrame:
    """(revision_id, article_id, created_at, deleted_at, lifetime_us) from each revision's first create and all its deletes.

    The first delete after the create counts, by ts, then change_id.
    """
    after = F.filter("deletes", lambda d: (d["ts"] > F.col("created.ts")) | ((d["ts"] == F.col("created.ts")) & (d["change_id"] > F.col("created.change_id"))))
    deleted_at = F.array_min(after)["ts"]
    return events.where("created is not null").select(
        "revision_id",
        F.col("created.article_id").alias("article_id"),
        F.col("created.ts").alias("created_at"),
        deleted_at.alias("deleted_at"),
        (epoch_micros(deleted_at) - epoch_micros("created.ts")).alias("lifetime_us"),
    )


def article_bursts(creates: DataFrame, gap_micros: int = 3_600_000_000) -> DataFrame:
    """(article_id, burst_start, burst_end, creates): runs of creates at most ``gap_micros`` apart.

    A run is found within each day first; then the runs of neighbouring days are
    joined, so no task sorts all creates of an article.
    """

    def runs(rows: DataFrame, keys: list[str]) -> DataFrame:
        own = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
        quiet = epoch_micros("burst_start") - epoch_micros(F.lag("burst_end").over(own)) > gap_micros
        begins = F.coalesce(quiet, F.lit(True)).cast("int")
        numbered = rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(own))
        return numbered.groupBy(*keys, "_run").agg(
            F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("creates").alias("creates")
        ).drop("_run")

    same_instant = creates.groupBy("article_id", "ts").agg(F.count("*").alias("creates"))
    single = same_instant.select("article_id", F.to_date("ts").alias("day"), F.col("ts").alias("burst_start"), F.col("ts").alias("burst_end"), "creates")
    return runs(runs(single, ["article_id", "day"]).drop("day"), ["article_id"])
