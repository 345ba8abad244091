"""Checking submitted query requests and answering all valid ones at once.

Requests arrive as text.  They are checked with column expressions (no
Python per row), and each kind of query is then answered for every valid
request in a single plan: the history is read once, not once per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import UTC_TEXT_PATTERN, utc_day, utc_month
from revtrail.operators.aggregates import list_revisions
from revtrail.operators.preview import LARGEST_LIMIT, number_rows, numbered_all, numbered_prefix
from revtrail.operators.snapshot import snapshots_at_instants
from revtrail.workspace import ensure_checkpoint_dir

RANGE_QUERIES = (
    "revisions_in_range",
    "revision_lists",
    "revision_counts",
    "frequent_articles",
    "top_articles",
)
INSTANT_QUERIES = ("snapshot_as_of",)
COUNT_QUERIES = ("frequent_articles", "top_articles", "preview")
KNOWN_QUERIES = RANGE_QUERIES + INSTANT_QUERIES + ("preview",)

# Column-side forms of the accepted texts.  ``\\z`` anchors at the very end
# of the text (``$`` would also accept a trailing line break).
EXACT_UTC_TEXT = UTC_TEXT_PATTERN.removesuffix("$") + r"\z"
EXACT_INTEGER_TEXT = r"^-?[0-9]+\z"

# Months or days of requests joined by broadcast when there are at most this many rows.
BROADCAST_REQUEST_DAYS = 500_000


# Request tables joined by broadcast when they have at most this many rows.
BROADCAST_REQUESTS = 100_000


def _broadcast_if_small(df: DataFrame, limit: int = BROADCAST_REQUESTS) -> DataFrame:
    """Mark a request-sized side for broadcast only after counting it; else leave it to a shuffle."""
    return F.broadcast(df) if df.count() <= limit else df


def parse_utc_column(text: Column) -> Column:
    """TIMESTAMP_NTZ of exact ``yyyy-MM-ddTHH:mm:ssZ`` text naming a real UTC time, else null.

    Years start at 0001, as for the arguments of the single queries.
    """
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    real = text.rlike(EXACT_UTC_TEXT) & ~text.startswith("0000")
    return F.when(real, wall.try_cast("timestamp_ntz"))


def parse_count_column(text: Column) -> Column:
    """BIGINT of an optional '-' and digits that fit, with no spaces, else null."""
    return F.when(text.rlike(EXACT_INTEGER_TEXT), text.try_cast("bigint"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request: whether it is valid, the first reason if not, and its parsed fields."""
    q = F.col("query")
    needs_range = q.isin(*RANGE_QUERIES)
    needs_instant = q.isin(*INSTANT_QUERIES)
    needs_n = q.isin(*COUNT_QUERIES)
    start = parse_utc_column(F.col("start_text"))
    end = parse_utc_column(F.col("end_text"))
    instant = parse_utc_column(F.col("instant_text"))
    n = parse_count_column(F.col("n_text"))
    bad_n = n.isNull() | ((q == F.lit("preview")) & (n < 0))
    reason = (
        F.when(q.isNull() | ~q.isin(*KNOWN_QUERIES), F.lit("unknown_query"))
        .when(needs_range & start.isNull(), F.lit("bad_start"))
        .when(needs_range & end.isNull(), F.lit("bad_end"))
        .when(needs_instant & instant.isNull(), F.lit("bad_instant"))
        .when(needs_n & bad_n, F.lit("bad_n"))
    )
    checked = requests.select(
        "request_id",
        "query",
        reason.alias("reason"),
        start.alias("_start"),
        end.alias("_end"),
        instant.alias("_instant"),
        n.alias("_n"),
        needs_range.alias("_needs_range"),
        needs_instant.alias("_needs_instant"),
        needs_n.alias("_needs_n"),
    )
    valid = F.col("reason").isNull()
    return checked.select(
        "request_id",
        "query",
        valid.alias("valid"),
        "reason",
        F.when(valid & F.col("_needs_range"), F.col("_start")).alias("start_ts"),
        F.when(valid & F.col("_needs_range"), F.col("_end")).alias("end_ts"),
        F.when(valid & F.col("_needs_instant"), F.col("_instant")).alias("instant_ts"),
        F.when(valid & F.col("_needs_n"), F.col("_n")).alias("n"),
    )


def valid_requests(checked: DataFrame, query: str) -> DataFrame:
    """The valid requests of one query kind."""
    return checked.where(F.col("valid") & (F.col("query") == F.lit(query)))


def _pieces(ranges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The months that lie wholly inside each range, and the days before and after those.

    (request_id, _month) and (request_id, start_ts, end_ts, _day).  A range has
    at most about sixty such days, however long it is.  The ranges are
    checkpointed, so that their texts are parsed once and not in every
    expression below.
    """
    ensure_checkpoint_dir(ranges.sparkSession)
    ranges = ranges.select("request_id", "start_ts", "end_ts").checkpoint()
    first, end = F.add_months(utc_month("start_ts"), 1), utc_month("end_ts")
    first_day, last_day = utc_day("start_ts"), utc_day("end_ts")
    day, month = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 MONTH")
    around = F.concat(F.sequence(first_day, F.date_sub(first, 1), day), F.sequence(end, last_day, day))
    # Each case says when its sequence runs forwards: Spark may build it before it drops empty ranges.
    spans_months = first < end
    pieces = ranges.where(F.col("start_ts") < F.col("end_ts")).select(
        "request_id",
        "start_ts",
        "end_ts",
        F.when(spans_months, F.sequence(first, F.add_months(end, -1), month)).alias("_months"),
        F.when(spans_months, around)
        .when(first_day <= last_day, F.sequence(first_day, last_day, day))
        .alias("_days"),
    )
    months = pieces.select("request_id", F.explode("_months").alias("_month"))
    days = pieces.select("request_id", "start_ts", "end_ts", F.explode("_days").alias("_day"))
    return (
        _broadcast_if_small(months, BROADCAST_REQUEST_DAYS),
        _broadcast_if_small(days, BROADCAST_REQUEST_DAYS),
    )


def _on_days(revs: DataFrame, days: DataFrame) -> DataFrame:
    """Pairs (request, revision) on the given days, within the request's strict bounds."""
    inside = (F.col("ts") > F.col("start_ts")) & (F.col("ts") < F.col("end_ts"))
    return revs.withColumn("_day", utc_day("ts")).join(days, "_day").where(inside)


def revisions_per_request(revs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Pairs (request, revision) with start_ts < ts < end_ts, for many ranges at once.

    Revisions meet the ranges on whole months, and on days beside those, where
    the strict bounds decide.  The history is not shuffled while the months and
    days of the requests are few enough for a broadcast, which is checked with a
    count; beyond it adaptive execution splits busy months.
    """
    months, days = _pieces(ranges)
    columns = ["request_id", "article_id", "revision_id", "ts"]
    whole = revs.withColumn("_month", utc_month("ts")).join(months, "_month")
    return whole.select(*columns).unionByName(_on_days(revs, days).select(*columns))


def counts_per_request(revs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(request_id, article_id, revision_count) for many ranges at once.

    The revisions are counted per article and month first, and a range adds up
    the months that lie wholly inside it.  Only the days beside those are
    matched revision by revision, so the work follows the number of articles
    and months rather than that of revisions times requests.
    """
    months, days = _pieces(ranges)
    monthly = revs.groupBy("article_id", utc_month("ts").alias("_month")).agg(F.count("*").alias("_n"))
    whole = monthly.join(months, "_month").select("request_id", "article_id", "_n")
    beside = _on_days(revs, days).select("request_id", "article_id", F.lit(1).cast("bigint").alias("_n"))
    return (
        whole.unionByName(beside)
        .groupBy("request_id", "article_id")
        .agg(F.sum("_n").alias("revision_count"))
    )


def revisions_in_range_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    ranges = valid_requests(checked, "revisions_in_range")
    return revisions_per_request(revs, ranges).select("request_id", "article_id", "revision_id")


def revision_counts_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    ranges = valid_requests(checked, "revision_counts")
    return counts_per_request(revs, ranges)


def revision_lists_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    ranges = valid_requests(checked, "revision_lists")
    return list_revisions(revisions_per_request(revs, ranges), ["request_id", "article_id"])


def frequent_articles_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    ranges = valid_requests(checked, "frequent_articles")
    return (
        counts_per_request(revs, ranges)
        .join(_broadcast_if_small(ranges.select("request_id", "n")), "request_id")
        .where(F.col("revision_count") >= F.col("n"))
        .select("request_id", "article_id", "revision_count")
    )


# Up to this many articles a request, each task forwards only its own best ones.
SHORT_TOP = 1000


def top_articles_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    """Each request's top n articles.

    Short lists are ranked per request after each task has cut its rows to
    ``SHORT_TOP``.  Requests for more are ranked by a sort across partitions,
    so no task holds all articles of a request, and the short ones don't wait for them.
    """
    ranges = valid_requests(checked, "top_articles").where(F.col("n") > 0)
    order = [F.col("revision_count").desc(), F.col("article_id").asc()]
    w = Window.partitionBy("request_id").orderBy(*order)
    ranked = (
        counts_per_request(revs, ranges.where(F.col("n") <= SHORT_TOP))
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= SHORT_TOP)
    )
    long = ranges.where(F.col("n") > SHORT_TOP)
    if not long.isEmpty():
        placed = number_rows(counts_per_request(revs, long), ["request_id", *order])
        before = placed.groupBy("request_id").agg((F.min("position") - 1).alias("_before"))
        ranked = ranked.unionByName(
            placed.join(_broadcast_if_small(before), "request_id")
            .withColumn("rank", F.col("position") - F.col("_before"))
            .select(*ranked.columns)
        )
    return (
        ranked.join(_broadcast_if_small(ranges.select("request_id", "n")), "request_id")
        .where(F.col("rank") <= F.col("n"))
        .select("request_id", "rank", "article_id", "revision_count")
    )


def snapshot_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    """Each valid snapshot request's as-of answer; requests sharing an instant share the work."""
    asks = valid_requests(checked, "snapshot_as_of").select(
        "request_id", F.col("instant_ts").alias("instant")
    )
    snaps = snapshots_at_instants(revs, asks.select("instant"))
    return snaps.join(_broadcast_if_small(asks), "instant").select(
        "request_id", "article_id", "revision_id", "ts"
    )


# Positions are matched to preview requests in blocks of this many.
PREVIEW_BLOCK = 10_000


def preview_by_request(revs: DataFrame, checked: DataFrame) -> DataFrame:
    """Each valid preview request's first n rows with their positions (n = 0: all rows).

    The history is numbered once, up to the largest n (or fully, when a request
    asks for more than ``LARGEST_LIMIT`` or all rows).  Rows and requests then
    meet on blocks of positions: all but a request's last block belong to it whole.
    """
    asks = valid_requests(checked, "preview").select("request_id", "n")
    most = asks.agg(F.max("n").alias("n"), F.min("n").alias("least")).first()
    if most["least"] == 0 or (most["n"] or 0) > LARGEST_LIMIT:
        numbered = numbered_all(revs)
        rows = numbered.count()
    else:
        rows = most["n"] or 1
        numbered = numbered_prefix(revs, rows)
    everything = (F.col("n") == 0) | (F.col("n") > rows)
    taken = asks.withColumn("n", F.when(everything, F.lit(rows)).otherwise(F.col("n")))
    last_block = F.floor((F.col("n") - 1) / PREVIEW_BLOCK)
    blocks = taken.where("n > 0").select("request_id", "n", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)).alias("_block"))
    return (
        numbered.withColumn("_block", F.floor((F.col("position") - 1) / PREVIEW_BLOCK))
        .join(_broadcast_if_small(blocks), "_block")
        .where(F.col("position") <= F.col("n"))
        .select("request_id", "position", "article_id", "revision_id", "ts")
    )
