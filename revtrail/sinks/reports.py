"""Text reports: one space-separated line per result row, in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.functions.timecols import epoch_millis, second_text


def _line(*cols) -> F.Column:
    return F.concat_ws(" ", *[c.cast("string") for c in cols]).alias("line")


def pair_lines(df: DataFrame) -> DataFrame:
    """'article_id revision_id' lines in (article_id, revision_id) order."""
    return df.orderBy("article_id", "revision_id").select(
        _line(F.col("article_id"), F.col("revision_id"))
    )


def count_lines(df: DataFrame) -> DataFrame:
    """'article_id n' lines in article_id order."""
    return df.orderBy("article_id").select(_line(F.col("article_id"), F.col("revision_count")))


def list_lines(df: DataFrame) -> DataFrame:
    """'article_id n id1 id2 ...' lines in article_id order."""
    return df.orderBy("article_id").select(
        _line(
            F.col("article_id"),
            F.col("revision_count"),
            F.array_join(F.transform("revision_ids", lambda x: x.cast("string")), " "),
        )
    )


def snapshot_lines(df: DataFrame) -> DataFrame:
    """'article_id revision_id yyyy-MM-ddTHH:mm:ssZ' lines in article_id order."""
    return df.orderBy("article_id").select(
        _line(F.col("article_id"), F.col("revision_id"), second_text("ts"))
    )


def index_lines(df: DataFrame) -> DataFrame:
    """'millis article_id revision_id' lines in (ts, article_id, revision_id) order."""
    return df.orderBy("ts", "article_id", "revision_id").select(
        _line(epoch_millis("ts"), F.col("article_id"), F.col("revision_id"))
    )


def write_report(lines: DataFrame, path: str) -> str:
    """Write report lines as text files at a new path; a range-sorted frame keeps its order across files."""
    lines.write.mode("errorifexists").text(path)
    return path
