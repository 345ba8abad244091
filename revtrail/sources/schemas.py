"""Declared schemas of the inputs and of the tables the package writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The raw revision feed: one row per delivery of a revision.
REVISION_FEED = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("article_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("parent_id", LongType()),
        StructField("contributor", StringType()),
        StructField("is_minor", BooleanType()),
        StructField("byte_len", IntegerType()),
        StructField("comment", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

# The clean history every query runs on.
REVISIONS = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("article_id", LongType()),
        StructField("ts", TimestampNTZType()),
    ]
)

# The time index: the history keyed by time, partitioned by UTC day.
TIME_INDEX = StructType(
    [
        StructField("ts", TimestampNTZType()),
        StructField("article_id", LongType()),
        StructField("revision_id", LongType()),
        StructField("day", DateType()),
    ]
)

# A wide-column cell table: (row key, family, qualifier, version) -> bytes.
CELLS = StructType(
    [
        StructField("row_key", BinaryType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("cell_ts", LongType()),
        StructField("value", BinaryType()),
    ]
)

# The change stream, in arrival order.
CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("revision_id", LongType()),
        StructField("article_id", LongType()),
        StructField("kind", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("byte_len", IntegerType()),
        StructField("arrived_at", TimestampNTZType()),
    ]
)

# Query requests as submitted, all fields still text.
REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("query", StringType()),
        StructField("start_text", StringType()),
        StructField("end_text", StringType()),
        StructField("instant_text", StringType()),
        StructField("n_text", StringType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
)

# Fingerprints of the articles' texts after each revision.
CONTENTS = StructType(
    [
        StructField("revision_id", LongType()),
        StructField("article_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("contributor", StringType()),
        StructField("sha1", StringType()),
    ]
)
