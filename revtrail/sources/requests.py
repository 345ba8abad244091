"""Reading submitted query requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.sources.schemas import REQUESTS


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS).parquet(path)
