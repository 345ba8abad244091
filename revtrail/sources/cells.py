"""Reading cell tables with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revtrail.sources.schemas import CELLS


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELLS).parquet(path)
