"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtrail.workspace import ensure_checkpoint_dir

# Links in a file of a round, so that a small graph isn't written as hundreds of tiny files.
PER_FILE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node that has a link.

    `links` has integer columns a and b. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest of them, which keeps
    all components and ends in stars after a few rounds. Rounds are written to
    the shared checkpoint folder, so plans stay short and a lost executor
    costs no earlier round. `links` is read twice. Links to itself and null ends count for nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    files = 1 + links.count() // PER_FILE
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
        .coalesce(files)
        .checkpoint()
    )
    state = _summary(edges)
    while state["n"]:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        outward = (
            both.where(F.col("other") > F.col("node")).join(lowest, "node").select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        )
        lowest = outward.groupBy("node").agg(F.min("other").alias("root"))
        inward = outward.join(lowest, "node")
        edges = (
            inward.where(F.col("other") != F.col("root"))
            .select(F.col("other").alias("high"), F.col("root").alias("low"))
            .union(lowest.select("node", "root"))
            .distinct()
            .coalesce(1 + state["n"] // PER_FILE)
            .checkpoint()
        )
        before, state = state, _summary(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _summary(edges: DataFrame):
    """Equal for equal sets of edges."""
    return edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x"), F.sum(F.xxhash64("high", "low") % 1000003).alias("s")).first()
