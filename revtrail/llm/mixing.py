"""Mixing sources to target weights by Sainte-Lague apportionment.

The words of every source are cut into blocks of equal length, and the mix is
a sequence of such blocks. Each next block goes to the source with the highest
quotient target / (2 x blocks it has + 1), until every quotient is below half a
block. Cut into shards, that sequence gives each shard a whole number of blocks
from each source, close to the weights. The blocks themselves come from the
source's documents in a seeded order, so most documents are taken whole; a
source that has to give more than it holds starts again from its first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtrail.workspace import ensure_checkpoint_dir

# Places in the seeded order of a source's documents, which parts of it share equally.
PLACES = 1 << 30
# Copies of the table of sources, so that no source's documents meet in one task.
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of words between blanks (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """`sources` (source, source_size, weight) with the number of words to take from each as `target`.

    Together the targets are `share` of all sizes, in proportion to the whole-numbered
    weights. None exceeds `repeats` times its source: what such a source
    can't give is shared among the others by weight, again and again until all fit. `sources`
    is read once for each round.
    """
    if not 0 <= share <= repeats:
        raise ValueError("share must lie between 0 and repeats")
    limit = F.col("source_size") * repeats
    level = 0.0
    while True:
        # Whole numbers add up alike in every order, so reruns find the same level.
        full = limit <= F.col("weight") * F.lit(level)
        free, given, total = sources.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, limit)), F.sum("source_size")
        ).first()
        higher = ((total or 0) * share - (given or 0)) / free if free else level
        if higher <= level:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))
        level = higher


def mix_documents(
    documents: DataFrame,
    weigh: Callable[[DataFrame], DataFrame] | None = None,
    share: float = 1.5,
    repeats: int = 2,
    block: int = 16,
    shard_blocks: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """doc_id, source, size, source_size, target and `takes` for every document.

    `takes` lists the runs of words to copy, as structs of shard, first and
    stop (word numbers from 0); a document that is taken twice has two runs or
    more, and one that the mix leaves out has none. `weigh` adds the column weight, a
    whole number from 0, to the table of sources (source, source_size); without it all sources
    weigh the same. A null source is a source like others, and a null text has no words.
    Repeated rows and null doc_ids count as documents of their own. No
    document is taken more than `repeats` times.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(PLACES))
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("place")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).checkpoint()
    weighed = weigh(sources) if weigh else sources.withColumn("weight", F.lit(1))
    targets = source_targets(weighed.checkpoint(), share, repeats)
    # As many parts of a source as a part has documents, so neither grows large.
    targets = targets.withColumn("parts", F.ceil(F.sqrt("documents")).cast("long")).drop("documents", "weight")
    salted = targets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.pmod("place", F.lit(SALTS)) == F.col("salt"))
    dealt = (
        sized.join(salted, same)
        .drop("_source", "salt")
        .withColumn("part", F.floor(F.col("place") * F.col("parts") / PLACES))
    )
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("stop", F.sum("size").over(inside)).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    )
    shards = 1 + int((targets.agg(F.sum("target")).first()[0] or 0) // (block * shard_blocks))
    start = F.col("before") + F.col("stop") - F.col("size")
    return placed.withColumn("start", start).select(
        "doc_id", "source", "size", "source_size", "target", _takes(block, shards, repeats).alias("takes")
    )


def _takes(block: int, shards: int, repeats: int) -> Column:
    """The runs of a document's words that the shards take.

    The source's words stand in a line, `repeats` times over. Of `n` shards the
    first j hold the quotients above that of target x j / n, which are
    round(target x j / n / block) blocks.
    """
    most = F.col("source_size") * repeats

    def border(shard: Column) -> Column:
        return F.least(F.round(F.col("target") * shard / shards / block).cast("long") * block, most)

    def runs(turn: int) -> Column:
        first = F.col("start") + F.col("source_size") * turn
        stop = first + F.col("size")
        near = F.sequence(
            F.greatest(F.floor((first - block) * shards / F.col("target")) - 1, F.lit(0)),
            F.least(F.floor((stop + block) * shards / F.col("target")) + 1, F.lit(shards - 1)),
        )
        cut = F.transform(
            near,
            lambda shard: F.struct(
                shard.alias("shard"),
                (F.greatest(first, border(shard)) - first).alias("first"),
                (F.least(stop, border(shard + 1)) - first).alias("stop"),
            ),
        )
        begins = F.floor((first - block) * shards / F.col("target")) - 1 <= shards - 1
        return F.when(begins, F.filter(cut, lambda run: run["first"] < run["stop"])).otherwise(F.array())

    found = F.concat(*[runs(turn) for turn in range(repeats)])
    return F.when((F.col("size") > 0) & (F.col("target") > 0), found).otherwise(F.array())


def taken_words(takes: Column) -> Column:
    """How many words the runs hold together."""
    return F.aggregate(takes, F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["first"])
