"""How likely a revision is to be undone, learned from earlier reverts.

What a revision follows tells most: a return to an older text, right after
another return and by the person who made the revision before that, is a
quarrel that rarely ends there; quiet articles and early revisions are seldom
undone.  Every sign is known when the revision is made.  The model is a forest
of small decision trees, stored so that later revisions can be scored with it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtrail.functions.timecols import epoch_micros, utc_literal
from revtrail.operators.reverts import revision_line, undone_in_line

SIGNS = ("earlier", "hours", "returns", "last_returned", "own_return", "same_person")


# Neighbouring places of the line that are looked at together.
BLOCK = 4096


def revision_signs(contents: DataFrame) -> DataFrame:
    """revision_id, ts and SIGNS for each revision, from itself and the earlier ones of its article."""
    return signs_in_line(revision_line(contents))


def signs_in_line(line: DataFrame) -> DataFrame:
    """The signs of each revision of a ``revision_line``.

    The line is cut into blocks, so a busy article is spread over many tasks.
    A block also gets the last two revisions of the block before, which its
    first ones follow.
    """
    same_text = Window.partitionBy("article_id", "sha1").orderBy("position")
    line = line.withColumn("returns", F.col("sha1").isNotNull() & F.lag("position").over(same_text).isNotNull())
    block = F.floor(F.col("position") / BLOCK)
    placed = line.drop("sha1").withColumn("block", F.explode(F.array_distinct(F.array(block, F.floor((F.col("position") + 2) / BLOCK)))))
    in_block = Window.partitionBy("block").orderBy("position")
    row = F.struct("article_id", "ts", "contributor", "returns")
    near = placed.select("*", F.lag(row, 1).over(in_block).alias("last"), F.lag(row, 2).over(in_block).alias("before")).where(F.col("block") == block)
    follows, has_two = (F.coalesce(F.col(f"{name}.article_id") == F.col("article_id"), F.lit(False)) for name in ("last", "before"))
    hours = (epoch_micros("ts") - epoch_micros("last.ts")) / 3.6e9
    signs = {
        "hours": F.when(follows, F.log1p(hours)).otherwise(-1.0),
        "returns": F.col("returns"),
        "last_returned": follows & F.col("last.returns"),
        "own_return": has_two & (F.col("contributor") == F.col("before.contributor")),
        "same_person": follows & (F.col("contributor") == F.col("last.contributor")),
    }
    found = near.select("article_id", "revision_id", "ts", "position", *(F.coalesce(sign.cast("double"), F.lit(0.0)).alias(name) for name, sign in signs.items()))
    first = line.groupBy("article_id").agg(F.min("position").alias("first"))
    earlier = F.log1p((F.col("position") - F.col("first")).cast("double")).alias("earlier")
    return found.join(first, "article_id").select("revision_id", "ts", earlier, *SIGNS[1:])


def learn_undo_risk(contents: DataFrame, until: str, model_path: str) -> None:
    """Learn from the revisions before `until` alone, and store the model in the new folder `model_path`."""
    line = revision_line(contents.where(F.col("ts") < utc_literal(until, "until")))
    undone = undone_in_line(line).select("revision_id", F.lit(1.0).alias("undone"))
    rows = signs_in_line(line).join(undone, "revision_id", "left").select(*SIGNS, F.coalesce("undone", F.lit(0.0)).alias("undone"))
    # One revision of each kind besides, so that a history without reverts, or an empty one, gives a model too.
    both = contents.sparkSession.range(2).select(*(F.lit(0.0).alias(name) for name in SIGNS), F.col("id").cast("double").alias("undone"))
    signs = VectorAssembler(inputCols=list(SIGNS), outputCol="signs")
    forest = RandomForestClassifier(featuresCol="signs", labelCol="undone", numTrees=20, maxDepth=6, seed=1)
    # The forest goes through its rows several times; kept, they are worked out once.
    learned = rows.union(both).persist()
    trees = forest.fit(signs.transform(learned))
    learned.unpersist()
    PipelineModel([signs, trees]).write().save(model_path)


def undo_risk(spark: SparkSession, contents: DataFrame, since: str, model_path: str) -> DataFrame:
    """revision_id and undo_risk, from 0 to 1, of each revision from `since` on, by the stored model."""
    rows = revision_signs(contents).where(F.col("ts") >= utc_literal(since, "since"))
    scored = PipelineModel.load(model_path).transform(rows)
    return scored.select("revision_id", vector_to_array("probability")[1].alias("undo_risk"))
