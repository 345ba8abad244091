"""Mixing sources to target weights."""

import pytest
from pyspark.sql import functions as F

from revtrail.llm.mixing import mix_documents, taken_words
from tests.llm.rows import SCHEMA, odd_documents, prose


def _sources(spark, sizes):
    """Made-up documents of the given sources and numbers of words."""
    rows = [(i, prose(i, words), None, source, None, None, None) for i, (source, words) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


def _weights(**weights):
    def weigh(sources):
        weight = F.lit(1)
        for source, value in weights.items():
            weight = F.when(F.col("source") == source, value).otherwise(weight)
        return sources.withColumn("weight", weight)

    return weigh


def test_sources_come_near_their_targets(spark):
    table = _sources(spark, [("a", 90), ("b", 120), ("c", 60), (None, 80)] * 40)
    mixed = mix_documents(table, _weights(a=5, b=2), share=1.5, repeats=2, block=8)
    rows = mixed.withColumn("taken", taken_words(F.col("takes"))).toPandas()
    by_source = rows.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 8).all()
    # a gives all it can; b, c and the unnamed source share the rest as 2 to 1 to 1.
    total = 1.5 * rows["size"].sum()
    assert by_source["target"].to_dict()["a"] == 2 * 90 * 40
    assert by_source["target"].to_dict()["b"] == pytest.approx((total - 7200) / 2)
    assert (rows["taken"] <= 2 * rows["size"]).all()


def test_every_shard_has_its_quota_of_whole_blocks(spark):
    table = _sources(spark, [("a", 50), ("b", 70)] * 30)
    mixed = mix_documents(table, _weights(a=3), share=1.0, repeats=2, block=4, shard_blocks=100)
    runs = mixed.select("source", F.inline("takes")).withColumn("words", F.col("stop") - F.col("first"))
    held = runs.groupBy("source", "shard").agg(F.sum("words").alias("words")).toPandas()
    assert held["shard"].nunique() > 5
    assert (held["words"] % 4 == 0).all()
    for _, words in held.groupby("source")["words"]:
        assert words.max() - words.min() <= 4


def test_reruns_and_other_partitions_give_the_same_mix(spark):
    table = _sources(spark, [("a", 30), ("b", 200)] * 25)
    first = sorted(map(str, mix_documents(table).collect()))
    assert sorted(map(str, mix_documents(table.repartition(7)).collect())) == first
    assert sorted(map(str, mix_documents(table, seed=1).collect())) != first


def test_odd_rows_are_mixed(spark):
    table = odd_documents(spark)
    mixed = mix_documents(table).select("size", taken_words(F.col("takes")).alias("taken")).collect()
    assert len(mixed) == table.count() and all(r.taken <= 2 * r.size for r in mixed)
    assert mix_documents(table.limit(0)).count() == 0
    assert [r.takes for r in mix_documents(table.where("doc_id = 1")).collect()] == [[]]
    with pytest.raises(ValueError):
        mix_documents(table, share=3.0, repeats=2)
