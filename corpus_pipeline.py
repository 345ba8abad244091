"""A training corpus from raw documents: quality rules, language, near-duplicates, packing.

Each stage takes what its predecessor kept, written as a table below the
shared checkpoint folder and read again, so a stage can be repeated alone and
a lost executor costs at most the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.fertility import quality_rules
from revtrail.llm.language import language_of, learn_languages
from revtrail.llm.packing import pack_documents
from revtrail.llm.simhash import near_duplicates
from revtrail.workspace import fresh_folder

# A language less certain than this is a guess between two.
LEAST_CERTAIN = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules; null and empty texts don't."""
    judged = quality_rules(spark)
    return docs.where(judged("text")["kept"])


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in a known language, learned from the labelled ones among them.

    Texts unlike the labelled ones of their likeliest language are in none of
    them. Where none is labelled, no language can be told and all with a letter stay.
    """
    model = learn_languages(docs)
    if not len(model.prior):
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language_of(spark, model)("text")
    return docs.where((found["score"] >= LEAST_CERTAIN) & (found["fit"] >= 0))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Documents without a doc_id can't be told apart and all stay, as do
    repeated rows of a document that stays.
    """
    grouped = near_duplicates(docs, words=3, distance=3)
    dropped = grouped.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents and their places in sequences of 2,048 tokens."""
    return pack_documents(spark, docs, capacity=2048, end_id=0)


STAGES = [
    ("quality_rules", keep_quality),
    ("language_id", keep_known_language),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
