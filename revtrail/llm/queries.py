"""The operators as jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrail.llm.alignment import align_documents
from revtrail.llm.bpe import token_digests
from revtrail.llm.chat import format_turns, read_back, text_parts
from revtrail.llm.compression import learn_quality, quality_of
from revtrail.llm.embeddings import near_vectors
from revtrail.llm.fertility import quality_rules
from revtrail.llm.language import language_of, learn_languages
from revtrail.llm.mixing import mix_documents, taken_words
from revtrail.llm.packing import pack_documents
from revtrail.llm.phrases import collocations
from revtrail.llm.simhash import near_duplicates
from revtrail.llm.texts import fold
from revtrail.llm.toxicity import learn_toxicity, toxicity_of
from revtrail.llm.trust import Rule, judge_urls
from revtrail.operators.preview import number_rows

URL_RULES = (
    Rule(True, "com", "/"),
    Rule(False, "example.com", "/en/"),
    Rule(True, "www.example.com", "/en/"),
    Rule(False, "net", "/es/"),
    Rule(False, "net", "/fr/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What every conversation says once formatted: turns, text to learn from, and sizes."""
    return read_back(format_turns(text_parts(conversations)))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    return token_digests(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    predicted = language_of(spark, learn_languages(documents.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), predicted("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, distance=3)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labels."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = toxicity_of(spark, learn_toxicity(documents, labels.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), scored("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, token measures and verdict."""
    judged = quality_rules(spark)
    return _table(spark, tables_dir, "documents").select("doc_id", judged("text").alias("found")).select("doc_id", "found.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, learned from three quarters of the labels."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = quality_of(spark, learn_quality(documents, labels.where(~held_out)))
    return documents.select("doc_id", held_out.alias("held_out"), scored("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens."""
    return pack_documents(spark, _table(spark, tables_dir, "documents"), capacity=2048, end_id=0)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near-duplicates and its group of them."""
    return near_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.93)


# Weights of the sources in order of name, again and again.
SOURCE_WEIGHTS = (5, 2, 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.col("source").asc_nulls_last()])
        weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
        return numbered.withColumn("weight", F.get(weights, ((F.col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int"))).drop("position")

    mixed = mix_documents(_table(spark, tables_dir, "documents"), weigh=weigh, share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", taken_words(F.col("takes")).alias("taken"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's first 2,000 phrases of two to four words, by how firmly their words hold together."""
    return collocations(_table(spark, tables_dir, "documents"), longest=4, least=30, top=2_000)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, and the links between them."""
    return align_documents(spark, _table(spark, tables_dir, "documents"))
