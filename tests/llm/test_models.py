"""Learned operators: accuracy on texts held back, and odd rows."""

import pytest

from revtrail.llm import toxicity
from revtrail.llm.compression import learn_quality, quality_of
from revtrail.llm.language import language_of, learn_languages
from revtrail.llm.toxicity import learn_toxicity, toxicity_of
from tests.llm.rows import documents, odd_documents, prose


def labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_languages(spark):
    letters = {"aa": "aeioutnr", "bb": "uoiyklmp"}
    texts = [prose(i, 40, letters[lang]) for i in range(60) for lang in letters]
    table = documents(spark, texts, list(letters) * 60)
    found = language_of(spark, learn_languages(table.where("doc_id < 80")))
    rest = table.where("doc_id >= 80").select("lang", found("text").alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in rest) >= 0.95 * len(rest)
    odd = odd_documents(spark).select("text", found("text").alias("found")).collect()
    for row in odd:
        assert (row.found.lang == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.found.score <= 1


def test_languages_without_labels(spark):
    found = language_of(spark, learn_languages(odd_documents(spark)))
    assert {r.found.lang for r in odd_documents(spark).select(found("text").alias("found")).collect()} == {"und"}


def test_toxicity_learns_pairs(spark):
    """Made up: 'grub' insults only beside 'folk'."""
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, 60).split()
        words[5:5] = (["grub"] if i % 2 else []) + (["folk"] if i % 4 >= 2 else []) + (["vile"] if i % 10 == 0 else [])
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 3 or i % 10 == 0))
    table = documents(spark, texts)
    marks = labels(spark, "toxic", toxic)
    scored = toxicity_of(spark, learn_toxicity(table, marks.where("doc_id < 300")))
    rest = table.where("doc_id >= 300").select("doc_id", scored("text").alias("p")).collect()
    assert sum((r.p >= 0.5) == bool(toxic[r.doc_id]) for r in rest) >= 0.95 * len(rest)
    odd = [r.p for r in odd_documents(spark).select(scored("text").alias("p")).collect()]
    assert all(0 <= p < 0.5 for p in odd)
    empty = toxicity_of(spark, learn_toxicity(table.limit(0), marks.limit(0)))
    assert table.select(empty("text").alias("p")).where("p >= 0.5").count() == 0


@pytest.mark.parametrize("most_slots", [1 << 26, 1 << 10])
def test_texts_get_their_labels_in_place(spark, monkeypatch, most_slots):
    """Few texts are joined by id; with few slots more are, and the rows stay those of the join."""
    monkeypatch.setattr(toxicity, "MOST_SLOTS", most_slots)
    rows = [(i, f"text {i}") for i in range(2000)] + [(7, "again"), (None, "no id"), (8, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    marks = [(i, int(i % 9 == 0)) for i in range(0, 2400, 2)] + [(10, 1), (12, 0)]
    marks = spark.createDataFrame(marks, "doc_id long, toxic int")
    texts, labelled, others = toxicity.told_labels(table, marks, marks.count())
    told = texts.mapInPandas(lambda batches: map(labelled, batches), "text string, toxic int")
    whole = table.join(marks, "doc_id").select("text", "toxic")
    assert sorted(map(str, told.union(others).collect())) == sorted(map(str, whole.collect()))
    if most_slots > 1 << 10:
        assert others.count() <= 0.1 * whole.count()


def test_quality_by_compression(spark):
    """Made up: bad texts are words with signs behind them."""
    texts = [prose(i, 120) if i % 3 else prose(i, 120).replace(" ", "### ") for i in range(300)]
    table = documents(spark, texts)
    marks = labels(spark, "quality", [int(i % 3 > 0) for i in range(300)])
    scored = quality_of(spark, learn_quality(table, marks.where("doc_id < 200")))
    rest = table.where("doc_id >= 200").select("doc_id", scored("text").alias("p")).collect()
    assert sum((r.p >= 0.7) == bool(r.doc_id % 3) for r in rest) >= 0.95 * len(rest)
    assert odd_documents(spark).select(scored("text").alias("p")).where("p between 0 and 1").count() == odd_documents(spark).count()
    untaught = quality_of(spark, learn_quality(table, marks.limit(0)))
    assert {r.p for r in table.select(untaught("text").alias("p")).collect()} == {0.5}
