"""The corpus pipeline over a small folder of documents."""

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose

LETTERS = "eeeeaattooiinnsshhrrddluc"


def test_pipeline_drops_what_it_should(spark, scratch):
    """Made up: ten good texts, one twice, one too short, one without letters."""
    texts = [prose(i, 200, LETTERS) for i in range(10)]
    bad = [texts[0], "too short", " ".join(map(str, range(1000, 1200))), None]
    documents(spark, texts + bad, ["aa"] * 14).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(10))


def test_stages_return_the_columns_of_documents(spark, scratch):
    table = documents(spark, [prose(i, 50, LETTERS) for i in range(3)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, scratch).schema.names == table.schema.names
        assert stage(spark, table.limit(0), scratch).count() == 0


def test_stages_take_odd_documents(spark, scratch):
    """Short texts go by the rules; without labels those with a letter stay; of the wordless texts one stays."""
    table = odd_documents(spark)
    kept = {name: [r.doc_id for r in stage(spark, table, scratch).collect()] for name, stage in corpus_pipeline.STAGES}
    assert kept["quality_rules"] == []
    assert sorted(i for i in kept["language_id"] if i is not None) == [3, 3, 7, 8, 9, 10]
    assert kept["simhash_near_dedup"].count(None) == 2 and kept["simhash_near_dedup"].count(3) == 2
    assert not {1, 2} & set(kept["simhash_near_dedup"]) and 0 in kept["simhash_near_dedup"]
    assert len(kept["best_fit_packing"]) == table.count()


def test_repeated_rows_of_a_kept_document_stay(spark, scratch):
    table = documents(spark, [prose(1, 200, LETTERS)] * 2)
    stage = dict(corpus_pipeline.STAGES)["simhash_near_dedup"]
    assert [r.doc_id for r in stage(spark, table.union(table), scratch).collect()] == [0, 0]


def test_unlearned_languages_go(spark, scratch):
    """Made up: two languages are labelled; the last texts are in a third, in another script, and letters drawn at random."""
    learned = [prose(i, 150, "aeioutnr" if i % 2 else "uoiyklmp") for i in range(80)]
    others = [prose(90, 150, "bcdfghjqvwxz"), prose(91, 150, "абвгдежзик"), prose(92, 150, "0123456789abcdef")]
    table = documents(spark, learned + others, ["aa", "bb"] * 40 + [None] * 3)
    stage = dict(corpus_pipeline.STAGES)["language_id"]
    assert {r.doc_id for r in stage(spark, table, scratch).collect()} == set(range(80))
