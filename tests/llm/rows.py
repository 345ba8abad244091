"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, score double"
ODD_TEXTS = [None, "", " \t\n", "a", "!!!", "\0", "0123 456", "x" * 3000, "漢字かな交じり文 ñandú", "<|endoftext|> end", "tail \n\n  spaces   "]


def prose(seed: int, words: int, letters: str = "aeioutnrslh") -> str:
    """Invented words of one to seven letters."""
    own = random.Random(seed)
    return " ".join("".join(own.choices(letters, k=own.randint(1, 7))) for _ in range(words))


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with columns named like results."""
    rows = [(i, text, langs[i] if langs else None, None, None, True, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts, one of them twice under one id, and rows without an id."""
    table = documents(spark, ODD_TEXTS)
    return table.union(table.where("doc_id = 3")).union(spark.createDataFrame([(None, "no id", None, None, None, None, None)] * 2, SCHEMA))
