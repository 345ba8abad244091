"""Collocations against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from revtrail.llm import phrases
from revtrail.llm.phrases import collocations, merge, pack, unpack
from tests.llm.rows import SCHEMA, odd_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * own[p[i : i + k]]}
        ranked = []
        for p in frequent.keys() - inner:
            score, k = min((2_000_000 * own[p] // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -own[p], " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def _texts():
    """Made-up sentences of few words, so that phrases repeat."""
    own = random.Random(7)
    words = ["New", "york", "the", "of", "Ärger", "ice", "cream", "\0", "x.y", "漢字", "a"]
    weights = [9, 9, 6, 6, 2, 4, 4, 1, 1, 1, 3]
    blanks = [" ", " ", " ", "  ", "\t", ", ", "\n", "! "]
    return [(own.choice(["en", "de", None, "und"]), "".join(w + own.choice(blanks) for w in own.choices(words, weights, k=own.randint(0, 60)))) for _ in range(300)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD", 2_000)
    rows = _texts()
    table = spark.createDataFrame([(i, text, lang, None, None, None, None) for i, (lang, text) in enumerate(rows)], SCHEMA)
    got = sorted(map(tuple, collocations(table.repartition(3), least=12, top=40).collect()))
    assert got == plain(rows, 12, 40) and len(got) > 60


def test_filters_lose_nothing():
    own = np.random.default_rng(1)
    words = [own.integers(1, 1 << 32, 5_000, dtype=np.uint64) for _ in range(4)]
    for length in (2, 3, 4):
        back = unpack(*pack(words[:length]))
        for i in range(4):
            assert (back[i] == (words[i] if i < length else 0)).all()


def test_entries_with_one_quotient_and_other_remainders_stay_apart():
    quotient = np.array([5, 5, 1, 5, 5], np.uint64)
    remainder = np.array([2, 1, 0, 2, 1], np.uint64)
    assert [x.tolist() for x in merge(quotient, remainder)] == [[1, 5, 5], [0, 1, 2], [1, 2, 2]]
    assert merge(quotient, remainder, np.arange(5))[2].tolist() == [2, 5, 3]


def test_odd_rows_have_few_phrases(spark):
    table = odd_documents(spark)
    assert collocations(table).count() == 0
    assert collocations(table, least=2).count() > 0
    assert collocations(table.limit(0)).count() == 0
