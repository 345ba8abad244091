"""Related articles on made-up edits, with every limit for busy contributors, against a direct count."""

import datetime as dt
import random
from collections import Counter

import pytest

from revtrail.operators.related import related_articles

SPAN = ("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z")
SCHEMA = "article_id long, ts timestamp_ntz, contributor string"


def _edits():
    """Made-up edits: a few names on most articles, many on a few, one bot on all."""
    draw = random.Random(5)
    names = ["everywhere", "often"] + [f"c{i}" for i in range(30)]
    rows = [(a, n) for a in range(60) for n in names if draw.random() < {"everywhere": 0.9, "often": 0.5}.get(n, 0.06)]
    return rows + [(a, "Tidyrobot-7 ") for a in range(60)] + [(1, None), (2, " "), (3, None)]


def _direct(edits, n):
    by_article = {}
    for article, name in edits:
        if name and name.strip() and "robot" not in name:
            by_article.setdefault(article, set()).add(name)
    out = set()
    for a, mine in by_article.items():
        shared = Counter({b: len(mine & theirs) for b, theirs in by_article.items() if b != a and mine & theirs})
        best = sorted(shared.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        out |= {(a, i + 1, b, count) for i, (b, count) in enumerate(best)}
    return out


@pytest.mark.parametrize("busy_articles", [0, 20, 1000])
def test_matches_a_direct_count(spark, busy_articles):
    edits = _edits()
    at = dt.datetime(2024, 1, 5)
    revs = spark.createDataFrame([(a, at, n) for a, n in edits] * 2 + [(61, dt.datetime(2024, 1, 1), "often")], SCHEMA)
    got = related_articles(revs, *SPAN, n=4, busy_articles=busy_articles)
    assert {tuple(r) for r in got.collect()} == _direct(edits, 4)
    assert got.count() == len(_direct(edits, 4))
