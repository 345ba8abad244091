"""Approximate statistics stay within their stated error of the exact answers."""

import math

import pytest

from revtrail.plans import runs
from tests.compare import duck
from tests.conftest import tables_dir

CLEAN = """
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT * FROM h WHERE ts > TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00')
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_articles_within_two_percent(spark, scale):
    folder = tables_dir(scale)
    exact = duck(folder).execute(CLEAN + "SELECT count(DISTINCT article_id) FROM w").fetchone()[0]
    est = runs.approx_active_articles(spark, folder).collect()
    assert len(est) == 1
    assert abs(est[0]["articles_estimate"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_articles_by_day_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = dict(
        duck(folder)
        .execute(CLEAN + "SELECT CAST(ts AS DATE), count(DISTINCT article_id) FROM w GROUP BY 1")
        .fetchall()
    )
    got = {r["day"]: r["articles_estimate"] for r in runs.approx_active_articles_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_articles_estimates_and_membership(spark, scale):
    folder = tables_dir(scale)
    counts = dict(
        duck(folder).execute(CLEAN + "SELECT article_id, count(*) FROM w GROUP BY 1").fetchall()
    )
    kth = sorted(counts.values(), reverse=True)[9]
    rows = runs.approx_top_articles(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    for r in rows:
        true = counts[r["article_id"]]
        assert abs(r["revision_count_estimate"] - true) <= 0.01 * true
        assert true >= 0.99 * kth
    estimates = [r["revision_count_estimate"] for r in rows]
    assert estimates == sorted(estimates, reverse=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, scale):
    folder = tables_dir(scale)
    values = sorted(
        n for (n,) in duck(folder).execute(CLEAN + "SELECT count(*) FROM w GROUP BY article_id").fetchall()
    )
    n = len(values)
    slack = math.ceil(0.01 * n)
    rows = runs.approx_revision_count_quantiles(spark, folder).collect()
    assert sorted(r["q"] for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        target = r["q"] * n
        positions = [i + 1 for i, v in enumerate(values) if v == r["revision_count"]]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= slack + 1
