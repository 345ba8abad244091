"""Row limits of any size, and the earliest year, on made-up revisions."""

import datetime as dt

import pytest

from revtrail.operators import aggregates, preview
from revtrail.operators.requests import preview_by_request, snapshot_by_request, validate_requests
from revtrail.sources.schemas import REQUESTS

HUGE = 3_000_000_000
SPAN = ("2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z")


@pytest.fixture
def revs(spark):
    rows = [(i, i % 7, dt.datetime(2024, 5, 1, i)) for i in range(20)]
    return spark.createDataFrame(rows, "revision_id long, article_id long, ts timestamp_ntz")


def test_top_articles_of_any_number(revs):
    every = [tuple(r) for r in aggregates.top_articles(revs, *SPAN, HUGE).collect()]
    assert every == [tuple(r) for r in aggregates.top_articles(revs, *SPAN, 7).collect()]
    assert [r[0] for r in every] == list(range(1, 8))


def test_preview_of_any_number(revs):
    assert [tuple(r) for r in preview.preview(revs, HUGE).collect()] == [tuple(r) for r in preview.preview(revs, 0).collect()]


def test_requests_for_more_rows_than_there_are(spark, revs):
    """Made-up requests: a huge preview, and a snapshot in the year 0000, which no time has."""
    fields = {"start_text": None, "end_text": None, "instant_text": None, "n_text": None, "submitted_at": dt.datetime(2024, 1, 1)}
    asked = [
        fields | {"request_id": 1, "query": "preview", "n_text": str(HUGE)},
        fields | {"request_id": 2, "query": "preview", "n_text": "3"},
        fields | {"request_id": 3, "query": "snapshot_as_of", "instant_text": "0000-01-01T00:00:00Z"},
    ]
    checked = validate_requests(spark.createDataFrame(asked, REQUESTS))
    answers = preview_by_request(revs, checked).groupBy("request_id").count().collect()
    assert {r["request_id"]: r["count"] for r in answers} == {1: 20, 2: 3}
    assert {r["request_id"]: r["reason"] for r in checked.collect()}[3] == "bad_instant"
    assert snapshot_by_request(revs, checked).count() == 0
