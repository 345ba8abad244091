"""Request checking and batched answers on small hand-made requests."""

import datetime as dt
from collections import Counter

from pyspark.sql import Row

from revtrail.operators import requests as reqops
from revtrail.sources.schemas import REQUESTS

T = dt.datetime(2024, 1, 1)


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, q, s, e, inst, n, T) for i, (q, s, e, inst, n) in enumerate(rows)], REQUESTS
    )


def _history(spark, rows):
    return spark.createDataFrame(rows, "revision_id long, article_id long, ts timestamp_ntz")


def test_reasons_follow_the_first_failing_check(spark):
    # Requests made up for the test, one malformed field each.
    good = "2024-03-01T00:00:00Z"
    rows = [
        ("revision_counts", good, "2024-04-01T00:00:00Z", None, None),  # valid
        ("Revision_counts", good, good, None, None),  # wrong case
        (" preview", None, None, None, "5"),  # padded name
        ("revision_counts", "2024-02-30T00:00:00Z", good, None, None),  # no such day
        ("revision_counts", good, good + "\n", None, None),  # trailing line break
        ("revision_counts", good, " " + good, None, None),  # padded bound
        ("revision_counts", "2024-03-01t00:00:00z", good, None, None),  # lower case
        ("snapshot_as_of", None, None, "2024-07-01 00:00:00", None),  # other layout
        ("top_articles", good, good, None, " 10"),  # padded n
        ("top_articles", good, good, None, "99999999999999999999"),  # does not fit
        ("top_articles", good, good, None, "-3"),  # negative K is valid
        ("preview", None, None, None, "-1"),  # negative preview n
        ("preview", None, None, None, "0"),  # zero means all
        ("frequent_articles", "2024-05-01T00:00:00Z", good, None, "2"),  # reversed is valid
        ("snapshot_as_of", "garbage", None, "2024-07-01T00:00:00Z", "x"),  # unused fields ignored
    ]
    got = {
        r["request_id"]: r
        for r in reqops.validate_requests(_requests(spark, rows)).collect()
    }
    reasons = [got[i + 1]["reason"] for i in range(len(rows))]
    assert reasons == [
        None,
        "unknown_query",
        "unknown_query",
        "bad_start",
        "bad_end",
        "bad_end",
        "bad_start",
        "bad_instant",
        "bad_n",
        "bad_n",
        None,
        "bad_n",
        None,
        None,
        None,
    ]
    assert got[1]["start_ts"] == dt.datetime(2024, 3, 1) and got[1]["n"] is None
    assert got[11]["n"] == -3
    assert got[15]["start_ts"] is None and got[15]["n"] is None
    assert got[15]["instant_ts"] == dt.datetime(2024, 7, 1)
    assert all(r["valid"] == (r["reason"] is None) for r in got.values())


def test_preview_requests_share_one_numbering(spark):
    hist = _history(
        spark,
        [(10 + i, 1 + i % 3, dt.datetime(2024, 1, 1 + i)) for i in range(7)],
    )
    checked = reqops.validate_requests(
        _requests(
            spark,
            [
                ("preview", None, None, None, "2"),
                ("preview", None, None, None, "0"),
                ("preview", None, None, None, "100"),
                ("preview", None, None, None, "bad"),
            ],
        )
    )
    rows = reqops.preview_by_request(hist, checked).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    assert sorted(by_request) == [1, 2, 3]
    expected = sorted((a, rid) for rid, a, _ in [(10 + i, 1 + i % 3, 0) for i in range(7)])
    for rid, want_n in [(1, 2), (2, 7), (3, 7)]:
        got = sorted(by_request[rid], key=lambda r: r["position"])
        assert [r["position"] for r in got] == list(range(1, want_n + 1))
        assert [(r["article_id"], r["revision_id"]) for r in got] == expected[:want_n]


def test_range_requests_answer_each_range_separately(spark):
    hist = _history(
        spark,
        [
            (1, 7, dt.datetime(2024, 3, 1, 0, 0, 0)),  # on the start bound: outside
            (2, 7, dt.datetime(2024, 3, 1, 0, 0, 1)),
            (3, 8, dt.datetime(2024, 3, 15)),
            (4, 8, dt.datetime(2024, 3, 31, 23, 59, 59)),
            (5, 9, dt.datetime(2024, 4, 1)),  # on the end bound: outside
        ],
    )
    checked = reqops.validate_requests(
        _requests(
            spark,
            [
                ("revision_counts", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", None, None),
                ("revision_counts", "2024-03-10T00:00:00Z", "2024-03-20T00:00:00Z", None, None),
                ("revision_counts", "2024-04-01T00:00:00Z", "2024-03-01T00:00:00Z", None, None),
            ],
        )
    )
    got = sorted(tuple(r) for r in reqops.revision_counts_by_request(hist, checked).collect())
    assert got == [(1, 7, 1), (1, 8, 2), (2, 8, 1)]


def test_top_requests_cut_ties_to_smaller_ids(spark):
    hist = _history(
        spark,
        [(i, 1 + (i % 4), dt.datetime(2024, 3, 2, i)) for i in range(12)],
    )
    checked = reqops.validate_requests(
        _requests(
            spark,
            [
                ("top_articles", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", None, "2"),
                ("top_articles", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", None, "0"),
                ("top_articles", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", None, "50"),
            ],
        )
    )
    got = sorted(tuple(r) for r in reqops.top_articles_by_request(hist, checked).collect())
    assert got == [
        (1, 1, 1, 3),
        (1, 2, 2, 3),
        (3, 1, 1, 3),
        (3, 2, 2, 3),
        (3, 3, 3, 3),
        (3, 4, 4, 3),
    ]


def test_scan_revisions_maps_columns_and_drops_incomplete_rows(spark):
    from revtrail.operators.preview import order_by_key
    from revtrail.sources.feed import scan_revisions

    raw = spark.createDataFrame(
        [(1, "a", 5, T), (2, "b", None, T), (3, "c", 4, None), (4, "d", 4, T)],
        "rev int, name string, page int, at timestamp_ntz",
    )
    got = order_by_key(scan_revisions(raw, "page", "rev", "at")).collect()
    assert [tuple(r) for r in got] == [(4, 4, T), (1, 5, T)]
    assert scan_revisions(raw, "page", "rev", "at").columns == ["revision_id", "article_id", "ts"]


def test_long_ranges_by_months_and_days(spark, monkeypatch):
    monkeypatch.setattr(reqops, "BROADCAST_REQUEST_DAYS", 50)
    hist = _history(
        spark,
        [
            (1, 7, dt.datetime(2021, 1, 1)),
            (2, 7, dt.datetime(2023, 6, 30, 23, 59, 59)),
            (3, 8, dt.datetime(2024, 12, 31, 12)),
        ],
    )
    checked = reqops.validate_requests(
        _requests(
            spark,
            [
                ("revision_counts", "2000-01-01T00:00:00Z", "2099-01-01T00:00:00Z", None, None),
                ("revision_counts", "2023-06-30T23:59:59Z", "2024-12-31T12:00:01Z", None, None),
            ],
        )
    )
    got = sorted(tuple(r) for r in reqops.revision_counts_by_request(hist, checked).collect())
    assert got == [(1, 7, 2), (1, 8, 1), (2, 8, 1)]


def test_ranges_of_any_length_match_a_direct_count(spark):
    """Made-up ranges with bounds on and beside the edges of days and months."""
    edges = [dt.datetime(2024, m, d, h) for m, d, h in [(1, 1, 0), (1, 1, 1), (1, 31, 23), (2, 1, 0), (2, 2, 0), (3, 1, 0), (4, 30, 5)]]
    revs = [(i, i % 2, t + dt.timedelta(microseconds=us)) for i, (t, us) in enumerate((t, us) for t in edges for us in (-1, 0, 1))]
    spans = [(a, b) for a in edges for b in edges]
    text = "%Y-%m-%dT%H:%M:%SZ"
    for query, answer in [("revisions_in_range", reqops.revisions_in_range_by_request), ("revision_counts", reqops.revision_counts_by_request)]:
        asked = _requests(spark, [(query, a.strftime(text), b.strftime(text), None, None) for a, b in spans])
        got = sorted(tuple(r) for r in answer(_history(spark, revs), reqops.validate_requests(asked)).collect())
        inside = [(i + 1, article, rev) for i, (a, b) in enumerate(spans) for rev, article, ts in revs if a < ts < b]
        if query == "revision_counts":
            inside = [(*key, n) for key, n in Counter((request, article) for request, article, _ in inside).items()]
        assert got == sorted(inside)


def test_long_top_lists_are_ranked_like_short_ones(spark, monkeypatch):
    hist = _history(spark, [(i, i % 13 % 5, dt.datetime(2024, 3, 2, i % 24)) for i in range(60)])
    span = ("2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z", None)
    asked = reqops.validate_requests(_requests(spark, [("top_articles", *span, n) for n in ("2", "4", "-1", "9")]))
    short = sorted(tuple(r) for r in reqops.top_articles_by_request(hist, asked).collect())
    assert [r[:2] for r in short] == [(1, 1), (1, 2)] + [(2, i) for i in range(1, 5)] + [(4, i) for i in range(1, 6)]
    monkeypatch.setattr(reqops, "SHORT_TOP", 3)
    assert sorted(tuple(r) for r in reqops.top_articles_by_request(hist, asked).collect()) == short
