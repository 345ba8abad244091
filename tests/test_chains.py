"""Parent chains on a small hand-made history, against a direct walk."""

import datetime as dt

from revtrail.operators.chains import chain_roots


def _walk(rows):
    by_id = {r[0]: r for r in rows}

    def parent(rid):
        _, art, ts, pid = by_id[rid]
        p = by_id.get(pid)
        if p is None or pid == rid or p[1] != art or p[2] > ts:
            return None
        return pid

    out = {}
    for rid, art, _, _ in rows:
        seen, cur, depth = {rid}, rid, 0
        while True:
            nxt = parent(cur)
            if nxt is None:
                out[rid] = (rid, art, cur, depth)
                break
            if nxt in seen:
                out[rid] = (rid, art, None, None)
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
    return sorted(out.values())


def test_chain_roots_match_a_direct_walk(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    # A long chain in article 1: 1 <- 2 <- ... <- 300.
    for i in range(1, 301):
        rows.append((i, 1, t0 + dt.timedelta(minutes=i), i - 1 if i > 1 else None))
    # Article 2: a branch point, a parent in another article, a later parent,
    # a self link and a link to an unknown revision.
    rows += [
        (1001, 2, t0, None),
        (1002, 2, t0 + dt.timedelta(hours=1), 1001),
        (1003, 2, t0 + dt.timedelta(hours=1), 1001),
        (1004, 2, t0 + dt.timedelta(hours=2), 5),  # parent in article 1: invalid
        (1005, 2, t0 + dt.timedelta(hours=3), 1006),  # parent is later: invalid
        (1006, 2, t0 + dt.timedelta(hours=4), 1005),
        (1007, 2, t0 + dt.timedelta(hours=5), 1007),  # self link: invalid
        (1008, 2, t0 + dt.timedelta(hours=6), 99999),  # unknown parent
    ]
    # Article 3: a cycle among revisions at one instant, and one leading into it.
    rows += [
        (2001, 3, t0, 2002),
        (2002, 3, t0, 2003),
        (2003, 3, t0, 2001),
        (2004, 3, t0 + dt.timedelta(hours=1), 2003),
    ]
    df = spark.createDataFrame(
        rows, "revision_id long, article_id long, ts timestamp_ntz, parent_id long"
    )
    got = sorted(tuple(r) for r in chain_roots(df).collect())
    assert got == _walk(rows)
    depth = {r[0]: r[3] for r in got}
    assert depth[300] == 299 and depth[2004] is None and depth[1006] == 1
