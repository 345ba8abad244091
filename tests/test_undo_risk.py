"""The risk of being undone: held-out order, and no look at what comes later."""

import datetime as dt

import pytest

from revtrail.operators import undorisk
from revtrail.operators.undorisk import SIGNS, learn_undo_risk, revision_signs, undo_risk
from revtrail.sources.schemas import CONTENTS
from tests.conftest import tables_dir

UNTIL = "2024-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def contents(spark):
    return spark.read.schema(CONTENTS).parquet(f"{tables_dir('sf0.1')}/revision_contents.parquet")


def test_signs_by_hand_and_histories_without_reverts(spark, scratch):
    """Made up: Ann returns to her text after Bob changed it; a copied row counts once."""
    day = [dt.datetime(2023, 1, d) for d in range(1, 5)]
    rows = [(1, 7, day[0], "Ann", "a"), (2, 7, day[1], "bob", "b"), (3, 7, day[2], "ann ", "A"), (3, 7, day[2], "ann ", "A"), (4, 8, day[3], None, None)]
    table = spark.createDataFrame(rows, CONTENTS)
    found = {r.revision_id: tuple(round(r[name], 3) for name in SIGNS) for r in revision_signs(table).collect()}
    assert found == {1: (0, -1, 0, 0, 0, 0), 2: (0.693, 3.219, 0, 0, 0, 0), 3: (1.099, 3.219, 1, 0, 1, 0), 4: (0, -1, 0, 0, 0, 0)}
    learn_undo_risk(table.limit(0), UNTIL, f"{scratch}/empty")
    assert undo_risk(spark, table, "2023-01-02T00:00:00Z", f"{scratch}/empty").count() == 3


def test_signs_reach_over_the_blocks_of_the_line(spark, monkeypatch):
    """Made up: two articles whose revisions by three people keep returning to four texts."""
    rows = [(i, i // 13, dt.datetime(2023, 1, 1 + i), "abc"[i * i % 3], "wxyz"[i * 7 % 11 % 4]) for i in range(26)]
    table = spark.createDataFrame(rows, CONTENTS)
    whole = sorted(map(tuple, revision_signs(table).collect()))
    monkeypatch.setattr(undorisk, "BLOCK", 3)
    assert sorted(map(tuple, revision_signs(table).collect())) == whole and len(whole) == 26
