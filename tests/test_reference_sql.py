"""Every query with a DuckDB statement returns the same multiset of rows as that statement."""

import pytest

from revtrail.plans import runs
from revtrail.plans.reference_sql import REFERENCE_SQL
from tests.compare import duck, duck_rows, spark_rows
from tests.conftest import tables_dir



@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = tables_dir(scale)
    got = spark_rows(getattr(runs, name)(spark, folder))
    want = duck_rows(duck(folder), REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert got == want
