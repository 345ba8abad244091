"""A table that numbered batches add to: the latest row per key, repeated batches, buckets."""

from revtrail.sinks import batches

SCHEMA = "k long, v string"


def _rows(spark, path, buckets=None):
    return sorted(tuple(r) for r in batches.read_latest(spark, path, ["k"], SCHEMA, buckets).collect())


def test_latest_row_per_key_across_batches(spark, scratch):
    path = f"{scratch}/table"
    assert _rows(spark, path) == []
    batches.append_batch(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA), 0, path)
    later = spark.createDataFrame([(2, None), (3, "c")], SCHEMA)
    for _ in range(2):  # the second time as after a stop
        batches.append_batch(later, 1, path)
    assert _rows(spark, path) == [(1, "a"), (2, None), (3, "c")]


def test_only_the_buckets_asked_for_are_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "IDS_PER_BUCKET", 10)
    path, bucket = f"{scratch}/table", batches.id_bucket("k")
    for batch, value in enumerate("ab"):
        batches.append_batch(spark.createDataFrame([(i, value) for i in (1, 2, 25)], SCHEMA), batch, path, bucket)
    touched = batches.buckets_of(spark.createDataFrame([(7, ""), (3, "")], SCHEMA), bucket)
    assert touched == [0] and _rows(spark, path, touched) == [(1, "b"), (2, "b")]
    plan = batches.read_batches(spark, path, SCHEMA, touched)._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
