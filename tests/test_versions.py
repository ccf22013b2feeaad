"""Versions that arrive in batches: what counts from now on, and what it replaces."""

from pyspark.sql import functions as F

from qaclust.streaming import jobs


def test_only_later_versions_replace_earlier_ones(spark, tmp_path):
    batches = [
        [(1, "2024-03-31", 5, 0), (1, "2024-03-31", 7, 1), (2, "2024-06-30", 9, 3)],
        [(1, "2024-06-30", 1, 2), (2, "2024-03-31", 8, 4), (3, "2024-03-31", 2, 5)],   # 2 arrives late
    ]
    changes = [{(1, 1), (3, 1)}, {(2, 1), (1, -1), (5, 1)}]
    for n in (0, 1, 1):     # the last batch is replayed
        rows = spark.createDataFrame(batches[n], "Id int, delivery string, line_id long, cluster int")
        found = jobs._log_versions(str(tmp_path / "log"), rows, n, ["cluster"]).collect()
        assert sorted(tuple(r) for r in found) == sorted(changes[n])
    latest = jobs._latest(spark.read.parquet(str(tmp_path / "log")), ["cluster"]).orderBy(F.col("Id"))
    assert [(r["Id"], r["cluster"]) for r in latest.collect()] == [(1, 2), (2, 3), (3, 5)]
