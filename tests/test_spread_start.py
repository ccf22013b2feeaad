"""Spread starting centres find groups that random ones miss."""

import random

from qaclust.operators import kmeans as km
from qaclust.operators.spread import spread_centres
from qaclust.plans.spread_start import run_spread_start


def test_finds_groups_of_any_size(spark):
    rng = random.Random(9)
    middles = [(0, 0), (100, 0), (0, 100), (1e6, 1e6), (1e6, -1e6), (500, 500)]
    sizes = [3000, 200, 200, 1, 2, 30]
    rows = [(x + rng.gauss(0, 1), y + rng.gauss(0, 1)) for (x, y), n in zip(middles, sizes, strict=True) for _ in range(n)]
    users = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "Id int, x double, y double").repartition(5)
    points = km.prepare_points(users, "Id", ["x", "y"], "double")
    run = run_spread_start(spark, points, 2, km.KMeansParams(k=6, iterations=5, seed=42))
    got = run.clusters.orderBy("size").collect()
    assert [r["size"] for r in got] == sorted(sizes)
    assert sum(r["cost"] for r in got) < 3 * len(rows)
    report = {r["start"]: r for r in spark.read.parquet(run.report_path).collect()}
    assert abs(report["spread"]["final_cost"] - sum(r["cost"] for r in got)) < 1e-6 * report["spread"]["final_cost"]
    assert report["spread"]["final_cost"] <= report["random"]["final_cost"]
    assert spread_centres(points, 2, 6, 42) == spread_centres(points.repartition(3), 2, 6, 42)


def test_equal_points_are_too_few(spark):
    points = km.prepare_points(spark.createDataFrame([(i, 1.0) for i in range(20)], "Id int, x double"), "Id", ["x"], "double")
    try:
        spread_centres(points, 1, 2, 42)
    except ValueError as e:
        assert "different points" in str(e)
    else:
        raise AssertionError("no error")
