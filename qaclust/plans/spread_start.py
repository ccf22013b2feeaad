"""User clusters from well-spread starting centres, compared with those from random ones."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.operators import kmeans as km
from qaclust.operators.spread import spread_centres
from qaclust.plans.clustering import FLAGSHIP, FLAGSHIP_FEATURES, RESTARTS, user_points
from qaclust.sources.tables import fresh_dir

REPORT = "start string, starting_cost double, final_cost double"


@dataclass
class SpreadRun:
    clusters: DataFrame     # cluster, centre, size, cost
    report_path: str        # costs of both kinds of start, before and after the iterations


def _fit(points: DataFrame, m: int, params: km.KMeansParams) -> tuple[list[list[float]], km.KMeansResult]:
    """The starting centres and the run of the first draw that leaves no cluster empty."""
    for attempt in range(RESTARTS):
        start = spread_centres(points, m, params.k, params.seed, attempt)
        try:
            return start, km.fit(points, m, params, seeds=list(enumerate(start)), reuse_points=True)
        except km.EmptyClusterError:
            continue
    raise km.NoValidAttemptError(f"each of {RESTARTS} draws left a cluster empty", [])


def run_spread_start(spark: SparkSession, points: DataFrame, m: int, params: km.KMeansParams) -> SpreadRun:
    """Fit prepared points from spread centres; store how both starts fare."""
    points = km.materialize(points)
    try:
        start, result = _fit(points, m, replace(params, offset=False))
        labelled = km.with_labels(points, result.centres, m).groupBy("label").agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("cost")).collect()
        found = {r["label"]: (int(r["size"]), float(r["cost"])) for r in labelled}
        rows = [(c, [float(v) for v in centre], *found.get(c, (0, 0.0))) for c, centre in enumerate(result.centres)]
        random_start = km.offset_centres([s for _, s in km.draw_seeds(points, m, params.k, params.seed, 0)], params.offset)
        random_end = km.fit(points, m, replace(params, max_attempts=RESTARTS), reuse_points=True).centres
        report = [("spread", km.total_cost(points, start, m), float(sum(cost for *_, cost in rows))),
                  ("random", km.total_cost(points, random_start, m), km.total_cost(points, random_end, m))]
    finally:
        points.unpersist()
    path = fresh_dir(spark, "spread-start-report")
    spark.createDataFrame(report, REPORT).coalesce(1).write.parquet(path)
    return SpreadRun(spark.createDataFrame(rows, "cluster int, centre array<double>, size long, cost double"), path)


def kmeans_spread_start(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's features and iterations from spread starting centres: centres, sizes and costs."""
    return run_spread_start(spark, user_points(spark, root), len(FLAGSHIP_FEATURES), FLAGSHIP).clusters
