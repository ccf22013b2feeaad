"""How much the flagship's user clusters depend on the seed."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.operators import kmeans as km
from qaclust.plans.clustering import FLAGSHIP_FEATURES, user_points
from qaclust.plans.flagship import FLAGSHIP_RUN

SEEDS = (42, 43, 44, 45, 46)


def adjusted_rand(together: Counter) -> float:
    """Agreement of two groupings, given how many members each pair of groups shares; 1 if they are equal."""
    pairs = lambda sizes: sum(n * (n - 1) // 2 for n in sizes)
    left, right = Counter(), Counter()
    for (a, b), n in together.items():
        left[a] += n
        right[b] += n
    of_left, of_right, everything = pairs(left.values()), pairs(right.values()), pairs([sum(left.values())])
    expected = of_left * of_right / everything if everything else 0.0
    most = (of_left + of_right) / 2
    return 1.0 if most == expected else (pairs(together.values()) - expected) / (most - expected)


def cluster_stability(spark: SparkSession, root: str, seeds=SEEDS, parallel: int = 3) -> DataFrame:
    """Adjusted Rand index of the flagship's labels for each pair of seeds; null where a seed's run fails.

    All runs read the same stored points.  One aggregation counts the users per
    combination of labels (at most k**len(seeds) rows), which every pair is
    derived from.
    """
    m = len(FLAGSHIP_FEATURES)
    points = km.materialize(user_points(spark, root))

    def label_centres(seed: int):
        try:
            # labels of the last iteration used the centres before its update
            return km.fit(points, m, replace(FLAGSHIP_RUN, seed=seed), reuse_points=True).records[-2].centres
        except km.NoValidAttemptError:
            return None

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            centres = {s: c for s, c in zip(seeds, pool.map(label_centres, seeds)) if c is not None}
        labelled = points
        for seed, own in centres.items():
            labelled = km.with_labels(labelled, own, m, prefix=f"s{seed}_")
        names = [f"s{seed}_label" for seed in centres]
        shared = labelled.groupBy(*names).agg(F.count(F.lit(1)).alias("users")).collect() if centres else []
    finally:
        points.unpersist()

    rows = []
    for a, b in combinations(seeds, 2):
        together = Counter()
        if a in centres and b in centres:
            for r in shared:
                together[r[f"s{a}_label"], r[f"s{b}_label"]] += r["users"]
        rows.append((a, b, adjusted_rand(together) if together else None))
    return spark.createDataFrame(rows, "seed_a int, seed_b int, ari double")
