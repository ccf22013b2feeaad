"""Well-spread starting centres for k-means.

Points are drawn in rounds.  In each, every point is drawn with a chance in proportion to its squared distance from
the nearest one drawn so far, about ``PER_ROUND * k`` at a time, so a few rounds cover the data however many points there are.
Each drawn point then counts for the points nearest to it, and these few weighted points are reduced to k centres
in one place.  Chances come from hashes of the points' keys: the same points give the same centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qaclust.operators.kmeans import feature_names

ROUNDS = 5
PER_ROUND = 2
REDUCTIONS = 20
STEPS = 50


def _nearest(drawn: list[list[float]], m: int) -> Column:
    """``d2, place`` of the nearest drawn point, of equal ones the first."""
    points = F.array(*[F.struct(F.array(*map(F.lit, p)).alias("at"), F.lit(i).alias("place")) for i, p in enumerate(drawn)])
    own = [F.col(n).cast("double") for n in feature_names(m)]

    def distance(point: Column) -> Column:
        apart = [own[j] - point["at"][j] for j in range(m)]
        return F.struct(sum((a * a for a in apart[1:]), apart[0] * apart[0]).alias("d2"), point["place"].alias("place"))

    return F.array_min(F.transform(points, distance))


def chance(seed: int, attempt: int, turn: int) -> Column:
    """A number from 0 up to 1 for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(attempt), F.lit(turn), F.col("_key")), 11) / float(1 << 53)


def reduce_weighted(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k centres of a few weighted points: the best of several runs of k-means from spread starts."""
    best, least = points[:k], np.inf
    for _ in range(REDUCTIONS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if not far.sum():
                return points[:k]
            centres = np.concatenate([centres, points[[rng.choice(len(points), p=far / far.sum())]]])
        for _ in range(STEPS):
            label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            total = np.bincount(label, weights, k)
            means = np.stack([np.bincount(label, weights * x, k) for x in points.T], axis=1) / np.maximum(total, 1e-300)[:, None]
            centres = np.where(total[:, None] > 0, means, centres)
        cost = (weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)).sum()
        if cost < least:
            best, least = centres, cost
    return best


def spread_centres(points: DataFrame, m: int, k: int, seed: int, attempt: int = 0) -> list[list[float]]:
    """k starting centres for prepared points, which are read once for each round and once more for the weights."""
    fn = feature_names(m)
    row = lambda r: [float(r[n]) for n in fn]
    first = points.orderBy(chance(seed, attempt, 0), "_key").limit(1).collect()
    if not first:
        raise ValueError("no points")
    drawn = [row(first[0])]
    for turn in range(1, ROUNDS + 1):
        near = points.withColumn("_near", _nearest(drawn, m)["d2"])
        total = near.agg(F.sum("_near")).first()[0]
        if not total:
            break
        expected = F.col("_near") * (PER_ROUND * k / total)
        new = near.where(chance(seed, attempt, turn) < expected).select("_key", *fn).orderBy("_key").collect()
        drawn += [p for p in map(row, new) if p not in drawn]
    counts = {r["place"]: r["n"] for r in points.select(_nearest(drawn, m)["place"].alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < k:
        raise ValueError(f"need at least k={k} different points, found {len(counts)}")
    own = sorted(counts)
    rng = np.random.default_rng((seed, attempt))
    return reduce_weighted(np.array(drawn)[own], np.array([counts[i] for i in own], float), k, rng).tolist()
