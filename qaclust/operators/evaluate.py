"""Cluster descriptions: profile, quantiles and silhouette.

The silhouette compares every point with every other point, which does not
scale; here each cluster is summarised by the centroids and counts of the
occupied cells of a per-cluster grid (``bins`` per feature over the cluster's
range).  The summary has at most ``k * bins**m`` rows whatever the data size,
so it can be shipped to every task.  Mean distances to a cluster are then
taken against its cell centroids, weighted by cell counts: for a point
away from a cell the first-order errors cancel around the centroid, and a
point's own share is removed from its own cluster's sum.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, cluster: str, names: dict[str, str]) -> DataFrame:
    """Per cluster: size, then min, max and mean of each feature (output names from ``names``)."""
    aggs = [F.count(F.lit(1)).alias("size")]
    for col, name in names.items():
        aggs += [F.min(col).alias(f"{name}_min"), F.max(col).alias(f"{name}_max"),
                 F.avg(F.col(col).cast("double")).alias(f"{name}_mean")]
    return df.groupBy(cluster).agg(*aggs)


def quantiles(df: DataFrame, cluster: str, names: dict[str, str],
              probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per cluster and feature: approximate quantiles that are values the feature takes.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) with partial aggregation, so no group is ever sorted whole.
    """
    aggs = [F.percentile_approx(col, list(probs), accuracy).alias(name) for col, name in names.items()]
    per = df.groupBy(cluster).agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("q"))
                               for name in names.values()])).alias("_r")
    return per.select(cluster, rows).select(
        cluster, "_r.feature",
        *[F.col("_r.q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def _cell_index(features: list[str], bounds: dict[int, tuple[list[float], list[float]]],
                cluster: str, bins: int) -> list:
    """Per-feature grid cell of a point within its cluster's range."""
    cells = []
    for j, f in enumerate(features):
        expr = None
        for c, (lo, hi) in bounds.items():
            width = (hi[j] - lo[j]) / bins
            if width > 0:
                idx = F.least(F.floor((F.col(f) - F.lit(lo[j])) / F.lit(width)), F.lit(bins - 1))
            else:
                idx = F.lit(0)
            cond = F.col(cluster) == c
            expr = F.when(cond, idx) if expr is None else expr.when(cond, idx)
        cells.append(expr.otherwise(F.lit(0)).cast("int").alias(f"_cell{j}"))
    return cells


def silhouette(df: DataFrame, cluster: str, features: list[str], bins: int = 6,
               chunk: int = 1024) -> DataFrame:
    """``cluster, size, silhouette``: mean silhouette of each cluster's members.

    a = mean distance to the other members of the own cluster, b = smallest
    mean distance to another cluster's members, s = (b - a) / max(a, b), and
    s = 0 for a cluster of one or when a = b = 0.
    """
    m = len(features)
    pts = df.select(F.col(cluster).cast("int").alias(cluster),
                    *[F.col(f).cast("double").alias(f) for f in features])
    b_rows = pts.groupBy(cluster).agg(*[F.min(f).alias(f"lo{j}") for j, f in enumerate(features)],
                                      *[F.max(f).alias(f"hi{j}") for j, f in enumerate(features)]).collect()
    bounds = {r[cluster]: ([r[f"lo{j}"] for j in range(m)], [r[f"hi{j}"] for j in range(m)]) for r in b_rows}
    celled = pts.select("*", *_cell_index(features, bounds, cluster, bins))
    cell_cols = [f"_cell{j}" for j in range(m)]
    summary = celled.groupBy(cluster, *cell_cols).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f) for f in features]).collect()

    clusters = sorted(bounds)
    cent = {c: [] for c in clusters}
    weight = {c: [] for c in clusters}
    own_cell = {}
    for r in summary:
        c = r[cluster]
        own_cell[(c, tuple(r[x] for x in cell_cols))] = [r[f] for f in features]
        cent[c].append([r[f] for f in features])
        weight[c].append(r["_n"])
    cent = {c: np.asarray(v, dtype=np.float64) for c, v in cent.items()}
    weight = {c: np.asarray(v, dtype=np.float64) for c, v in weight.items()}
    size = {c: float(w.sum()) for c, w in weight.items()}
    shipped = df.sparkSession.sparkContext.broadcast((clusters, cent, weight, size, own_cell))

    def per_batch(batches):
        cl, cen, wt, sz, own = shipped.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=np.float64)
            lab = pdf[cluster].to_numpy()
            sums = np.zeros((len(pdf), len(cl)))
            for i, c in enumerate(cl):
                for start in range(0, len(cen[c]), chunk):
                    block = cen[c][start:start + chunk]
                    d = np.sqrt(((x[:, None, :] - block[None, :, :]) ** 2).sum(axis=2))
                    sums[:, i] += d @ wt[c][start:start + chunk]
            keys = [(int(l), tuple(int(v) for v in cells))
                    for l, cells in zip(lab, pdf[cell_cols].to_numpy())]
            c0 = np.asarray([own[k] for k in keys], dtype=np.float64)
            self_share = np.sqrt(((x - c0) ** 2).sum(axis=1))
            idx = {c: i for i, c in enumerate(cl)}
            own_i = np.asarray([idx[int(l)] for l in lab])
            n_own = np.asarray([sz[int(l)] for l in lab])
            rows = np.arange(len(pdf))
            a = np.where(n_own > 1, (sums[rows, own_i] - self_share) / np.maximum(n_own - 1, 1), 0.0)
            a = np.maximum(a, 0.0)
            means = sums / np.asarray([sz[c] for c in cl])[None, :]
            means[rows, own_i] = np.inf
            b = means.min(axis=1) if len(cl) > 1 else np.zeros(len(pdf))
            denom = np.maximum(a, b)
            s = np.where((n_own > 1) & (denom > 0), (b - a) / np.where(denom > 0, denom, 1), 0.0)
            yield pd.DataFrame({cluster: lab.astype("int32"), "s": s})

    scored = celled.mapInPandas(per_batch, f"{cluster} int, s double")
    return scored.groupBy(cluster).agg(F.count(F.lit(1)).alias("size"), F.avg("s").alias("silhouette"))
