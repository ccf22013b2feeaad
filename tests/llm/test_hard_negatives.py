"""Hard negatives against a comparison of every anchor with every item."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from qaclust.llm import cover_trees, hard_negatives

SCHEMA = "id long, label int, vector array<double>, rank int, score long"


def plain(rows, positives, negatives):
    items = []
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            items.append((i, label, [math.floor(256 * x) for x in vector]))
    out = Counter()
    for a, anchor in enumerate(items):
        if anchor[0] % 10:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor[2], v, strict=False)), i, label) for k, (i, label, v) in enumerate(items) if k != a)
        for p, positive, _ in [r for r in ranked if r[2] == anchor[1]][:positives]:
            inside = [r for r in ranked if r[2] != anchor[1] and -80 * p <= -100 * r[0] <= -100 * p][:negatives]
            out.update((anchor[0], positive, k, n, -p, -s) for k, (s, n, _) in enumerate(inside, 1))
    return out


def made_up_items(seed, n=500, width=6):
    """Groups of near vectors, copies, and vectors of any length and direction."""
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        spread = rng.choice([0, 0, 0.01, 0.1, 1])
        rows.append((i, rng.randrange(4), [x + rng.gauss(0, spread) for x in rng.choice(middles)]))
    rows += rows[:30]  # repeated rows, anchors among them
    rows += [(20, 3, [1.0] * width), (20, 3, [-1.0] * width), (None, 1, [1.0] * width), (1000, None, [1.0] * width), (1010, 1, None), (1020, 1, [])]
    rows += [(1030, 1, [1.0, None]), (1040, 1, [float("nan")] * width), (1050, 2, [float("inf")] * width), (1060, 2, [0.5, 0.5]), (1070, 9, [0.7] * width)]
    return rows


@pytest.mark.parametrize("tree_points, anchors_at_once", [(2048, 10_000), (50, 20)])
def test_equals_a_comparison_of_all(spark, monkeypatch, tree_points, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "TREE_POINTS", tree_points)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    rows = made_up_items(tree_points)
    items = spark.createDataFrame([(*r, 0, None) for r in rows], SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(items, F.col("id") % 10 == 0, positives=4, negatives=3)
    want = plain(rows, 4, 3)
    assert Counter(map(tuple, got.collect())) == want and want.total() > 200


def test_trees_skip_groups_of_low_products(monkeypatch):
    rng = np.random.default_rng(1)
    middles = rng.normal(0, 1000, (20, 8))
    points = np.floor(middles[np.arange(2000) % 20] + rng.normal(0, 5, (2000, 8))).astype(np.int64)
    tree = cover_trees.build(np.arange(2000), np.zeros(2000, np.int64), points)
    assert sorted(np.concatenate(tree.own).tolist()) == list(range(2000))
    seen = []
    verify = cover_trees.Search._verify
    monkeypatch.setattr(cover_trees.Search, "_verify", lambda self, tree, own, active: (seen.append(len(own)), verify(self, tree, own, active)))
    limits = np.iinfo(np.int64)
    search = cover_trees.Search(points[:1], np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([limits.min]), np.array([limits.max]), True, 5)
    search.visit(tree)
    assert sorted(search.score.tolist()) == sorted((points @ points[0]).tolist())[-5:]
    assert sum(seen) < 500


def test_large_components_stay_exact():
    a = np.array([[2**30 + 1, 3]])
    assert cover_trees.products(a, a).tolist() == [[(2**30 + 1) ** 2 + 9]]


def test_no_items(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
