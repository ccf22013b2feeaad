"""Cores of a network against peeling it user by user."""

import random

import pytest

from qaclust.plans.core import cores


def plain(near):
    core, left, k = {}, {a: set(b) for a, b in near.items()}, 0
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        core[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    return core


@pytest.mark.parametrize("seed", [1, 2])
def test_cores_equal_peeling(spark, seed):
    rng = random.Random(seed)
    pairs = {(int(80 * rng.random() ** 2), rng.randrange(80)) for _ in range(350)} | {(100 + i, 101 + i) for i in range(12)} | {(200, i) for i in range(80)}
    both = {p for a, b in pairs if a != b for p in ((a, b), (b, a))}
    near = {}
    for a, b in both:
        near.setdefault(a, set()).add(b)
    got = {tuple(r) for r in cores(spark.createDataFrame(sorted(both), "a int, b int")).collect()}
    want = plain(near)
    assert got == {(a, len(near[a]), want[a]) for a in near} and max(want.values()) > 3
