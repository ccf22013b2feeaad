"""Influence equals the solution of its linear equations; stability follows its definition."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from qaclust.plans import current, influence, stability


def _solved(ids, links):
    at = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    move = np.zeros((n, n))
    for (asker, answerer), times in links.items():
        move[at[answerer], at[asker]] += times
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    users = {r["Id"] for r in current.users_current(spark, root, []).collect()} - {-1}
    posts = {r["Id"]: r for r in current.posts_current(spark, root, ["PostTypeId", "ParentID", "OwnerUserId"]).collect()}
    links = Counter()
    for p in posts.values():
        asked = posts.get(p["ParentID"]) if p["ParentID"] != -1 else None
        if p["PostTypeId"] == 2 and asked and asked["PostTypeId"] == 1:
            pair = asked["OwnerUserId"], p["OwnerUserId"]
            if pair[0] != pair[1] and users.issuperset(pair):
                links[pair] += 1
    want = _solved(sorted(users), links)
    got = {r["Id"]: r for r in influence.user_influence(spark, root).collect()}
    assert set(got) == users and links
    assert all(abs(got[u]["influence"] - want[u]) <= 1e-3 * want[u] for u in users)
    assert {u: r["answers"] for u, r in got.items() if r["answers"]} == {
        u: sum(n for (_, b), n in links.items() if b == u) for u in {b for _, b in links}}


def test_influence_of_a_closed_circle(spark):
    links = {(1, 2): 3, (2, 1): 1, (2, 3): 1, (3, 1): 2}
    frame = spark.createDataFrame([(*pair, n) for pair, n in links.items()], "asker int, answerer int, answers long")
    got = {r["answerer"]: r["weight"] for r in influence.influence(frame).collect()}
    want = _solved([1, 2, 3], links)
    assert all(abs(got[u] / sum(got.values()) - want[u]) <= 1e-3 * want[u] for u in want)


def test_adjusted_rand_compares_all_pairs_of_members():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 3, 60), rng.integers(0, 4, 60)
    b[:40] = a[:40]
    same = [(a[i] == a[j], b[i] == b[j]) for i, j in combinations(range(60), 2)]
    both, of_a, of_b = (sum(map(f, same)) for f in (all, lambda s: s[0], lambda s: s[1]))
    expected = of_a * of_b / len(same)
    want = (both - expected) / ((of_a + of_b) / 2 - expected)
    assert stability.adjusted_rand(Counter(zip(a, b))) == pytest.approx(want)
    assert stability.adjusted_rand(Counter(zip(a, (a + 1) % 3))) == 1


def test_stability_has_a_row_for_each_pair_of_seeds(spark, sf0001):
    rows = stability.cluster_stability(spark, sf0001, seeds=(42, 43, 44)).collect()
    assert [(r["seed_a"], r["seed_b"]) for r in rows] == [(42, 43), (42, 44), (43, 44)]
    assert all(r["ari"] is None or -1 <= r["ari"] <= 1 for r in rows)
