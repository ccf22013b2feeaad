"""Groups of near duplicates against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus import frame, texts
from qaclust.llm import near_duplicates
from qaclust.llm.components import components
from qaclust.llm.near_duplicates import join_sets, link_near_duplicates


def groups(sets: dict[int, set]) -> dict[int, int]:
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                top[high] = low
    return {i: find(i) for i in ids}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(seed: int) -> list[tuple[int, str | None]]:
    """Documents, and copies with more and more changed words."""
    rng = random.Random(seed)
    rows = texts(seed)
    long = [t for _, t in rows if t and len(t.split()) > 60]
    for i in range(60):
        own = rng.choice(long).split()
        for _ in range(rng.randint(0, len(own) // 25)):
            own[rng.randrange(len(own))] = f"new{i}"
        rows.append((3000 - i, " ".join(own).upper() if i % 7 == 0 else " ".join(own)))
    return rows


@pytest.mark.parametrize("tile", [20_000, 5])
def test_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "FAMILY_CLASSES", tile)
    rows = edited(9)
    sets = {doc: shingles(text) for doc, text in rows}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(frame(spark, rows)).collect()}
    want = groups(sets)
    assert got == {doc: (len(sets[doc]), want[doc]) for doc in sets}
    assert len(set(want.values())) < len(want) - 40


def test_tree_join_equals_brute_force(monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 8)
    rng = random.Random(4)
    sets = []
    for _ in range(12):
        base = [rng.getrandbits(64) for _ in range(rng.randint(5, 80))]
        for _ in range(rng.randint(1, 20)):
            own = [x if rng.random() > 0.08 else rng.getrandbits(64) for x in base]
            sets.append(np.unique(np.array(own, np.uint64)))
    want = groups({i: set(s.tolist()) for i, s in enumerate(sets)})
    top = list(range(len(sets)))
    for a, b in join_sets(sets):
        low, high = sorted((top[a], top[b]))
        top = [low if t == high else t for t in top]
    assert top == [want[i] for i in range(len(sets))]


def test_components(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(1, 60)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(70)] + [(300, 300)]
    top = {i: i for pair in links for i in pair}
    for _ in range(200):
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: t for i, t in top.items() if any(i in p and p[0] != p[1] for p in links)}


def test_empty_table(spark):
    assert link_near_duplicates(frame(spark, texts(1)).limit(0)).count() == 0
