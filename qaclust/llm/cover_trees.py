"""Cover trees for inner products, searched for many queries at once inside a Spark task.

Points get one more coordinate that brings them all to the same norm.  A query has none there, so its inner
products stay as they are, while near points have like inner products with every query: those of a node's points
differ from that of its centre by at most the query's norm times the node's covering radius.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LEAF_POINTS = 32
LEAST_CHILD = 8
QUERIES_AT_ONCE = 512


@dataclass
class Tree:
    """A node is a centre (a point's index), a radius, the points it keeps itself, and child nodes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: list[int] = field(default_factory=list)
    radii: list[float] = field(default_factory=list)
    own: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact; vectors of fewer components count as ending in zeros."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * n
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def build(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Halve the covering distance from level to level.  Levels where nothing parts are left out.

    The centres below a node lie further apart than the distance they cover.  Groups of fewer than LEAST_CHILD
    points are no nodes: the node above keeps them, as it keeps its last LEAF_POINTS.
    """
    tree = Tree(ids, labels, vectors)
    x = vectors.astype(np.float64)
    square = (x * x).sum(axis=1)
    last = np.sqrt(square.max() - square)
    distance = np.sqrt(np.maximum(0, 2 * (square.max() - x @ x.T - np.outer(last, last))))
    slack = 1e-6 * (1 + np.sqrt(square.max()))

    def node(members: np.ndarray) -> int:
        tree.centres.append(int(members[0]))
        tree.radii.append(float(distance[members[0], members].max()) + slack)
        tree.own.append(members)
        tree.children.append([])
        open_nodes.append(len(tree.own) - 1)
        return len(tree.own) - 1

    open_nodes: list[int] = []
    node(np.arange(len(ids)))
    while open_nodes:
        at = open_nodes.pop()
        left, furthest = tree.own[at], tree.radii[at] - slack
        if len(left) <= LEAF_POINTS or furthest <= slack:
            continue
        covered = 2.0 ** (np.ceil(np.log2(furthest)) - 1)
        kept = []
        while len(left):
            near = distance[left[0], left] <= covered
            group, left = left[near], left[~near]
            if len(group) < LEAST_CHILD:
                kept.append(group)
            else:
                tree.children[at].append(node(group))
        tree.own[at] = np.concatenate(kept) if kept else left
    return tree


class Search:
    """The best points for many queries over any number of trees.

    A query wants the `best` points of highest inner product, from low to high, with its own label or with any other;
    of equal products the lowest ids.  What is found in one tree lets more of the next ones be skipped.
    """

    def __init__(self, vectors: np.ndarray, of: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, best: int):
        self.vectors, self.of, self.labels, self.high = vectors, of, labels, high
        self.same_label, self.best = same_label, best
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.bar = low.copy()  # the least product that can still count
        none = np.zeros(0, np.int64)
        self.query, self.score, self.id = none, none, none

    def visit(self, tree: Tree) -> None:
        """Open nodes in the order of the highest product they may hold for a query that still needs them."""
        wanted = np.isin(self.labels, tree.labels) if self.same_label else (self.labels != tree.labels.min()) | (self.labels != tree.labels.max())
        order = count()
        for first in range(0, len(self.of), QUERIES_AT_ONCE):
            active = first + np.flatnonzero(wanted[first : first + QUERIES_AT_ONCE])
            heap: list[tuple] = []
            self._push(heap, order, tree, [0], active)
            while heap:
                _, _, at, active, most = heapq.heappop(heap)
                active = active[most >= self.bar[active]]
                if len(active):
                    self._verify(tree, tree.own[at], active)
                    self._push(heap, order, tree, tree.children[at], active)

    def _push(self, heap: list[tuple], order: count, tree: Tree, nodes: list[int], active: np.ndarray) -> None:
        if not nodes or not len(active):
            return
        middle = products(self.vectors[self.of[active]], tree.vectors[[tree.centres[at] for at in nodes]])
        spread = np.outer(self.norms[self.of[active]], [tree.radii[at] for at in nodes]) + 1
        may = (middle + spread >= self.bar[active, None]) & (middle - spread <= self.high[active, None])
        for k, at in enumerate(nodes):
            if may[:, k].any():
                most = (middle[:, k] + spread[:, k])[may[:, k]]
                heapq.heappush(heap, (-most.max(), next(order), at, active[may[:, k]], most))

    def _verify(self, tree: Tree, points: np.ndarray, active: np.ndarray) -> None:
        if not len(points):
            return
        unique, back = np.unique(self.of[active], return_inverse=True)
        score = products(self.vectors[unique], tree.vectors[points])[back]
        fits = ((self.labels[active, None] == tree.labels[points]) == self.same_label) & (score <= self.high[active, None])
        if len(points) > self.best:
            within = np.where(fits, score, np.iinfo(np.int64).min)
            self.bar[active] = np.maximum(self.bar[active], np.partition(within, -self.best, axis=1)[:, -self.best])
        i, j = np.nonzero(fits & (score >= self.bar[active, None]))
        if len(i):
            self._keep(active[i], score[i, j], tree.ids[points[j]])

    def _keep(self, query: np.ndarray, score: np.ndarray, ident: np.ndarray) -> None:
        touched = np.isin(self.query, query)
        rest = [self.query[~touched], self.score[~touched], self.id[~touched]]
        query, score, ident = (np.concatenate(p) for p in ((self.query[touched], query), (self.score[touched], score), (self.id[touched], ident)))
        order = np.lexsort((ident, -score, query))
        query, score, ident = query[order], score[order], ident[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.best - 1
        self.bar[query[full]] = np.maximum(self.bar[query[full]], score[full])
        top = place < self.best
        self.query, self.score, self.id = (np.concatenate([a, b[top]]) for a, b in zip(rest, (query, score, ident), strict=True))
