"""Mine hard negatives for contrastive training: items of another label that score almost as high as a positive.

The candidates are kept in cover trees of a few thousand each, stored once.  They are dealt by label and by the signs
of their first components, so that a tree holds like vectors; a label or a group of copies of any size spreads over as many
trees as it needs.  Anchors go through all trees in blocks: first for their best positives, then, with a window of
scores for each positive, for the negatives within it.

Components are multiplied by SCALE and rounded down, so that scores are whole numbers and exact; inner products must fit
64 bits.  Rows without id, label or vector, or with a component that is null or no finite number, take no part.
Repeated rows count as often as they occur.  A vector that is shorter than others counts as ending in zeros.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qaclust.llm.cover_trees import Search, Tree, build
from qaclust.llm.scratch import partitions, stored

SCALE = 256
TREE_POINTS = 2048
ANCHORS_AT_ONCE = 10_000
LOW_PERCENT = 80

_TREE = "ids binary, labels binary, width int, vectors binary, centres binary, radii binary, own binary, own_ends binary, parents binary"


def scaled(items: DataFrame) -> DataFrame:
    """The rows of items (id, label, vector) that take part, with whole components."""
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return items.where(usable & ~bad).select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A list column as rows of equal length, ending in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _row_of(tree: Tree) -> list:
    parents = np.zeros(len(tree.own), np.int64)
    for at, below in enumerate(tree.children):
        parents[below] = at
    own_ends = np.cumsum([len(o) for o in tree.own])
    return [tree.ids.tobytes(), tree.labels.tobytes(), tree.vectors.shape[1], tree.vectors.tobytes(), np.array(tree.centres).tobytes(),
            np.array(tree.radii).tobytes(), np.concatenate(tree.own).tobytes(), own_ends.tobytes(), parents.tobytes()]


def _tree_of(row: dict) -> Tree:
    read = {name: np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "vectors", "centres", "own", "own_ends", "parents")}
    children: list[list[int]] = [[] for _ in read["parents"]]
    for at, above in enumerate(read["parents"].tolist()[1:], 1):
        children[above].append(at)
    return Tree(read["ids"], read["labels"], read["vectors"].reshape(-1, row["width"]), read["centres"].tolist(),
                np.frombuffer(row["radii"]).tolist(), np.split(read["own"], read["own_ends"][:-1]), children)


def plant(candidates: DataFrame) -> DataFrame:
    """Cover trees over scaled candidates, one in a row."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0

        def tree() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            row = _row_of(build(table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"].combine_chunks())))
            return pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if isinstance(v, int) else pa.binary()) for v in row], names=[c.split()[0] for c in _TREE.split(", ")])

        for batch in batches:
            while rows + batch.num_rows >= TREE_POINTS:
                waiting.append(batch.slice(0, TREE_POINTS - rows))
                batch = batch.slice(TREE_POINTS - rows)
                yield tree()
                waiting, rows = [], 0
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
        if rows:
            yield tree()

    signs = F.array_join(F.transform(F.slice("vector", 1, 16), lambda x: F.when(x < 0, "-").otherwise("+")), "")
    order = ["label", "signs", "id"]
    dealt = candidates.withColumn("signs", signs).repartitionByRange(partitions(candidates.sparkSession), *order).sortWithinPartitions(*order)
    return stored(dealt.select("id", "label", "vector").mapInArrow(grow, _TREE))


def _best(trees: DataFrame, search: Search) -> DataFrame:
    """(query, place, id, score): what a search finds in all trees."""
    shared = trees.sparkSession.sparkContext.broadcast(search)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own = Search(own.vectors, own.of, own.labels, own.bar, own.high, own.same_label, own.best)
        for batch in batches:
            for row in range(batch.num_rows):
                own.visit(_tree_of(batch.slice(row, 1).to_pylist()[0]))
        yield pa.RecordBatch.from_arrays([pa.array(own.query), pa.array(own.id), pa.array(own.score)], names=["query", "id", "score"])

    found = trees.mapInArrow(look, "query long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= search.best)


def mine_hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor among items (id, label, vector) and each of its positives, the hardest negatives.

    Positives are the anchor's best other items of its label.  Negatives are the best items of other labels that score
    no more than the positive and at least LOW_PERCENT of it.  Of equal scores the lower id comes first.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; an anchor or positive without
    any negative gives no row.
    """
    spark = items.sparkSession
    whole = stored(scaled(items))
    trees = plant(whole)
    anchors = stored(whole.where(is_anchor).withColumn("number", F.monotonically_increasing_id()))
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    results = []
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            results.append(stored(_mine_block(trees, own, positives, negatives)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)


def _mine_block(trees: DataFrame, anchors: pa.Table, positives: int, negatives: int) -> DataFrame:
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(anchors["vector"].combine_chunks())
    every, limits = np.arange(len(ids)), np.iinfo(np.int64)
    search = Search(vectors, every, labels, np.full(len(ids), limits.min), np.full(len(ids), limits.max), True, positives + 1)
    found = _best(trees, search).orderBy("query", "place").toArrow()
    query, other, score = (found[c].to_numpy() for c in ("query", "id", "score"))

    # one more than needed was asked for: an anchor may find itself, and is left out once
    own = np.flatnonzero((other == ids[query]) & (score == (vectors * vectors).sum(axis=1)[query]))
    keep = np.ones(len(query), bool)
    keep[own[np.unique(query[own], return_index=True)[1]]] = False
    query, other, score = query[keep], other[keep], score[keep]
    first = np.arange(len(query)) - np.searchsorted(query, query) < positives
    query, other, score = query[first], other[first], score[first]

    search = Search(vectors, query, labels[query], -(-LOW_PERCENT * score // 100), score, False, negatives)
    known = trees.sparkSession.createDataFrame(pa.table({"query": np.arange(len(query)), "anchor_id": ids[query], "positive_id": other, "positive_score": score}))
    return _best(trees, search).join(known, "query").select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
