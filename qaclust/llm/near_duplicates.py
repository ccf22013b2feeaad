"""Link documents whose word shingles overlap, with signature trees, and group linked documents.

1. Documents with equal shingle sets form one class, known by its least doc_id.
2. Classes that may be linked meet in blocks: BANDS groups of ROWS minimum hashes each.  A pair at
   the least similarity shares no block with a probability of about 1e-7.  In a block, pairs with far
   too different one-bit sketches are told apart, and what remains connected forms a family.
3. Each family is joined by a signature tree.  A node holds the OR-combined token bitmap and the size
   range of its classes; a dual traversal skips node pairs whose greatest possible overlap is too small, and
   those already connected.  Pairs of leaves are compared by their exact overlaps.
4. Families above FAMILY_CLASSES classes are cut into tiles, and each pair of tiles is joined on its own,
   so no task holds more than two tiles.

A null or empty text has no shingles and links with nothing.  Texts of fewer words than a shingle count
as one shingle.  Rows with a missing or repeated doc_id count as documents of their own.  Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.components import components
from qaclust.llm.rows import apart
from qaclust.llm.scratch import partitions, stored
from qaclust.llm.tokens import RunHasher, blocks, mix, words

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
ROWS, BANDS = 4, 42
SKETCH_BITS = 256
MOST_DIFFERENT_BITS = 72  # pairs at the least similarity differ in 32 of 256 bits on average, by 5.3 at one sigma
FAMILY_CLASSES = 20_000
BITMAP_BITS = 2048
LEAF = 256
COLUMNS = 8192


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for block in blocks(column):
        own = words(block, fold_case=True)
        hasher = RunHasher(own.key)
        runs = hasher.windows(width)
        for a, b in pairwise(own.bounds.tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield hasher.runs(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, ROWS * BANDS + SKETCH_BITS, dtype=np.uint64) | np.uint64(1)


def least_hashes(sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Of each set that is not empty, the least hash for each multiplier."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), len(multipliers)), np.uint64)
    for i, m in enumerate(multipliers):
        h = flat * m
        out[:, i] = np.minimum.reduceat((h >> np.uint64(32)) ^ h * np.uint64(0x9E3779B97F4A7C15), starts)
    return out


_SIGNED_SQL = "doc_id long, n_shingles long, low long, high long, blocks binary, sketch binary"


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, a 128-bit digest of its set, its block keys and its sketch."""
    for batch in batches:
        ids, sets = batch["doc_id"], list(shingle_sets(batch["text"]))
        keys, sketches = [b""] * len(sets), [b""] * len(sets)
        full = [i for i, s in enumerate(sets) if len(s)]
        for at in range(0, len(full), 500):
            own = full[at : at + 500]
            least = least_hashes([sets[i] for i in own], _MULTIPLIERS)
            band = least[:, : ROWS * BANDS].reshape(len(own), BANDS, ROWS)
            key = np.zeros((len(own), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + band[:, :, r])
            bits = np.packbits((mix(least[:, ROWS * BANDS :]) & np.uint64(1)).astype(np.uint8), axis=1)
            for k, i in enumerate(own):
                keys[i], sketches[i] = key[k].tobytes(), bits[k].tobytes()
        low = [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets]
        high = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
        columns = [ids, *(pa.array(c, pa.int64()) for c in ([len(s) for s in sets], low, high)), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "low", "high", "blocks", "sketch"])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each block of each class."""
    for batch in batches:
        keys = np.frombuffer(b"".join(batch["blocks"].to_pylist()), np.int64)
        at = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch["doc_id"].take(at), batch["sketch"].take(at)], names=["block", "doc_id", "sketch"])


def connect_similar(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all classes of a block whose sketches differ little, directly or through others."""
    waiting = np.arange(1, len(ids))
    frontier = [0]
    while len(waiting):
        if not frontier:
            frontier, waiting = [int(waiting[0])], waiting[1:]
            continue
        own = frontier.pop()
        near = np.bitwise_count(sketches[waiting] ^ sketches[own]).sum(axis=1) <= MOST_DIFFERENT_BITS
        for other in waiting[near].tolist():
            yield int(ids[own]), int(ids[other])
            frontier.append(other)
        waiting = waiting[~near]


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within blocks; the rows come sorted by block."""
    last: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SKETCH_BITS // 64), np.uint64)]

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        key, ids, sketches = columns
        cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        found = {pair for i in np.flatnonzero(np.diff(cuts) > 1) for pair in connect_similar(ids[cuts[i] : cuts[i + 1]], sketches[cuts[i] : cuts[i + 1]])}
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        columns = [np.concatenate(c) for c in zip(last, (batch["block"].to_numpy(), batch["doc_id"].to_numpy(), sketches), strict=True)]
        done = int(np.searchsorted(columns[0], columns[0][-1])) if len(columns[0]) else 0
        last = [c[done:] for c in columns]
        if done:
            yield links([c[:done] for c in columns])
    if len(last[0]):
        yield links(last)


class SignatureTree:
    """Token sets in a binary tree.

    Each node has the OR of its sets' bitmaps, the range of their sizes, and the most tokens by which a set
    exceeds the bits it sets.  Sets with the same least hash stand together.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        bitmap = np.zeros((len(sets), BITMAP_BITS), bool)
        bitmap[np.repeat(np.arange(len(sets)), self.size), np.concatenate(sets) & np.uint64(BITMAP_BITS - 1)] = True
        self.excess = self.size - bitmap.sum(axis=1)
        self.bitmap = np.packbits(bitmap, axis=1).view(np.uint64)
        self.order = np.lexsort((self.size, np.array([s[0] for s in sets])))
        self.nodes: list[dict] = []
        self._node(0, len(sets))

    def _node(self, first: int, end: int) -> int:
        own, number = self.order[first:end], len(self.nodes)
        node = {"sets": own, "least": int(self.size[own].min()), "most": int(self.size[own].max()), "excess": int(self.excess[own].max()), "bits": np.bitwise_or.reduce(self.bitmap[own], axis=0), "children": ()}
        self.nodes.append(node)
        if end - first > LEAF:
            middle = (first + end) // 2
            node["children"] = (self._node(first, middle), self._node(middle, end))
        return number

    def may_link(self, a: int, b: int, percent: int) -> bool:
        """Whether a set below a and a set below b can overlap enough to be linked."""
        x, y = self.nodes[a], self.nodes[b]
        if 100 * x["most"] < percent * y["least"] or 100 * y["most"] < percent * x["least"]:
            return False
        shared = int(np.bitwise_count(x["bits"] & y["bits"]).sum())
        overlap = min(x["most"], y["most"], shared + x["excess"], shared + y["excess"])
        return (100 + percent) * overlap >= percent * (x["least"] + y["least"])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of the intersections of all left sets with all right ones."""
    common = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)), assume_unique=True)
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, len(common), COLUMNS):
        tokens = common[first : first + COLUMNS]
        held = []
        for sets in (left, right):
            flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            at = np.minimum(np.searchsorted(tokens, flat), len(tokens) - 1)
            own = tokens[at] == flat
            matrix = np.zeros((len(sets), len(tokens)), np.float32)
            matrix[row[own], at[own]] = 1
            held.append(matrix)
        total += held[0] @ held[1].T
    return total


def join_sets(sets: list[np.ndarray], percent: int = LEAST_PERCENT) -> Iterator[tuple[int, int]]:
    """Links (by index) that connect all sets which are similar enough, directly or through others."""
    size, part = np.array([len(s) for s in sets]), np.arange(len(sets))

    def link(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """Compare sets of different parts; connect the similar ones."""
        shared = overlaps([sets[i] for i in left], [sets[i] for i in right])
        near = (100 + percent) * shared.astype(np.int64) >= percent * (size[left][:, None] + size[right])
        for i, j in zip(*(x.tolist() for x in np.nonzero(near & (part[left][:, None] != part[right]))), strict=True):
            a, b = int(left[i]), int(right[j])
            if part[a] != part[b]:
                part[part == part[b]] = part[a]
                yield a, b

    if len(sets) > LEAF:  # the set with the commonest tokens connects most copies of one text at once
        _, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        usual = np.add.reduceat(count[inverse], np.cumsum(size) - size) / size
        for hub in np.argsort(-usual)[:: max(1, len(sets) // 8)][:8]:
            for first in range(0, len(sets), LEAF * 4):
                yield from link(np.array([hub]), np.arange(first, min(first + LEAF * 4, len(sets))))
    tree = SignatureTree(sets)
    pairs = [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        x, y = tree.nodes[a], tree.nodes[b]
        parts = part[x["sets"]], part[y["sets"]]
        if min(p.min() for p in parts) == max(p.max() for p in parts) or not tree.may_link(a, b, percent):
            continue
        if x["children"] or y["children"]:
            below = x["children"] or (a,), y["children"] or (b,)
            pairs += [(i, j) for i in below[0] for j in below[1] if a != b or i <= j]
            continue
        # sets of the largest part need no comparison with each other
        main = np.bincount(np.concatenate(parts)).argmax()
        rest = [own[p != main] for own, p in zip((x["sets"], y["sets"]), parts, strict=True)]
        if len(rest[0]):
            yield from link(rest[0], y["sets"])
        if len(rest[1]) and a != b:
            yield from link(x["sets"], rest[1])


def _joined(percent: int):
    def join(members: pa.Table) -> pa.Table:
        """Join each family, or pair of tiles, in a shard."""
        ids, found = members["doc_id"].to_numpy(), []
        sets = list(shingle_sets(members["text"]))
        order = np.argsort(members["join"].to_numpy(), kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(members["join"].to_numpy()[order])) + 1):
            found += [(int(ids[own[a]]), int(ids[own[b]])) for a, b in join_sets([sets[i] for i in own], percent)]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return join


def link_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id: the least doc_id reachable over links of similar documents."""
    return apart(docs, lambda own: _linked(own, percent), ids=("doc_id", "component_id"))


def _linked(docs: DataFrame, percent: int) -> DataFrame:
    spark = docs.sparkSession
    signed = stored(docs.mapInArrow(_signed, _SIGNED_SQL))
    full = signed.filter("n_shingles > 0")
    classes = full.groupBy("low", "high").agg(F.min(F.struct("doc_id", "blocks", "sketch")).alias("first")).select("low", "high", "first.*")

    placed_blocks = classes.select("doc_id", "blocks", "sketch").mapInArrow(_in_blocks, "block long, doc_id long, sketch binary")
    similar = placed_blocks.repartition(partitions(spark), "block").sortWithinPartitions("block").mapInArrow(_families, "a long, b long")
    families = stored(components(similar))

    tiles = F.ceil(F.col("count") / FAMILY_CLASSES).cast("int")
    sized = families.join(families.groupBy("component").count(), "component").select("id", "component", tiles.alias("tiles"))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiled = sized.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = tiled.select("id", F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")).alias("join"))
    members = docs.join(placed, F.col("doc_id") == F.col("id")).select("join", "doc_id", "text")
    links = members.withColumn("shard", F.pmod("join", F.lit(4 * partitions(spark)))).groupBy("shard").applyInArrow(_joined(percent), "a long, b long")
    linked = components(links)

    named = classes.select("low", "high", F.col("doc_id").alias("class")).join(linked, F.col("class") == F.col("id"), "left")
    named = named.select("low", "high", F.coalesce("component", "class").alias("component"))
    return signed.select("doc_id", "n_shingles", "low", "high").join(named, ["low", "high"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near duplicates it belongs to."""
    return link_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
