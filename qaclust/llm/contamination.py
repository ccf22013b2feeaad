"""Find benchmark text in training documents, with suffix arrays over the documents.

Every Arrow batch of documents is one shard.  Its suffix array holds the word suffixes that
could start a match, in order of their first `width` words; suffixes whose next words do not
all occur in the benchmark cannot match and are left out.  Every window of every benchmark item
is looked up by binary search, and neighbouring matches join to the longest verbatim ones.

The benchmark is read in blocks of bounded size, one pass over the documents for each block.  Only the numbers of
rows with matches and these matches are stored between passes; they meet the documents in one join at the end.

Words are ASCII letters (case ignored) and digits and all non-ASCII characters.  An item of fewer
than `width` words is looked up whole; an item or document without words matches nothing.  Null
texts have no words.  Repeated item_ids are one item with several texts.  Rows with a missing or repeated
doc_id are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaclust.llm.rows import NUMBER, numbered
from qaclust.llm.scratch import stored
from qaclust.llm.tokens import PUNCTUATION, blocks, words

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16_000_000
MATCHES = "array<struct<item_id:string,item_start:int,start:int,length:int>>"
_MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])


@dataclass
class TestWindows:
    """The distinct word windows of some benchmark items, and the items and places that hold them."""

    width: int
    vocabulary: np.ndarray
    lowest: np.ndarray  # of each distinct window, the search key padded downwards
    highest: np.ndarray  # and upwards
    lengths: np.ndarray
    holders: np.ndarray  # rows (window, item, place), by window
    items: list[str]

    @property
    def shortest(self) -> int:
        return int(self.lengths.min()) if len(self.lengths) else 0


def _keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(ids, dtype=">u4")
    return rows.view(f"S{4 * ids.shape[1]}").reshape(len(ids))


def test_windows(items: list[tuple[str, str | None]], width: int = WINDOW_WORDS) -> TestWindows:
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    column = pa.array([text for _, text in items], pa.string())
    keys, rows = [np.zeros(0, np.uint64)], []
    for block in blocks(column):
        found = words(block, PUNCTUATION, fold_case=True)
        keys.append(found.key)
        rows += [(number[items[block.first_row + i][0]], found.key[a:b]) for i, (a, b) in enumerate(pairwise(found.bounds)) if b > a]
    vocabulary = np.unique(np.concatenate(keys))
    low, high, lengths, held = [], [], [], []
    for item, own in rows:
        ids = np.searchsorted(vocabulary, own).astype(np.int64) + 1
        size = min(width, len(ids))
        windows = np.lib.stride_tricks.sliding_window_view(ids, size)
        pad = ((0, 0), (0, width - size))
        low.append(np.pad(windows, pad))
        high.append(np.pad(windows, pad, constant_values=0xFFFFFFFF))
        lengths.append(np.full(len(windows), size))
        held.append(np.stack([np.full(len(windows), item), np.arange(len(windows))], axis=1))
    if not rows:
        none = np.zeros(0, np.int64)
        return TestWindows(width, vocabulary, _keys(np.zeros((0, width))), _keys(np.zeros((0, width))), none, np.zeros((0, 3), np.int64), names)
    lowest, first, window = np.unique(_keys(np.concatenate(low)), return_index=True, return_inverse=True)
    holders = np.column_stack([window, np.concatenate(held)])
    _, once = np.unique(holders[:, :2], axis=0, return_index=True)  # the first place of a window in each item
    return TestWindows(width, vocabulary, lowest, _keys(np.concatenate(high))[first], np.concatenate(lengths)[first], holders[once], names)


def shard_matches(tests: TestWindows, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, item, place in the item, place in the row and length of the longest matches in a shard of documents."""
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if not len(tests.lengths) or not len(keys):
        return none
    known = np.zeros(1 << 16, bool)
    known[tests.vocabulary & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(known[keys & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(tests.vocabulary, keys[maybe]), len(tests.vocabulary) - 1)
    ids = np.zeros(len(keys) + tests.width, np.int64)
    ids[maybe] = np.where(tests.vocabulary[at] == keys[maybe], at + 1, 0)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stops = np.unique(np.concatenate([np.flatnonzero(ids[: len(keys)] == 0), bounds[1:]]))
    suffixes = np.flatnonzero(ids[: len(keys)])
    ahead = stops[np.searchsorted(stops, suffixes, side="right")] - suffixes if len(suffixes) else suffixes
    # a row may end right where the suffix starts only if it is empty, so the next stop lies ahead
    suffixes, ahead = suffixes[ahead >= tests.shortest], ahead[ahead >= tests.shortest]
    if not len(suffixes):
        return none
    columns = np.arange(tests.width)
    prefix = np.where(columns < ahead[:, None], ids[suffixes[:, None] + columns], 0)
    prefix = _keys(prefix)
    order = np.argsort(prefix, kind="stable")
    suffixes, prefix = suffixes[order], prefix[order]
    first, last = np.searchsorted(prefix, tests.lowest), np.searchsorted(prefix, tests.highest, side="right")
    held = tests.holders[(last > first)[tests.holders[:, 0]]]
    window, count = held[:, 0], (last - first)[held[:, 0]]
    if not len(held):
        return none
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    window, item, place = (np.repeat(x, count) for x in held.T)
    start, size = suffixes[first[window] + nth], tests.lengths[window]
    order = np.lexsort((start, start - place, item))
    item, place, start, size = item[order], place[order], start[order], size[order]
    new = np.ones(len(order), bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] != start[:-1] + 1) | (place[1:] != place[:-1] + 1) | (row[start[1:]] != row[start[:-1]])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(order)) - 1
    return row[start[head]], item[head], place[head], start[head] - bounds[row[start[head]]], start[tail] + size[tail] - start[head]


def _pass(docs: DataFrame, shared: Broadcast[TestWindows], carry: list[str]) -> DataFrame:
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = shared.value
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            counts = np.zeros(batch.num_rows, np.int64)
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for block in blocks(texts):
                own = words(block, PUNCTUATION, fold_case=True)
                counts[block.first_row : block.first_row + block.rows] = np.diff(own.bounds)
                for row, item, place, start, length in zip(*(x.tolist() for x in shard_matches(tests, own.key, own.bounds)), strict=True):
                    found[block.first_row + row].append({"item_id": tests.items[item], "item_start": place, "start": start, "length": length})
            columns = [*batch.columns[:-1], pa.array(counts), pa.array(found, pa.list_(_MATCH))]
            yield pa.RecordBatch.from_arrays(columns, names=[*(f"c{i}" for i in range(len(carry))), "n_words", "matches"])

    taken = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(carry)), F.col("text").alias("_"))
    schema = T.StructType([*taken.schema.fields[:-1], *T._parse_datatype_string(f"n_words long, matches {MATCHES}").fields])
    return taken.mapInArrow(look_up, schema)


def find_benchmark_text(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, carry: list[str] | None = None) -> DataFrame:
    """The carried columns (doc_id alone if none are named), n_words, and the longest matches with benchmark items.

    A match is a run of at least `width` words, or a whole shorter item, that an item and the document share.
    """
    carry = carry or ["doc_id"]
    context = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null and item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(size / BENCHMARK_BLOCK_BYTES))

    def block(part: int) -> Broadcast[TestWindows]:
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        return context.broadcast(test_windows([(r.item_id, r.text) for r in own], width))

    if parts == 1:
        return _pass(docs, block(0), carry).toDF(*carry, "n_words", "matches")
    names = [f"c{i}" for i in range(len(carry))]
    rows = numbered(docs.select("doc_id", "text", *(F.col(f"`{c}`").alias(n) for c, n in zip(carry, names, strict=True))))
    found = []
    for part in range(1, parts):
        shared = block(part)
        found.append(stored(_pass(rows, shared, [NUMBER]).toDF(NUMBER, "n_words", "more").filter("size(more) > 0").drop("n_words")))
        shared.destroy()
    more = reduce(DataFrame.unionAll, found).groupBy(NUMBER).agg(F.flatten(F.collect_list("more")).alias("more"))
    first = _pass(rows, block(0), [*names, NUMBER]).toDF(*names, NUMBER, "n_words", "matches")
    every = F.concat("matches", F.coalesce("more", F.array().cast(MATCHES)))
    return first.join(more, NUMBER, "left").select(*names, "n_words", every).toDF(*carry, "n_words", "matches")


def words_hit(matches: str = "matches") -> F.Column:
    """How many words of a document lie inside at least one match."""
    step = "(a, m) -> named_struct('n', a.n + greatest(0, m.start + m.length - greatest(a.end, m.start)), 'end', greatest(a.end, m.start + m.length))"
    spans = f"array_sort(transform({matches}, m -> named_struct('start', m.start, 'length', m.length)))"
    return F.expr(f"cast(aggregate({spans}, named_struct('n', 0, 'end', 0), {step}).n as long)")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages, and which benchmark items they come from."""
    found = find_benchmark_text(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.expr("array_sort(array_distinct(matches.item_id))")
    return found.select(
        "doc_id", "n_words", words_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"),
    )
