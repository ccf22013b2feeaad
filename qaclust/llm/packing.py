"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a plan, so the plan is made from at most
`capacity` counts, whatever the corpus size.  First the dominance reduction of Martello and Toth
fixes sequences that no other choice can beat: a piece that nothing fits beside, a pair that fills
a sequence exactly, and the longest partner of a piece that can have one partner only.  Best fit,
longest pieces first, packs the remainder.  Pieces then take their places by their rank among the
pieces of their length.

A null text counts as empty: it is the end-of-document token alone.  A special token's name within a text
becomes that token.  Rows with a missing or repeated doc_id are documents of their own; the column `document`
tells their pieces apart, and is doc_id itself where that suffices.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.llm.rows import NUMBER, numbered
from qaclust.llm.scratch import partitions, stored
from qaclust.llm.tokens import batch_of

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("document", pa.int64())])
_PIECES_SQL = "doc_id long, piece int, start long, length long, ids_crc32 long, document long"


def encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer whose ranks the file lists."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, capacity: int, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Each document's tokens and end token, cut into pieces of capacity tokens; the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, document, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "document", "text")), strict=True):
                ids = np.append(tokenizer.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), document))
                    start = end
            if rows:
                yield batch_of(dict(zip(_PIECES.names, map(list, zip(*rows, strict=True)), strict=True)), _PIECES)

    return numbered(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(NUMBER).alias("document"), "text").mapInArrow(cut, _PIECES_SQL)


def reduce_by_dominance(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fix dominant sequences and take their pieces out of the counts; (lengths, copies) of each."""
    fixed = []

    def fix(lengths: tuple[int, ...], copies: int) -> None:
        fixed.append((lengths, copies))
        for length in lengths:
            left[length] -= copies
            if not left[length]:
                del left[length]

    changed = True
    while changed:
        changed = False
        for a in sorted(left, reverse=True):
            while a in left:
                others = sorted(x for x in left if x != a or left[a] > 1)
                fitting = [x for x in others if a + x <= capacity]
                if not fitting:
                    fix((a,), left[a])
                    changed = True
                    continue
                b = fitting[-1]
                least = fitting[0]
                second = least if left[least] > 1 + (least == a) else next((x for x in others if x > least), capacity)
                if a + b != capacity and a + least + second <= capacity:
                    break
                fix((a, b), left[a] // 2 if a == b else min(left[a], left[b]))
                changed = True
    return fixed


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest first, each piece goes where it leaves the least room; (lengths, copies) of the sequences."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            free = min((r for r in room if r >= length), default=capacity)
            lengths, copies = room[free].pop() if free in room else ((), n)
            if free in room and not room[free]:
                del room[free]
            each = min(free // length, n)
            used = min(copies, n // each)
            if lengths and copies > used:
                room[free].append((lengths, copies - used))
            room[free - each * length].append((lengths + (length,) * each, used))
            n -= each * used
    return [sequence for same in room.values() for sequence in same]


def plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: rows for runs of ranks, ordered by (length, first rank)."""
    left = dict(counts)
    sequences = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
    rank: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for lengths, copies in sequences:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows.append((length, rank[length], each, offset, sequence))
            rank[length] += each * copies
            offset += each * length
        sequence += copies
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "offset", "sequence"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (document, piece, length <= capacity, ...).

    pieces is read several times, so it should be a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = plan(counts, capacity)
    keys = (places["length"] << 44) | places["rank"]

    # ranks within a length, without bringing all pieces of one length together
    parts = pieces.withColumn("part", F.pmod(F.xxhash64("document"), F.lit(4 * partitions(spark))))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("document", "piece")
    ranked = parts.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, (length << 44) | rank, side="right") - 1
            nth = rank - places["rank"][at]
            each = places["each"][at]
            columns = [pa.array(places["sequence"][at] + nth // each), pa.array(places["offset"][at] + nth % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in ranked.dtypes[:-1])
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, document, sequence_id and offset in it.

    vocabulary: a file of token ranks; by default the byte-level one in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stored(token_pieces(docs, capacity, vocabulary)), capacity)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "document")
