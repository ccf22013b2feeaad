"""Remove byte strings that occur earlier in the corpus, by sorting suffixes to a fixed depth.

Suffixes that may share their first `width` bytes with another are gathered by anchor
(see qaclust.llm.repeats).  Each shard sorts its suffixes by most-significant-digit radix
passes, eight bytes a pass, and only within groups that are still equal; after `width`
bytes the groups left are exactly the strings that repeat.  The first string of a group (least
doc_id, then least position) stays, the bytes of all others are removed.

Null and empty texts have no bytes.  Rows with a missing or repeated doc_id count as
documents of their own.  Other columns of the
input are ignored.  Removal may cut a character in two, so kept text is binary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.repeats import merged, repeated_spans
from qaclust.llm.rows import apart
from qaclust.llm.tokens import BYTE_VALUES, blocks

STRING_BYTES = 100
ANCHOR_BYTES = 32
DIGIT_BYTES = 8
SPANS = "array<struct<start:long,length:long>>"


def _byte_tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in blocks(column):
        yield block.first_row, BYTE_VALUES[block.data], block.bounds


def _cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    return [text[first:end] for first, end in spans]


def equal_prefix_groups(data: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that share their first `depth` bytes with another, and the group of each, in groups.

    Suffixes keep their order within a group.
    """
    group = np.zeros(len(suffixes), np.int64)
    for at in range(0, depth, DIGIT_BYTES):
        digit = np.zeros(len(suffixes), np.uint64)
        for i in range(at, min(at + DIGIT_BYTES, depth)):
            digit = (digit << np.uint64(8)) | data[suffixes + i]
        order = np.lexsort((digit, group))
        suffixes, group, digit = suffixes[order], group[order], digit[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        several = ~(new[:-1] & new[1:])
        group = np.cumsum(new[:-1])[several]
        suffixes = suffixes[several]
        if not len(suffixes):
            break
    return suffixes, group


def repeated_strings(width: int):
    """A function that finds, in a shard's pieces (in document order), the strings that repeat an earlier one."""

    def resolve(pieces: pa.Table) -> Iterator[tuple[int, int, int]]:
        texts = pieces["piece"].to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        windows = sizes - width + 1
        piece = np.repeat(np.arange(len(texts)), windows)
        inner = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        suffixes, group = equal_prefix_groups(data, starts[piece] + inner, width)
        again = np.zeros(len(group), bool)
        again[1:] = group[1:] == group[:-1]
        found = np.sort(suffixes[again])
        if not len(found):
            return
        own = np.searchsorted(starts, found, side="right") - 1
        new = np.ones(len(found), bool)
        new[1:] = (own[1:] != own[:-1]) | (found[1:] != found[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(found)) - 1
        doc, offset = pieces["doc_id"].to_numpy()[own[first]], pieces["start"].to_numpy()[own[first]] - starts[own[first]]
        yield from zip(doc.tolist(), (found[first] + offset).tolist(), (found[last] + offset + width).tolist(), strict=True)

    return resolve


def _without(digest: bool):
    def finish(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        runs, kept, at = merged(spans), [], 0
        for first, end in runs:
            kept.append(text[at:first])
            at = end
        kept = b"".join([*kept, text[at:]])
        spans = [{"start": first, "length": end - first} for first, end in runs]
        return len(text), sum(end - first for first, end in runs), spans, hashlib.sha256(kept).hexdigest() if digest else kept

    return finish


def remove_repeated_bytes(docs: DataFrame, width: int = STRING_BYTES, digest: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, spans (maximal removed byte runs) and kept: the remaining bytes.

    A byte goes if a string of `width` bytes that covers it also starts earlier in the corpus.
    digest: return the SHA-256 of the kept bytes instead of the bytes.
    """
    return apart(docs, lambda own: repeated_spans(
        own, width, min(ANCHOR_BYTES, width), _byte_tokens, _cut_bytes, repeated_strings(width), _without(digest),
        f"n_bytes long, n_removed long, spans {SPANS}, kept {'string' if digest else 'binary'}",
    ))


def byte_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document, those removed as repeated strings, and the SHA-256 of the rest."""
    out = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"), digest=True)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.col("kept").alias("kept_sha256"))
