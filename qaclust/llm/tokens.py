"""Words of Arrow text columns as numpy arrays, with 64-bit hashes of words and word runs.

The functions here run inside Spark tasks.  They look at UTF-8 bytes only, so a
block of documents is cut into words and hashed without a Python object per word.
Hashes are polynomials modulo 2**64: equal token runs always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1_000_000

#: Bytes between words: space and the ASCII controls from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Bytes between words when a word is ASCII letters and digits or any non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
BYTE_VALUES = np.random.default_rng(20240331).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@lru_cache(maxsize=16)
def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(base & _MASK))]))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    return _powers(base & _MASK, 1 << max(10, (n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class RunHasher:
    """Hashes of any runs of a token sequence, each in constant time."""

    def __init__(self, tokens: np.ndarray, base: int = _BASE):
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers(base, len(tokens)) if len(tokens) else tokens, out=self.sums[1:])
        self.inverse = powers(pow(base, -1, 1 << 64), len(tokens) + 1)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of width tokens, by its first token."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n] + np.uint64(width))


@dataclass
class Block:
    """Some rows of a text column: their bytes, and where each row begins and ends in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of at most limit bytes, or of one longer row.  Nulls count as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        bounds = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield Block(row + at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
            at = to
        row += len(chunk)


@dataclass
class Words:
    """The words of a block: byte span, hash, and the index of each row's first word."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(block: Block, separators: np.ndarray = SPACES, fold_case: bool = False) -> Words:
    """Cut a block into words: maximal runs of bytes that are no separators, within a row."""
    data, bounds = block.data, block.bounds
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(block.rows + 1, np.int64))
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # two words that meet where rows meet
    edges = np.flatnonzero(edge)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]), kind="stable")
    start, end = edges[::2], edges[1::2]
    values = BYTE_VALUES[_FOLDED] if fold_case else BYTE_VALUES
    key = RunHasher(values[data]).runs(start, end)
    return Words(start, end, key, np.searchsorted(start, bounds))


def batch_of(columns: dict[str, pa.Array | np.ndarray | list], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch with the schema's columns, in its order and types."""
    arrays = []
    for field in schema:
        value = columns[field.name]
        array = value if isinstance(value, pa.Array) else pa.array(value, type=field.type, from_pandas=False)
        arrays.append(array if array.type == field.type else array.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
