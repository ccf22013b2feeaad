"""Score documents with a hierarchical Pitman-Yor language model.

Every training token sits in the restaurant of the word before it; the first word of a text and an empty text's
end follow the end token.  New tables take their word from one restaurant for all words, and its new tables from a
spelling model: restaurants for the next byte, one for each context of two bytes, whose parents are those of
one byte, of none, and a uniform choice.  Every table sends one customer to the restaurant above.

Gibbs sweeps draw the numbers of tables anew, given the rest: first those after each word, in buckets of
preceding words and given the words' frequencies, then words in parallel over the vocabulary and spelling restaurants (at most 256**2, whatever the corpus size) in one place.  Predictive probabilities are
averaged over the sweeps after the first ones.  An unseen word counts as just that: its probability is that of
any word outside the vocabulary, so all words seen and this one event sum to one.

A word's probability after another is its probability anywhere times a factor.  Each token stands before exactly one
other, so a text is sent once, as pairs of words in buckets of the preceding word: there the pairs get their factors, and
the preceding words the scores of their own.

Words are known by 64-bit hashes.  The pairs after a word that holds more than a small part of a bucket are dealt by
both words, so that no bucket grows with one word.  At most SPLIT_PARTS such words exist for each bucket; what
all buckets must know of them is small enough for every task.

A null text counts as empty: it is the end token alone.  Rows with a missing or repeated doc_id count as
documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.rows import apart
from qaclust.llm.scratch import partitions, stored, stored_for_now
from qaclust.llm.tokens import Block, Words, blocks, mix, words

DISCOUNT, STRENGTH = 0.6, 10.0
NEXT_DISCOUNT, NEXT_STRENGTH = 0.75, 1.0  # of the restaurants after each word
SPELLING_DISCOUNTS, SPELLING_STRENGTHS = (0.3, 0.5, 0.6), (1.0, 1.0, 1.0)  # by context length
SWEEPS, FIRST_KEPT = 6, 3
SPLIT_PARTS = 4  # a word with this part of a bucket's share of all tokens is split
GATHERED_WORDS = 1 << 22
SPACE = 0x20  # stands before and after a word
END = np.uint64(0)  # the end token's key; its spelling is the empty word

VOCABULARY_SQL = "bucket int, keys binary, counts binary, letters binary, sizes binary"


def tables(customers: np.ndarray, concentration: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw how many tables the customers of each dish share.

    concentration: (strength + discount * tables in the restaurant) * probability of the dish in the parent.
    After the first 16 customers, those of a sixteenth of the number so far are seated at a time.
    """
    drawn = (customers > 0).astype(np.float64)
    seated, open_ = 1, np.flatnonzero(customers > 1)
    while len(open_):
        step = np.minimum(max(1, seated // 16), customers[open_] - seated)
        new = concentration[open_]
        chance = new / (np.maximum(seated - discount * drawn[open_], 1e-9) + new)
        drawn[open_] += rng.binomial(step.astype(np.int64), np.clip(chance, 0, 1))
        seated += max(1, seated // 16)
        open_ = open_[customers[open_] > seated]
    return drawn


@dataclass
class Spelling:
    """Probabilities of the next byte by context: two bytes, one byte, none.

    row: for each context of two bytes, its row in `two`; contexts never seen have that of their last byte.
    """

    row: np.ndarray
    two: np.ndarray
    one: np.ndarray
    none: np.ndarray

    def of(self, cells: np.ndarray) -> np.ndarray:
        """cells: context of two bytes * 256 + next byte."""
        return self.two[self.row[cells >> 8], cells & 255]


@dataclass
class Sample:
    """One draw: the spelling model, and the tables of the word restaurant."""

    spelling: Spelling
    tables: float


def uniform_spelling() -> Spelling:
    same = np.full((256, 256), 1 / 256, np.float32)
    return Spelling(np.arange(1 << 16) & 255, same, same, same[0])


def _seat(total: np.ndarray, above: np.ndarray, depth: int, rng: np.random.Generator) -> np.ndarray:
    """Draw the tables of restaurants (rows) for each byte, given the parents' probabilities."""
    d, s = SPELLING_DISCOUNTS[depth], SPELLING_STRENGTHS[depth]
    row, byte = np.nonzero(total)
    kinds = np.bincount(row, minlength=len(total))
    drawn = np.zeros(total.shape)
    drawn[row, byte] = tables(total[row, byte], (s + d * kinds[row]) * above[row, byte], d, rng)
    return drawn


def _predict(total: np.ndarray, drawn: np.ndarray, above: np.ndarray, depth: int) -> np.ndarray:
    d, s = SPELLING_DISCOUNTS[depth], SPELLING_STRENGTHS[depth]
    return (np.maximum(total - d * drawn, 0) + (s + d * drawn.sum(axis=1, keepdims=True)) * above) / (s + total.sum(axis=1, keepdims=True))


def seat_spelling(cells: np.ndarray, counts: np.ndarray, before: Spelling, rng: np.random.Generator) -> Spelling:
    """Draw the spelling restaurants' tables, given the last probabilities; the new probabilities."""
    context, row = np.unique(cells >> 8, return_inverse=True)
    last = context & 255
    two = np.zeros((len(context), 256))
    two[row, cells & 255] = counts
    two_drawn = _seat(two, before.one[last], 2, rng)
    one = np.zeros((256, 256))
    np.add.at(one, last, two_drawn)
    one_drawn = _seat(one, np.tile(before.none, (256, 1)), 1, rng)
    none = one_drawn.sum(axis=0, keepdims=True)
    uniform = np.full((1, 256), 1 / 256)
    none_chance = _predict(none, _seat(none, uniform, 0, rng), uniform, 0)
    one_chance = _predict(one, one_drawn, none_chance, 1)
    two_chance = _predict(two, two_drawn, one_chance[last], 2)
    rows = len(context) + (np.arange(1 << 16) & 255)
    rows[context] = np.arange(len(context))
    return Spelling(rows, np.concatenate([two_chance, one_chance]).astype(np.float32), one_chance.astype(np.float32), none_chance[0].astype(np.float32))


def mean_spelling(samples: list[Spelling]) -> Spelling:
    """The average of samples of one vocabulary, which have the same contexts."""
    mean = lambda name: np.mean([getattr(s, name) for s in samples], axis=0, dtype=np.float64).astype(np.float32)
    return Spelling(samples[0].row, mean("two"), mean("one"), mean("none"))


def contexts(letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells (context * 256 + byte) of each word's bytes and closing space, and where each word's cells begin."""
    starts = np.cumsum(sizes + 1) - (sizes + 1)
    closed = np.full(len(letters) + len(sizes) + 2, SPACE, np.int64)
    closed[2 + np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
    one, two = closed[1:-1].copy(), closed[:-2].copy()
    one[starts], two[starts] = SPACE, SPACE
    inner = starts[sizes > 0] + 1
    two[inner] = SPACE
    return (two << 16) | (one << 8) | closed[2:], starts


def spelled(spelling: Spelling, letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log probability of each word's spelling."""
    if not len(sizes):
        return np.zeros(0)
    cells, starts = contexts(letters, sizes)
    return np.add.reduceat(np.log(spelling.of(cells), dtype=np.float64), starts)


def _letters(block: Block, own: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some words, ASCII letters in lower case, and the words' sizes."""
    sizes = (own.end - own.start)[at]
    places = np.repeat(own.start[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    letters = block.data[places]
    return np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8), sizes


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    target = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b] : cuts[b + 1]]


def _packed(array: np.ndarray) -> bytes:
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T  # bytes of one rank together compress better
    return pa.compress(len(array).to_bytes(8, "little") + planes.tobytes(), codec="zstd", asbytes=True) + (8 + array.nbytes).to_bytes(8, "little")


def _unpacked(payload: bytes, kind: str) -> np.ndarray:
    raw = pa.decompress(payload[:-8], decompressed_size=int.from_bytes(payload[-8:], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(raw, np.uint8, offset=8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pick(letters: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    starts, own = np.cumsum(sizes) - sizes, sizes[at]
    return letters[np.repeat(starts[at] - (np.cumsum(own) - own), own) + np.arange(own.sum())]


def _vocabulary_row(bucket: int, keys: np.ndarray, counts: np.ndarray, letters: np.ndarray, sizes: np.ndarray) -> tuple:
    return bucket, _packed(keys), _packed(counts.astype("<i8")), _packed(letters), _packed(sizes.astype("<i4"))


_VOCABULARY = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("keys", "counts", "letters", "sizes"))])


def count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """The vocabulary of the texts with counts, one packed row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_vocabulary_row(0, np.array([END]), np.array([batch.num_rows]), np.zeros(0, np.uint8), np.zeros(1, np.int64))]
            parts = []
            for block in blocks(batch["text"]):
                own = words(block, fold_case=True)
                keys, first, counts = np.unique(own.key, return_index=True, return_counts=True)
                parts.append((keys, counts, *_letters(block, own, first)))
            keys, counts, letters, sizes = _merge(parts)
            rows += [_vocabulary_row(b, keys[at], counts[at], _pick(letters, sizes, at), sizes[at]) for b, at in _by_bucket(keys, buckets)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _VOCABULARY, strict=True)], schema=_VOCABULARY)

    def merge(table: pa.Table) -> pa.Table:
        parts = [(_unpacked(k, "<u8"), _unpacked(c, "<i8"), _unpacked(x, "u1"), _unpacked(s, "<i4").astype(np.int64)) for k, c, x, s in zip(*(table[n].to_pylist() for n in _VOCABULARY.names[1:]), strict=True)]
        row = _vocabulary_row(table["bucket"][0].as_py(), *_merge(parts))
        return pa.table([pa.array([c], f.type) for c, f in zip(row, _VOCABULARY, strict=True)], schema=_VOCABULARY)

    return docs.select("text").mapInArrow(count, VOCABULARY_SQL).groupBy("bucket").applyInArrow(merge, VOCABULARY_SQL)


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the counts of equal keys."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.int64)
    keys, counts, letters, sizes = (np.concatenate(c) for c in zip(*parts, strict=True))
    own, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return own, np.bincount(inverse, counts, len(own)).astype(np.int64), _pick(letters, sizes, first), sizes[first]


@dataclass
class Pairs:
    """Pairs of a word and the word before it.

    code: of each pair, place in `before` * len(words) + place in `words`, ascending.
    """

    before: np.ndarray
    words: np.ndarray
    code: np.ndarray

    def packed(self) -> tuple[bytes, bytes, bytes]:
        return _packed(self.before), _packed(self.words), _packed(np.diff(self.code, prepend=0).astype("<i8"))

    @staticmethod
    def unpacked(before: bytes, words: bytes, code: bytes) -> Pairs:
        return Pairs(_unpacked(before, "<u8"), _unpacked(words, "<u8"), np.cumsum(_unpacked(code, "<i8")))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(self.code, max(1, len(self.words)))


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in an ascending array, and where; 0 for the others."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    seen = known[at] == keys
    return seen, np.where(seen, at, 0)


def _values(known: np.ndarray, values: np.ndarray, keys: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    """The value of each key; for keys not known, the other value."""
    seen, at = _find(known, keys)
    return np.where(seen, np.append(values, 0)[at], other)


def _pairs_by_bucket(own: Words, rows: int, split: np.ndarray, buckets: int) -> Iterator[tuple[int, Pairs, np.ndarray]]:
    """The pairs of a block of texts by the bucket of the word before, each as often as it occurs, and their rows.

    split: words whose pairs are dealt by both words.
    """
    key = np.full(len(own.key) + rows, END)
    key[np.arange(len(own.key)) + own.row_of()] = own.key
    row = np.repeat(np.arange(rows), np.diff(own.bounds) + 1)
    keys, word = np.unique(key, return_inverse=True)
    before = np.append(0, word[:-1])  # the end token sorts first, and stands before each text
    order = np.argsort(before * len(keys) + word, kind="stable")
    before, word, row = before[order], word[order], row[order]
    target = (keys % np.uint64(buckets))[before]
    spread = _find(split, keys)[0][before]
    target[spread] = mix(mix(keys[before[spread]]) ^ keys[word[spread]]) % np.uint64(buckets)
    target = target.astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[b] : cuts[b + 1]]
        firsts, first = np.unique(before[at], return_inverse=True)
        seconds, second = np.unique(word[at], return_inverse=True)
        yield int(b), Pairs(keys[firsts], keys[seconds], first * len(seconds) + second), row[at]


def _joined(parts: list[Pairs]) -> Pairs:
    """Pairs under common places, one part after the other: their codes are not in order."""
    before, seconds = (np.unique(np.concatenate([getattr(p, n) for p in parts])) for n in ("before", "words"))
    codes = []
    for p in parts:
        first, second = p.places()
        codes.append(np.searchsorted(before, p.before)[first] * len(seconds) + np.searchsorted(seconds, p.words)[second])
    return Pairs(before, seconds, np.concatenate(codes))


def _gathered_pairs(texts: pa.Array, split: np.ndarray, buckets: int) -> Iterator[tuple[int, Pairs, np.ndarray]]:
    """Like _pairs_by_bucket, for many blocks together, so that each word's key is sent seldom."""
    parts: dict[int, list[tuple[Pairs, np.ndarray]]] = {}
    size = 0

    def joined() -> Iterator[tuple[int, Pairs, np.ndarray]]:
        for b, own in parts.items():
            pairs, row = _joined([p for p, _ in own]), np.concatenate([r for _, r in own])
            order = np.argsort(pairs.code, kind="stable")
            yield b, Pairs(pairs.before, pairs.words, pairs.code[order]), row[order]

    for block in blocks(texts):
        own = words(block, fold_case=True)
        for b, pairs, row in _pairs_by_bucket(own, block.rows, split, buckets):
            parts.setdefault(b, []).append((pairs, row + block.first_row))
        size += len(own.key)
        if size > GATHERED_WORDS:
            yield from joined()
            parts, size = {}, 0
    yield from joined()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _binary(*names: str, numbers: tuple[str, ...] = ("bucket",)) -> tuple[pa.Schema, str]:
    """A schema of int and binary columns, for Arrow and for Spark."""
    fields = [(n, pa.int32()) for n in numbers] + [(n, pa.binary()) for n in names]
    return pa.schema(fields), ", ".join(f"{n} {'int' if kind == pa.int32() else 'binary'}" for n, kind in fields)


_PAIRS, _PAIRS_SQL = _binary("before", "words", "code", "times")
_SEATED, _SEATED_SQL = _binary("before", "words", "code", "times", "drawn", "mean")
_FACTORS, _FACTORS_SQL = _binary("before", "words", "code", "factors", "others")
_ASKED, _ASKED_SQL = _binary("keys", "customers", numbers=("bucket", "home"))
_TOLD, _TOLD_SQL = _binary("keys", "chance", numbers=("home",))
_SEATS, _SEATS_SQL = _binary("keys", "counts", "letters", "sizes", "seats")
_WORDS, _WORDS_SQL = _binary("keys", "counts", "chance")


def count_pairs(docs: DataFrame, split: np.ndarray, buckets: int) -> DataFrame:
    """How often each word follows each other one, one packed row for each bucket of preceding words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b, pairs, _ in _gathered_pairs(batch["text"], split, buckets):
                pairs.code, times = np.unique(pairs.code, return_counts=True)
                yield from _table([(b, *pairs.packed(), _packed(times.astype("<i8")))], _PAIRS).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        pairs = _joined([Pairs.unpacked(*p) for p in zip(*(table[n].to_pylist() for n in ("before", "words", "code")), strict=True)])
        pairs.code, inverse = np.unique(pairs.code, return_inverse=True)
        times = np.bincount(inverse, np.concatenate([_unpacked(t, "<i8") for t in table["times"].to_pylist()]))
        return _table([(table["bucket"][0].as_py(), *pairs.packed(), _packed(times.astype("<i8")))], _PAIRS)

    return docs.select("text").mapInArrow(count, _PAIRS_SQL).groupBy("bucket").applyInArrow(merge, _PAIRS_SQL)


def _asked(pairs: DataFrame, buckets: int, customers: str) -> DataFrame:
    """The words of each bucket of pairs, sent to their own buckets with the sums of a column."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, *packed, own in zip(*(batch[n].to_pylist() for n in ("bucket", "before", "words", "code", customers)), strict=True):
                pairs = Pairs.unpacked(*packed)
                sums = np.bincount(pairs.places()[1], _unpacked(own, "<i8"), len(pairs.words)).astype("<i8")
                yield from _table([(b, home, _packed(pairs.words[at]), _packed(sums[at])) for b, at in _by_bucket(pairs.words, buckets)], _ASKED).combine_chunks().to_batches()

    return pairs.mapInArrow(ask, _ASKED_SQL)


def _told(asked: DataFrame, vocabulary: DataFrame, column: str, kind: str) -> DataFrame:
    """A column of the vocabulary for the words of each bucket of pairs."""

    def tell(asked: pa.Table, vocabulary: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return _TOLD.empty_table()
        known, value = _unpacked(vocabulary["keys"][0].as_py(), "<u8"), _unpacked(vocabulary[column][0].as_py(), kind).astype("<f8")
        return _table([(home, keys, _packed(value[np.searchsorted(known, _unpacked(keys, "<u8"))])) for home, keys in zip(asked["home"].to_pylist(), asked["keys"].to_pylist(), strict=True)], _TOLD)

    return asked.groupBy("bucket").cogroup(vocabulary.select("bucket", "keys", column).groupBy("bucket")).applyInArrow(tell, _TOLD_SQL)


def _by_word(told: pa.Table) -> np.ndarray:
    """What was told of a bucket's words, in the order of their keys."""
    keys, value = (np.concatenate([_unpacked(x, kind) for x in told[n].to_pylist()]) for n, kind in (("keys", "<u8"), ("chance", "<f8")))
    return value[np.argsort(keys)]


def _seat_pairs(told: DataFrame, pairs: DataFrame, split: np.ndarray, buckets: int, tokens: int, seed: int) -> DataFrame:
    """Draw the tables of the restaurants after each word; told: how often each word occurs.

    After a split word, each bucket holds the tables of an equal part of all words, which tell the number of all others.
    """

    def seat(told: pa.Table, pairs: pa.Table) -> pa.Table:
        bucket, *packed, times = (pairs[n][0].as_py() for n in _PAIRS.names)
        own, customers, chance = Pairs.unpacked(*packed), _unpacked(times, "<i8"), _by_word(told) / tokens
        first, second = own.places()
        parts = np.where(_find(split, own.before)[0], buckets, 1)[first]
        rng, drawn, kept = np.random.default_rng((seed, SWEEPS, bucket)), np.ones(len(first)), np.zeros(len(first))
        for sweep in range(SWEEPS):
            inside = drawn + (np.bincount(first, drawn)[first] - drawn) * parts
            drawn = tables(customers, (NEXT_STRENGTH + NEXT_DISCOUNT * inside) * chance[second], NEXT_DISCOUNT, rng)
            kept += drawn if sweep >= FIRST_KEPT else 0
        return _table([(bucket, *packed, times, _packed(drawn.astype("<i8")), _packed((kept / (SWEEPS - FIRST_KEPT)).astype("<f4")))], _SEATED)

    return told.groupBy("home").cogroup(pairs.groupBy("bucket")).applyInArrow(seat, _SEATED_SQL)


def next_factors(first: np.ndarray, customers: np.ndarray, drawn: np.ndarray, chance: np.ndarray,
                 elsewhere: tuple[np.ndarray | int, np.ndarray | int] = (0, 0)) -> tuple[np.ndarray, np.ndarray]:
    """By what a word's probability changes after another: for each pair seen, and for all other words after each word.

    first: the place of each pair's preceding word; drawn: its tables; chance: the second word's probability anywhere;
    elsewhere: customers and tables after each preceding word that are not among these pairs.
    """
    total = NEXT_STRENGTH + np.bincount(first, customers) + elsewhere[0]
    others = (NEXT_STRENGTH + NEXT_DISCOUNT * (np.bincount(first, drawn) + elsewhere[1])) / total
    return others[first] + np.maximum(customers - NEXT_DISCOUNT * drawn, 0) / total[first] / chance, others


@dataclass
class Split:
    """What all buckets know of the words whose pairs are dealt by both words.

    counts: how often each occurs, and so is followed; tables: in the restaurant after it; chance: log10 of its own.
    """

    keys: np.ndarray
    counts: np.ndarray
    tables: np.ndarray
    chance: np.ndarray

    def others(self) -> np.ndarray:
        """log10 of the factor of words never seen after each."""
        return np.log10((NEXT_STRENGTH + NEXT_DISCOUNT * self.tables) / (NEXT_STRENGTH + self.counts))


def _collected(rows: DataFrame, *kinds: type) -> list[np.ndarray]:
    """The columns of a few rows, the first of them keys, in the keys' order."""
    found = sorted((r[0] % (1 << 64), *r[1:]) for r in rows.collect())
    return [np.array([r[i] for r in found], kind) for i, kind in enumerate((np.uint64, *kinds))]


def _tables_after(split: np.ndarray):
    """The tables after each split word in a bucket."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *packed, mean in zip(*(batch[n].to_pylist() for n in ("before", "words", "code", "mean")), strict=True):
                own = Pairs.unpacked(*packed)
                inside = np.bincount(own.places()[0], _unpacked(mean, "<f4"), len(own.before))
                seen = _find(split, own.before)[0]
                yield pa.RecordBatch.from_arrays([pa.array(own.before[seen].view(np.int64)), pa.array(inside[seen])], names=["key", "tables"])

    return add


def _factors(told: DataFrame, seated: DataFrame, split: Split) -> DataFrame:
    """log10 of the factors; told: log10 probability of each word."""

    def divide(told: pa.Table, seated: pa.Table) -> pa.Table:
        bucket, *packed, times, mean = (seated[n][0].as_py() for n in ("bucket", "before", "words", "code", "times", "mean"))
        own, customers, drawn = Pairs.unpacked(*packed), _unpacked(times, "<i8"), _unpacked(mean, "<f4").astype(np.float64)
        first, second = own.places()
        here = np.bincount(first, customers), np.bincount(first, drawn)
        elsewhere = tuple(_values(split.keys, whole, own.before, part) - part for whole, part in zip((split.counts, split.tables), here, strict=True))
        pair, others = next_factors(first, customers, drawn, 10 ** _by_word(told)[second], elsewhere)
        return _table([(bucket, *packed, _packed(np.log10(pair).astype("<f4")), _packed(np.log10(others).astype("<f4")))], _FACTORS)

    return told.groupBy("home").cogroup(seated.groupBy("bucket")).applyInArrow(divide, _FACTORS_SQL)


def _with_seats(asked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The vocabulary with the tables that each word has after all others: its customers in the word restaurant."""

    def add(asked: pa.Table, vocabulary: pa.Table) -> pa.Table:
        row = [vocabulary[n][0].as_py() for n in _VOCABULARY.names]
        known = _unpacked(row[1], "<u8")
        keys, customers = (np.concatenate([_unpacked(x, kind) for x in asked[n].to_pylist()]) for n, kind in (("keys", "<u8"), ("customers", "<i8")))
        return _table([(*row, _packed(np.bincount(np.searchsorted(known, keys), customers, len(known)).astype("<i8")))], _SEATS)

    return asked.groupBy("bucket").cogroup(vocabulary.groupBy("bucket")).applyInArrow(add, _SEATS_SQL)


class LanguageModel:
    """A trained model: totals, and stored tables of words and of the factors of word pairs."""

    def __init__(self, docs: DataFrame, seed: int = 0):
        """Learn from the texts of docs."""
        self.buckets, self.seed = partitions(docs.sparkSession), seed
        with ExitStack() as steps:
            self._learn(docs, lambda df: steps.enter_context(stored_for_now(df)))

    def _learn(self, docs: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> None:
        """kept: stores a table until all is learned."""
        seed = self.seed
        counted = kept(count_words(docs, self.buckets))
        totals = counted.mapInArrow(_totals("counts"), "tokens long, types long").agg(F.sum("tokens"), F.sum("types")).first()
        self.tokens, self.types = totals[0] or 0, totals[1] or 0
        least = self.tokens / self.buckets / SPLIT_PARTS
        split, counts = _collected(counted.mapInArrow(_frequent(least, "counts", "<i8"), "key long, value long"), np.int64)
        with stored_for_now(count_pairs(docs, split, self.buckets)) as pairs:
            told = _told(_asked(pairs, self.buckets, "times"), counted, "counts", "<i8")
            seated = kept(_seat_pairs(told, pairs, split, self.buckets, self.tokens, seed))
        _, after = _collected(seated.mapInArrow(_tables_after(split), "key long, tables double").groupBy("key").agg(F.sum("tables")), np.float64)
        asked = kept(_asked(seated, self.buckets, "drawn"))
        vocabulary = kept(_with_seats(asked, counted))
        customers = vocabulary.mapInArrow(_totals("seats"), "tokens long, types long").agg(F.sum("tokens")).first()[0] or 0
        samples: list[Sample] = []
        state = Sample(uniform_spelling(), float(self.types))
        rng = np.random.default_rng(seed)
        for sweep in range(SWEEPS if self.tokens else 0):
            state = self._sweep(vocabulary, state, sweep, rng)
            if sweep >= FIRST_KEPT:
                samples.append(state)
        samples = samples or [state]
        spelling = mean_spelling([s.spelling for s in samples])
        unseen = max(1e-12, 1 - (vocabulary.mapInArrow(_spelled_mass(spelling), "mass double").agg(F.sum("mass")).first()[0] or 0))
        scorer = Scorer(customers, float(np.mean([s.tables for s in samples])), unseen)
        self.unseen = float(scorer.model(np.zeros(1, np.int64), np.zeros(1), rng)[0])
        self.vocabulary = stored(vocabulary.mapInArrow(_chances(scorer, spelling, seed), _WORDS_SQL))
        _, chance = _collected(self.vocabulary.mapInArrow(_frequent(least, "chance", "<f8"), "key long, value double"), np.float64)
        self.split = Split(split, counts, after, chance)
        self.factors = stored(_factors(_told(asked, self.vocabulary, "chance", "<f8"), seated, self.split))

    def _sweep(self, vocabulary: DataFrame, state: Sample, sweep: int, rng: np.random.Generator) -> Sample:
        shared = vocabulary.sparkSession.sparkContext.broadcast(state)
        seed = self.seed

        def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = shared.value
            for batch in batches:
                for bucket, counts, letters, sizes in zip(*(batch[n].to_pylist() for n in ("bucket", "seats", "letters", "sizes")), strict=True):
                    counts, letters, sizes = _unpacked(counts, "<i8"), _unpacked(letters, "u1"), _unpacked(sizes, "<i4").astype(np.int64)
                    own = np.random.default_rng((seed, sweep, bucket))
                    chance = np.exp(spelled(state.spelling, letters, sizes))
                    drawn = tables(counts, (STRENGTH + DISCOUNT * state.tables) * chance, DISCOUNT, own)
                    cells, _ = contexts(letters, sizes)
                    cell, inverse = np.unique(cells, return_inverse=True)
                    customers = np.bincount(inverse, np.repeat(drawn, sizes + 1), len(cell)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(cell, -1)), pa.array(np.append(customers, int(drawn.sum())))], names=["cell", "customers"])

        rows = vocabulary.mapInArrow(seat, "cell long, customers long").groupBy("cell").agg(F.sum("customers").alias("n")).toPandas()
        total = int(rows.loc[rows["cell"] == -1, "n"].sum())
        rows = rows[rows["cell"] >= 0].sort_values("cell")
        shared.unpersist()
        return Sample(seat_spelling(rows["cell"].to_numpy(), rows["n"].to_numpy(), state.spelling, rng), float(total))


def _totals(column: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [_unpacked(c, "<i8") for c in batch[column].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([int(c.sum()) for c in counts], pa.int64()), pa.array([len(c) for c in counts], pa.int64())], names=["tokens", "types"])

    return add


def _chances(scorer: Scorer, spelling: Spelling, seed: int):
    """log10 probability of each word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, keys, counts, letters, sizes, seats in zip(*(batch[n].to_pylist() for n in _SEATS.names), strict=True):
                chance = spelled(spelling, _unpacked(letters, "u1"), _unpacked(sizes, "<i4").astype(np.int64))
                value = scorer.model(_unpacked(seats, "<i8"), chance, np.random.default_rng((seed, bucket)))
                yield from _table([(bucket, keys, counts, _packed(value))], _WORDS).to_batches()

    return score


def _spelled_mass(spelling: Spelling):
    """The spelling model's probability of all words in the vocabulary."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(_unpacked(x, "u1"), _unpacked(s, "<i4").astype(np.int64)) for x, s in zip(batch["letters"].to_pylist(), batch["sizes"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([float(np.exp(spelled(spelling, *w)).sum()) for w in own], pa.float64())], names=["mass"])

    return add


def _frequent(least: float, column: str, kind: str):
    """A column of the vocabulary for words that occur at least so often."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts, value in zip(*(batch[n].to_pylist() for n in ("keys", "counts", column)), strict=True):
                own = _unpacked(counts, "<i8") >= least
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked(keys, "<u8")[own].view(np.int64)), pa.array(_unpacked(value, kind)[own])], names=["key", "value"])

    return pick


@dataclass
class Scorer:
    """Turns customers and spellings of words into log10 probabilities."""

    customers: int
    tables: float
    unseen: float  # the spelling model's probability of a word outside the vocabulary

    def model(self, counts: np.ndarray, spelling: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Averaged over draws of each word's tables; spelling: log probabilities."""
        new = (STRENGTH + DISCOUNT * self.tables) * np.where(counts > 0, np.exp(spelling), self.unseen)
        draws = [np.maximum(counts - DISCOUNT * tables(counts, new, DISCOUNT, rng), 0) for _ in range(SWEEPS - FIRST_KEPT)]
        return np.log10((np.mean(draws, axis=0) + new) / (self.customers + STRENGTH))


@dataclass
class Estimate:
    """What a word's scores need besides its own count: totals, and the log10 probability of an unseen word."""

    tokens: int
    types: int
    unseen: float

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.types + 1))


_FOLLOWED, _FOLLOWED_SQL = _binary("before", "words", "code", "docs", "row")
_KINDS = {"doc_id": "<i8", "tokens": "<i8", "known": "<i8", "base": "<f8", "model": "<f8"}
_SUMS_SQL = "doc_id long, tokens long, known long, base double, model double"
_PARTS = pa.schema([("home", pa.int32()), *((n, pa.binary()) for n in _KINDS)])
_PARTS_SQL = "home int, doc_id binary, tokens binary, known binary, base binary, model binary"


def _add_up(docs: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """The distinct documents, and the sums of the columns by document."""
    own, inverse = np.unique(docs, return_inverse=True)
    return [own, *(np.bincount(inverse, c, len(own)).astype(c.dtype) for c in columns)]


def _part(home: int, columns: list[np.ndarray]) -> tuple:
    return home, *(_packed(c.astype(kind)) for c, kind in zip(columns, _KINDS.values(), strict=True))


def _parts(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_PARTS)], schema=_PARTS)


def _total(parts: pa.Table) -> pa.Table:
    """The documents' sums over all parts that came to one home."""
    columns = _add_up(*(np.concatenate([_unpacked(x, kind) for x in parts[n].to_pylist()]) for n, kind in _KINDS.items()))
    return pa.table(columns, names=list(_KINDS))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probability of the text) of each document.

    base_score takes add-one estimates of word counts instead of the model.
    """
    return apart(docs, lambda own: _scored(own, model))


def _scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    buckets = model.buckets
    homes = max(1, buckets // 4)  # where the parts of a document's score meet
    estimate = Estimate(model.tokens, model.types, model.unseen)
    split = model.split

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for b, pairs, row in _gathered_pairs(batch["text"], split.keys, buckets):
                yield from _table([(b, *pairs.packed(), _packed(ids), _packed(row.astype("<i4")))], _FOLLOWED).to_batches()

    def meet(texts: pa.Table, learned: pa.Table) -> pa.Table:
        """Score pairs and their preceding words; learned: up to a row of factors and a row of words."""
        if not texts.num_rows:
            return _PARTS.empty_table()
        none = np.zeros(0, np.uint64)
        known, factor, others, keys, counts, chance = Pairs(none, none, np.zeros(0, np.int64)), none, none, none, none, none
        for row in learned.to_pylist():
            if row["code"] is not None:
                known = Pairs.unpacked(row["before"], row["words"], row["code"])
                factor, others = _unpacked(row["factors"], "<f4"), _unpacked(row["others"], "<f4")
            else:
                keys, counts, chance = (_unpacked(row[n], kind) for n, kind in (("keys", "<u8"), ("counts", "<i8"), ("chance", "<f8")))
        scored = []
        for *packed, ids, row in zip(*(texts[n].to_pylist() for n in _FOLLOWED.names[1:]), strict=True):
            own, ids, row = Pairs.unpacked(*packed), _unpacked(ids, "<i8"), _unpacked(row, "<i4")
            count = _values(split.keys, split.counts, own.before, _values(keys, counts, own.before, 0))
            value = _values(split.keys, split.chance, own.before, _values(keys, chance, own.before, estimate.unseen))
            other = _values(split.keys, split.others(), own.before, _values(known.before, others, own.before, 0))
            (seen_first, first), (seen_second, second) = _find(known.before, own.before), _find(known.words, own.words)
            a, b = own.places()
            seen, at = _find(known.code, first[a] * len(known.words) + second[b])
            follows = np.where(seen & seen_first[a] & seen_second[b], np.append(factor, 0)[at], other[a])
            sums = [np.bincount(row, x, len(ids)) for x in (np.ones(len(a)), count[a] > 0, estimate.base(count)[a], value[a] + follows)]
            scored.append([c[sums[0] > 0] for c in (ids, *sums)])
        sums = _add_up(*(np.concatenate(c) for c in zip(*scored, strict=True)))
        return _parts([_part(home, [c[at] for c in sums]) for home, at in _by_bucket(mix(sums[0].view(np.uint64)), homes)])

    learned = model.factors.unionByName(model.vocabulary, allowMissingColumns=True)
    met = docs.mapInArrow(send, _FOLLOWED_SQL).groupBy("bucket").cogroup(learned.groupBy("bucket")).applyInArrow(meet, _PARTS_SQL)
    totals = met.groupBy("home").applyInArrow(_total, _SUMS_SQL)
    return totals.select("doc_id", F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"), F.col("base").alias("base_score"), F.col("model").alias("score"))


def held_out() -> Column:
    """A seventh of the documents, which nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely its text is under the model, beside an add-one estimate."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = LanguageModel(docs.filter(~held_out()))
    scores = score(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
