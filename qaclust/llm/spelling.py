"""Group the spelling variants of a corpus: rare words that differ from a common one by a single letter.

Words are runs of Latin letters in lower case, counted over whole texts.  Near words, one inserted, deleted
or replaced letter apart, are found with an index of variable-length grams:

* A bounded dictionary holds the grams that occur often in the vocabulary.  A word has one gram at each
  position: the shortest that is not in the dictionary, up to LONGEST letters.  Common beginnings thus give
  longer, more telling grams.
* Whether a gram ends depends on its own letters only, so a changed letter affects the grams that cover it
  and no others.  Of any two grams that do not overlap, one is therefore left whole, and moved by one
  position at most.  Each word looks up the lists of the two such grams that are rarest, and no more.
* What the two lists hold is verified by edit distance.

Null texts have no words.  Repeated documents count as often as they occur; doc_ids are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.scratch import stored
from qaclust.llm.tokens import SPACES, Block, batch_of, blocks, words

SHORTEST, LONGEST = 2, 4
FREQUENT = 20_000  # a gram is frequent if it has more than one in FREQUENT positions: at most that many of each length
FIRST, LAST = "^", "$"
LEAST_CHARS = LONGEST  # the least that leaves every word two grams apart

_ASCII_LETTERS = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF in UTF-8, and of nothing else
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def letters_only(block: Block) -> Block:
    """The block in lower case, with a space for every byte that belongs to no letter A-Z, a-z or U+00C0 to U+00FF."""
    lead = block.data == _LATIN_LEAD
    inside = _ASCII_LETTERS[block.data] | lead
    inside[1:] |= lead[:-1]
    return Block(block.first_row, np.where(inside, _LOWER[block.data], np.uint8(0x20)), block.bounds)


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans of data as an Arrow string column."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    taken = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(taken))


def count_words(docs: DataFrame, min_chars: int = 1, min_count: int = 1) -> DataFrame:
    """(word, n): the words of at least min_chars letters that occur min_count times or more in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(letters_only, blocks(batch["text"])):
                found = words(block, SPACES)
                leads = np.concatenate([[0], np.cumsum(block.data == _LATIN_LEAD)])
                long = found.end - found.start - (leads[found.end] - leads[found.start]) >= min_chars
                _, first, n = np.unique(found.key[long], return_index=True, return_counts=True)
                if len(n):
                    yield batch_of({"word": _strings(block.data, found.start[long][first], found.end[long][first]), "n": n}, _COUNTS)

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(vocabulary: DataFrame) -> dict[str, int]:
    """The grams of SHORTEST to LONGEST letters that start at more than one in FREQUENT positions, and how often."""
    padded = F.concat(F.lit(FIRST), "word", F.lit(LAST * (LONGEST - 1)))
    starts = F.sequence(F.lit(1), F.char_length("word") + 1)
    grams = F.flatten(F.transform(starts, lambda i: F.array(*[F.substring(F.col("padded"), i, F.lit(n)) for n in range(SHORTEST, LONGEST + 1)])))
    counts = vocabulary.select("word", padded.alias("padded")).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    positions = vocabulary.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") * FREQUENT > positions).collect()}


def grams_of(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each position of the word, from the mark before it to its last letter."""
    padded = FIRST + word + LAST * (LONGEST - 1)
    grams = []
    for at in range(len(word) + 1):
        length = SHORTEST
        while length < LONGEST and padded[at : at + length] in frequent:
            length += 1
        grams.append(padded[at : at + length])
    return grams


def rarest_apart(grams: list[str], frequent: dict[str, int]) -> tuple[int, int]:
    """The positions of two grams without a common letter, so that one edit leaves one of them whole: the rarest two."""
    after = [(0, 0)] * len(grams)
    for at in range(len(grams) - 1, -1, -1):
        own = (frequent.get(grams[at], 0), at)
        after[at] = own if at == len(grams) - 1 else min(own, after[at + 1])
    pairs = ((frequent.get(g, 0) + after[at + len(g)][0], at, after[at + len(g)][1]) for at, g in enumerate(grams) if at + len(g) < len(grams))
    return min(pairs)[1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n): the words of (word, n) that are one letter apart, each pair in both directions.

    Words of fewer than LEAST_CHARS letters take no part and are near none.
    """
    vocabulary = vocabulary.where(F.char_length("word") >= LEAST_CHARS)
    frequent = vocabulary.sparkSession.sparkContext.broadcast(frequent_grams(vocabulary))

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [grams_of(word, frequent.value) for word in batch["word"].to_pylist()]
            probes = [rarest_apart(g, frequent.value) for g in grams]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(grams, pa.list_(pa.string())), pa.array(probes, pa.list_(pa.int32()))],
                                             names=["word", "n", "grams", "probes"])

    cut = stored(vocabulary.select("word", "n").mapInArrow(decompose, "word string, n long, grams array<string>, probes array<int>"))
    lists = cut.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.char_length("word").alias("chars"), F.posexplode("grams").alias("at", "gram"))
    # a word looks for others of its own length, and for those with one letter more, before the gram or after it
    places = F.expr("explode(array(struct(at, chars), struct(at, chars + 1 AS chars), struct(at + 1 AS at, chars + 1 AS chars))) AS place")
    probes = (cut.select("word", "n", "grams", F.char_length("word").alias("chars"), F.explode("probes").alias("at"))
              .select("word", "n", F.col("grams")[F.col("at")].alias("gram"), places).select("word", "n", "gram", "place.*"))
    found = (probes.join(lists, ["gram", "at", "chars"])
             .where((F.char_length("word") < F.col("chars")) | (F.col("word") < F.col("other")))
             .where(F.levenshtein("word", "other", 1) == 1)
             .select("word", "n", "other", "other_n").distinct())
    pairs = stored(found)
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def group_variants(vocabulary: DataFrame, times: int = 5) -> DataFrame:
    """Per word of (word, n): its form, the form's count, the number of near words, and the root of its group.

    The form is the most frequent near word (of equal ones the first in code-point order) if it occurs at least
    `times` as often, else null.  The root is where the forms lead in the end; a word without a form is its own.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    best = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    variants = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    return variants.join(_roots(variants), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(variants: DataFrame) -> DataFrame:
    """(word, root) for words with a form.  Each step doubles the way; as counts multiply along it, few are needed."""
    roots = variants.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the variants among the words of min_chars letters or more that occur min_count times or more in documents."""
    return group_variants(stored(count_words(docs, min_chars, min_count)), times)
