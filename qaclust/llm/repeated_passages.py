"""Remove passages of words that occur earlier in the corpus, with phrase automata.

Passages that may recur are gathered by their anchors (see qaclust.llm.repeats), so one
shard holds every text piece in which a phrase of the shard can occur.  Each shard
confirms which phrases recur, compiles them into an Aho-Corasick automaton over words,
and streams its pieces through it to locate every occurrence.  All occurrences but the
first (least doc_id, then least position) are removed.

Null and empty texts have no words and keep an empty text.  Words are runs of bytes other
than ASCII white space, compared unchanged.  Rows with a missing or repeated
doc_id count as documents of their own.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.repeats import merged, repeated_spans
from qaclust.llm.rows import apart
from qaclust.llm.tokens import RunHasher, blocks, words

PHRASE_WORDS = 20
ANCHOR_WORDS = 6
SPANS = "array<struct<start:long,length:long>>"


def _word_tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in blocks(column):
        found = words(block)
        yield block.first_row, found.key, found.bounds


def _cut_words(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    own = text.split()
    return [b" ".join(own[first:end]) for first, end in spans]


def repeated_phrases(width: int):
    """A function that finds, in a shard's pieces (in document order), the later occurrences of their phrases."""

    def resolve(pieces: pa.Table) -> Iterator[tuple[int, int, int]]:
        number: dict[bytes, int] = {}
        texts = [tuple(number.setdefault(w, len(number)) for w in piece.split()) for piece in pieces["piece"].to_pylist()]
        flat = np.fromiter((w for text in texts for w in text), np.uint64)
        ends = np.cumsum([len(text) for text in texts])
        starts = ends - [len(text) for text in texts]
        at = np.concatenate([np.arange(a, b - width + 1) for a, b in zip(starts, ends, strict=True)])
        _, first, count = np.unique(RunHasher(flat + np.uint64(1)).windows(width)[at], return_index=True, return_counts=True)
        phrases = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        ids = flat.astype(np.int64)
        for k, i in enumerate(at[first[count > 1]].tolist()):
            phrases.add_word(tuple(ids[i : i + width].tolist()), k)
        if not len(phrases):
            return
        phrases.make_automaton()
        seen: set[int] = set()
        for doc, start, text in zip(pieces["doc_id"].to_pylist(), pieces["start"].to_pylist(), texts, strict=True):
            for last, phrase in phrases.iter(text):
                if phrase in seen:
                    yield doc, start + last - width + 1, start + last + 1
                seen.add(phrase)

    return resolve


def _without(digest: bool):
    def finish(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        own = text.split()
        runs, kept, at = merged(spans), [], 0
        for first, end in runs:
            kept += own[at:first]
            at = end
        kept = b" ".join(kept + own[at:])
        spans = [{"start": first, "length": end - first} for first, end in runs]
        return len(own), sum(end - first for first, end in runs), spans, hashlib.sha256(kept).hexdigest() if digest else kept.decode()

    return finish


def remove_repeated_passages(docs: DataFrame, width: int = PHRASE_WORDS, digest: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed, spans (of removed words) and kept: the remaining words joined by one space.

    A word goes if a phrase of `width` words that covers it also starts earlier in the corpus.
    digest: return the SHA-256 of the kept text instead of the text.
    """
    return apart(docs, lambda own: repeated_spans(
        own, width, min(ANCHOR_WORDS, width), _word_tokens, _cut_words, repeated_phrases(width), _without(digest),
        f"n_words long, n_removed long, spans {SPANS}, kept string",
    ))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and the SHA-256 of the rest."""
    out = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"), digest=True)
    return out.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"), F.size("spans").alias("n_spans"))
