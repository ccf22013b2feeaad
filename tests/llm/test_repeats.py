"""Repeated passages and byte strings against brute force."""

from __future__ import annotations

import hashlib

import pytest

from corpus import frame, texts
from qaclust.llm.repeated_bytes import remove_repeated_bytes
from qaclust.llm.repeated_passages import remove_repeated_passages


def expected(rows, width, split, join):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        own = split((text or "").encode())
        gone = [False] * len(own)
        for i in range(len(own) - width + 1):
            window = tuple(own[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = join([w for w, g in zip(own, gone, strict=True) if not g])
        out[doc] = (len(own), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_equal_brute_force(spark, seed):
    rows = texts(seed)
    got = remove_repeated_passages(frame(spark, rows), digest=True).collect()
    want = expected(rows, 20, bytes.split, b" ".join)
    assert {r.doc_id: (r.n_words, r.n_removed, len(r.spans), r.kept) for r in got} == want
    assert sum(w[1] for w in want.values()) > 100


@pytest.mark.parametrize("seed", [1, 3])
def test_byte_strings_equal_brute_force(spark, seed):
    rows = texts(seed)
    got = remove_repeated_bytes(frame(spark, rows), digest=True).collect()
    want = expected(rows, 100, list, bytes)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept) for r in got} == want


def test_kept_text_and_empty_table(spark):
    # made-up sentence
    line = "one two three four five six"
    docs = frame(spark, [(1, line), (2, "zero " + line + " seven")])
    got = {r.doc_id: r.kept for r in remove_repeated_passages(docs, width=5).collect()}
    assert got == {1: line, 2: "zero seven"}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
