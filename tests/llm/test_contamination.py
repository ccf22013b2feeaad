"""Benchmark matches against brute force."""

from __future__ import annotations

import random
import re

import pytest

from corpus import frame, texts
from qaclust.llm import contamination
from qaclust.llm.contamination import find_benchmark_text, words_hit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [10**7, 1500])
def test_hits_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    rows = texts(4, n=160)
    pool = [t for _, t in rows if t and len(split(t)) > 30]
    items = [("none", None), ("empty", " .. "), ("word", "changed"), ("short", " ".join(split(pool[0])[3:7]))]
    for i in range(40):
        own = split(rng.choice(pool))
        at = rng.randrange(len(own) - 15)
        items.append((f"q{i}", ", ".join(own[at : at + rng.randint(8, 15)]).upper()))
    items += [items[-1], ("copy", items[-1][1])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = find_benchmark_text(frame(spark, rows), bench).select("doc_id", "n_words", words_hit().alias("hit"), "matches.item_id", "matches").collect()
    want = {}
    for doc, text in rows:
        own, hit, names = split(text), set(), set()
        for name, item in items:
            test = split(item)
            size = min(10, len(test))
            windows = {tuple(test[i : i + size]) for i in range(len(test) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(name)
        want[doc] = (len(own), len(hit), names)
    assert {r.doc_id: (r.n_words, r.hit, set(r.item_id)) for r in got} == want
    assert sum(bool(w[1]) for w in want.values()) > 10
    by_id = {name: split(text) for name, text in items}
    docs = {doc: split(text) for doc, text in rows}
    for r in got:
        for m in r.matches:
            assert docs[r.doc_id][m.start : m.start + m.length] == by_id[m.item_id][m.item_start : m.item_start + m.length]


def test_empty_tables(spark):
    docs = frame(spark, texts(4))
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_text(docs, none).filter("size(matches) > 0").count() == 0
    assert find_benchmark_text(docs.limit(0), none).count() == 0
