"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from qaclust.llm import spelling

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts: list[str | None], min_chars: int, min_count: int, times: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in WORD.findall((t or "").translate(LOWER)))
    known = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}

    def form(w: str) -> str | None:
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        return best if best and known[best] >= times * known[w] else None

    def root(w: str) -> str:
        return root(form(w)) if form(w) else w

    return {(w, form(w), root(w), n, len(near[w]), known.get(form(w))) for w, n in known.items()}


def made_up_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    stems = ["".join(rng.choice(["ba", "na", "tion", "é", "ÿ", "s", "tt"]) for _ in range(rng.randint(2, 5))) for _ in range(25)]
    out: list[str | None] = [None, "", "123 ×÷ß 漢字", "a" * 3000, "Banana BANANA banana ÉCOLE école"]
    for _ in range(n):
        own = []
        for _ in range(rng.randint(1, 60)):
            word = stems[int(25 * rng.random() ** 3)]
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "x", "é", "n"]) + word[at + rng.randint(0, 1) :]
            own.append(rng.choice([word, word.upper(), word + "1"]))
        out.append(rng.choice([" ", "-", "\n"]).join(own))
    return out


@pytest.mark.parametrize("min_chars, min_count, times, frequent", [(4, 1, 2, 20_000), (6, 2, 5, 20_000), (4, 1, 2, 50)])
def test_groups_equal_a_comparison_of_all_words(spark, monkeypatch, min_chars, min_count, times, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    texts = made_up_texts(min_chars, 80)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, min_chars, min_count, times).collect()]
    want = plain(texts, min_chars, min_count, times)
    assert set(got) == want and len(got) == len(want) > 20
    assert any(form and root != form for _, form, root, *_ in want) or times > 2


def test_words_too_short_for_the_index_are_near_none(spark):
    words = spark.createDataFrame([("abc", 50), ("abd", 1), ("abcd", 100), ("abcde", 2)], "word string, n long")
    got = {r["word"]: (r["form"], r["n_near"]) for r in spelling.group_variants(words).collect()}
    assert got == {"abc": (None, 0), "abd": (None, 0), "abcd": (None, 1), "abcde": ("abcd", 1)}


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
