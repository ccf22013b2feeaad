"""Language model: exact counts, a proper distribution, and better held-out scores than add-one estimates."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np

from corpus import texts
from qaclust.llm import scoring


def test_counts_and_base_scores_equal_plain_ones(spark, tmp_path):
    rows = texts(8, n=120)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in scoring.language_model_scores(spark, str(tmp_path)).collect()}
    tokens = {doc: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None] for doc, text in rows}
    held = {doc for doc in tokens if zlib.crc32(str(doc).encode()) % 7 == 2}
    count = Counter(w for doc, own in tokens.items() if doc not in held for w in own)
    total = sum(count.values())
    assert set(got) == set(tokens)
    for doc, own in tokens.items():
        r = got[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (doc in held, len(own), sum(w in count for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_held_out_text_is_likelier_than_by_add_one_estimates(spark, data_dir):
    got = scoring.language_model_scores(spark, f"{data_dir}/sf0.01").filter("held_out").selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert got[0] > got[1]


def test_word_order_counts(spark):
    # made-up sentences
    rows = [(i, f"the red fox number{i} sees a small bird") for i in range(60)]
    model = scoring.LanguageModel(spark.createDataFrame(rows, "doc_id long, text string"))
    asked = spark.createDataFrame([(1, "the red fox sees a small bird"), (2, "bird fox small a the sees red"), (3, "fox unknown")], "doc_id long, text string")
    got = {r.doc_id: r for r in scoring.score(asked, model).collect()}
    assert math.isclose(got[1].base_score, got[2].base_score) and got[1].score > got[2].score + 3


def test_scores_do_not_depend_on_how_pairs_are_dealt(spark, monkeypatch):
    docs = spark.createDataFrame(texts(4, n=200), "doc_id long, text string")
    found, split = [], []
    for parts in (1e-9, 30, 1e9):
        monkeypatch.setattr(scoring, "SPLIT_PARTS", parts)
        model = scoring.LanguageModel(docs)
        found.append({r.doc_id: r for r in scoring.score(docs, model).collect()})
        split.append(len(model.split.keys))
    assert split[0] == 0 < split[1] < split[2] == model.types
    for doc, whole in found[0].items():
        for other in found[1:]:
            assert other[doc][1:3] == whole[1:3] and math.isclose(other[doc].base_score, whole.base_score)
            assert math.isclose(other[doc].score, whole.score, rel_tol=0.03, abs_tol=0.5)


def test_probabilities_after_a_word_sum_to_one():
    chance = np.array([0.5, 0.3, 0.2])
    first, second = np.array([0, 0, 1]), np.array([0, 2, 1])
    pair, others = scoring.next_factors(first, np.array([5, 1, 3]), np.array([2.0, 1.0, 1.5]), chance[second])
    factors = np.tile(others[:, None], 3)
    factors[first, second] = pair
    assert np.allclose(factors @ chance, 1)


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    cells = rng.integers(0, 1 << 24, 500)
    cells = np.unique(cells)
    spelling = scoring.seat_spelling(cells, rng.integers(1, 50, len(cells)), scoring.uniform_spelling(), rng)
    chances = spelling.of(np.arange(1 << 24).reshape(-1, 256))
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4) and chances.min() > 0


def test_tables_follow_their_distribution():
    rng = np.random.default_rng(2)
    customers, concentration, discount = 12, 0.7, 0.5
    expected = np.zeros(customers + 1)
    expected[1] = 1
    for seated in range(1, customers):
        chance = concentration / (seated - discount * np.arange(customers + 1) + concentration)
        chance[expected == 0] = 0
        expected = expected * (1 - chance) + np.roll(expected * chance, 1)
    drawn = scoring.tables(np.full(40_000, customers), np.full(40_000, concentration), discount, rng)
    assert np.allclose(np.bincount(drawn.astype(int), minlength=customers + 1) / 40_000, expected, atol=0.02)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert scoring.language_model_scores(spark, str(tmp_path)).count() == 0
