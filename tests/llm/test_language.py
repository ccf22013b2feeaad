"""Language prediction: held-out accuracy, and texts that have no language."""

from __future__ import annotations

from pyspark.sql import functions as F

from qaclust.llm import language


def test_held_out_accuracy(spark, data_dir):
    path = f"{data_dir}/sf0.01/documents.parquet"
    truth = spark.read.parquet(path).select("doc_id", "lang", "text")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id")
    held = got.filter("held_out and lang is not null and lang_pred != 'und' and size(split(text, ' ')) >= 5")
    row = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert row[0] > 0.97 and abs(row[0] - row[1]) < 0.05
    assert got.count() == truth.count()


def test_odd_texts(spark):
    # made-up sentences
    rows = [(i, "the cat sat on the mat " * (i % 5 + 1), "en") for i in range(40)] + [(100 + i, "der hund liegt auf dem teppich " * (i % 5 + 1), "de") for i in range(40)]
    rows += [(200, None, "en"), (201, "", "en"), (202, "123 !?", None), (203, "der teppich", None), (204, "the mat " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, language.train(docs), ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (200, 201, 202, 203, 204)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    unlabelled = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, unlabelled, ["doc_id"]).collect()} == {"und"}
    assert language.identify(docs.limit(0), unlabelled, ["doc_id"]).count() == 0


def test_samples_hold_their_bound_and_every_language(spark, monkeypatch):
    # made-up sentences
    monkeypatch.setattr(language, "LEAST_PER_LANGUAGE", 5)
    without = [(None, f"the cat {i} sat on the mat", "en") for i in range(900)] + [(None, "le chat noir dort", "fr"), (None, "der hund liegt", "de")]
    repeated = [(7, "the cat sat on the mat", "en")] * 900 + [(7, "le chat noir dort", "fr")] * 3
    for rows, want in ((without, 50), (repeated, 2)):
        got = language.sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 50).collect()
        assert len(got) == want and {r["lang"] for r in got} == {r[2] for r in rows}
    tied = language.train(spark.createDataFrame([(i, "same words", lang) for i, lang in enumerate(["aa", "bb"] * 50)], "doc_id long, text string, lang string"))
    named = language.identify(spark.createDataFrame([("same words",)] * 20, "text string"), tied, []).collect()
    assert len({r["lang_pred"] for r in named}) == 1 and named[0]["lang_pred"] in ("aa", "bb")
