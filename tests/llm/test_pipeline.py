"""The corpus pipeline: what it drops, masks and packs."""

from __future__ import annotations

import corpus_pipeline
from corpus import texts


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    # made-up texts and credentials
    clean = [(i * 10, t, "en", "web", 5) for i, t in texts(5, n=30) if t and len(t.split()) > 5 and len(set(t)) > 5]
    plain = " ".join(f"word{i}" for i in range(40))
    odd = [(90001, None, "en", "web", 0), (90002, "12 34 !!", "en", None, 8), (90003, plain, None, "web", 9), (90004, plain + " last", "en", "web", 9),
           (90005, "Before. What is the tallest mountain of the invented land of Examplia? After.", "en", "web", 9), (90006, "my password=hunter2222 is here", "en", "web", 9)]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = [("q1", "what is the tallest mountain of the invented land of examplia"), ("q2", "word7"), ("q3", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    held, now = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = spark.createDataFrame(stage(spark, now, str(tmp_path)).collect(), docs.schema)
        assert now.columns == docs.columns
        held.append({r.doc_id: r for r in now.collect()})
    assert set(r[0] for r in clean + odd) - set(held[0]) == {90001, 90002}
    assert 90003 in held[1] and 90004 not in held[1]
    assert set(held[1]) - set(held[2]) == {90005}
    assert set(held[3]) == set(held[2]) and held[3][90006].text == "my [secret] is here" and held[3][90006].n_chars == 19
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(held[3])
