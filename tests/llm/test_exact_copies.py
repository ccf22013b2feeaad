"""Exact copies against plain SQL, and batches that follow one another."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from corpus import frame, texts
from qaclust.llm import exact_copies
from qaclust.llm.exact_copies import DigestIndex

SPACED = [(2000, "one\ttwo"), (2001, "onetwo"), (2002, " o n e\x0b\x0ctwo \r\n"), (2003, "one\xa0two"), (2004, "\x08"), (2005, "one two"), (2006, "漢 字"), (2007, "漢字"), (2008, "y" * 300_000)]


def test_decisions_equal_plain_sql(spark, tmp_path, monkeypatch):
    rows = texts(3) + SPACED
    docs = frame(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    want = sorted(con.execute(exact_copies.SINGLE_BATCH_SQL).fetchall())
    for most in (10_000, 20):
        monkeypatch.setattr(exact_copies, "MOST_LARGE_GROUPS", most)
        got = exact_copies.exact_copies(spark, str(tmp_path))
        assert sorted(map(tuple, got.collect())) == want
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: r[1] for r in want}[2001] == 2002


def answers(result):
    return Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in result.collect())


def test_later_batches_meet_the_index(spark, tmp_path):
    schema = "doc_id long, text string"
    first = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], schema)
    second = spark.createDataFrame([(0, "a   b"), (4, "d"), (5, "d"), (6, "c")], schema)
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    told = answers(index.add(first, "first"))
    assert told == Counter([(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)])
    again = DigestIndex(spark, str(tmp_path / "index"), 4)  # as a later session would open it
    new = answers(again.add(second, "second"))
    assert new == Counter([(0, 1, 1, False), (4, 4, 2, True), (5, 4, 2, False), (6, 3, 1, False)])
    assert again.rows().count() == 3
    assert answers(again.add(first, "first")) == told and answers(again.add(second, "second")) == new
    assert again.rows().count() == 3
    plan = again.rows().groupBy("digest").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # the buckets spare the index a shuffle


@pytest.mark.parametrize("rows, want", [
    ([], Counter()),
    ([(None, "x"), (None, "x"), (7, "x"), (7, "x")], Counter([(7, 7, 4, True), (7, 7, 4, False), (None, 7, 4, False), (None, 7, 4, False)])),
    ([(None, None), (None, "")], Counter([(None, None, 2, True), (None, None, 2, False)])),
])
def test_missing_and_repeated_ids(spark, tmp_path, rows, want):
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    assert answers(index.add(spark.createDataFrame(rows, "doc_id long, text string"), "only")) == want
