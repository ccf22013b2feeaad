"""Stored ingestion: a stopped and restarted load equals one clean load."""

import pytest
from pyspark.sql import functions as F

from qaclust.plans import loading
from qaclust.sources.specs import ALL_SPECS


class Stop(Exception):
    pass


def _stored(spark, out):
    tables = {s.name: sorted(tuple(r) for r in loading.stored_table(spark, out, s).collect()) for s in ALL_SPECS}
    tables["quarantine"] = sorted(tuple(r) for r in loading.stored_quarantine(spark, out).collect())
    return tables


def test_restart_after_stop_equals_clean_load(spark, sf0001, tmp_path):
    clean_out, restart_out = str(tmp_path / "clean"), str(tmp_path / "restart")
    clean_report = sorted(tuple(r) for r in loading.ingest_dump_full(spark, sf0001, clean_out).collect())

    batches = []

    def stop_after_two(table, files):
        batches.append((table, files))
        if len(batches) == 2:
            raise Stop()

    with pytest.raises(Stop):
        loading.ingest_dump_restart(spark, sf0001, restart_out, on_batch=stop_after_two)
    resumed = []
    report = loading.ingest_dump_restart(spark, sf0001, restart_out, on_batch=lambda t, f: resumed.append(t))
    assert sorted(tuple(r) for r in report.collect()) == clean_report
    assert _stored(spark, restart_out) == _stored(spark, loading.latest_load(spark, clean_out))
    assert {t for t, _ in batches}.isdisjoint(resumed)      # committed dumps were not reloaded


def test_full_load_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "again")
    first = sorted(tuple(r) for r in loading.ingest_dump_full(spark, sf0001, out).collect())
    second = sorted(tuple(r) for r in loading.ingest_dump_full(spark, sf0001, out).collect())
    assert first == second
    for name, lines, envelope, loaded, rejected in first:
        assert lines == envelope + loaded + rejected


def test_one_large_file_has_as_many_writers_as_readers(spark, sf0001, tmp_path):
    root, out = str(tmp_path / "dumps"), str(tmp_path / "out")
    for spec in ALL_SPECS:
        lines = spark.read.parquet(f"{sf0001}/{spec.dump}.parquet").withColumn("file", F.lit(f"{spec.name}/2024-03-31/All-00000.xml"))
        lines.repartition(12).write.parquet(f"{root}/{spec.dump}.parquet")
    report = {r[0]: tuple(r)[1:] for r in loading.load_dumps(spark, root, out).collect()}
    assert report == {r[0]: tuple(r)[1:] for r in loading.load_dumps(spark, sf0001, str(tmp_path / "other")).collect()}
    readers = spark.read.parquet(f"{root}/votes_dump.parquet").rdd.getNumPartitions()
    written = spark.read.parquet(f"{out}/votes").select("_metadata.file_path").distinct().count()
    assert written == readers > 1
