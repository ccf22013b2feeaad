"""Stored ingestion: all seven dumps to typed tables, a quarantine and a load report.

Layout under the output folder:

``<name>/source_file=<file>/``           typed rows of one dump file
``quarantine/table_name=<dump>/source_file=<file>/``  its rejected lines
``_progress/``                           one row per committed dump file

Files are processed in batches.  A batch parses its files once (the parse is
persisted and feeds both outputs), writes both tables with dynamic partition
overwrite - only the batch's file partitions are replaced - and then appends
its files to ``_progress``.  A run stopped anywhere is restarted with the
same arguments: committed files are skipped, and a file whose output was
partly written is simply overwritten, so nothing is lost or loaded twice.

Typed rows are written by the tasks that parse them, without a shuffle, so a
dump of one huge file has as many writers as readers.  The few rejected lines
are gathered into files of good size first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.functions.xml import is_envelope
from qaclust.operators import ingest as ing
from qaclust.operators.kmeans import run_id
from qaclust.sources.lines import read_dump_lines
from qaclust.sources.specs import ALL_SPECS, TableSpec
from qaclust.sources.tables import VersionedTable, read_if_written, work_dir

REPORT_SCHEMA = "table_name string, lines bigint, envelope_lines bigint, rows_loaded bigint, rows_rejected bigint"


def _committed(spark: SparkSession, out: str) -> set[tuple[str, str]]:
    progress = read_if_written(spark, f"{out}/_progress")
    rows = [] if progress is None else progress.select("table_name", "file").collect()
    return {(r[0], r[1]) for r in rows}


def _write_batch(spark: SparkSession, lines: DataFrame, spec: TableSpec, files: list[str], out: str) -> None:
    batch = lines.where(F.col("file").isin(files))
    parsed = ing.rejected_text_only(ing.parse(batch, spec)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        typed = parsed.where(F.col("reason").isNull()).select(
            "line_id", *spec.column_names, F.col("file").alias("source_file"))
        (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(f"{out}/{spec.name}"))
        bad = parsed.where(F.col("reason").isNotNull()).select(
            F.lit(spec.dump).alias("table_name"), "line_id", "reason", "value",
            F.col("file").alias("source_file"))
        (bad.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("table_name", "source_file").parquet(f"{out}/quarantine"))
    finally:
        parsed.unpersist()
    spark.createDataFrame([(spec.dump, f) for f in files], "table_name string, file string") \
        .coalesce(1).write.mode("append").parquet(f"{out}/_progress")


def load_dumps(spark: SparkSession, root: str, out: str, resume: bool = True,
               files_per_batch: int = 16, on_batch=None) -> DataFrame:
    """Ingest every dump file under ``root`` into ``out``; returns the load report.

    ``resume=False`` reprocesses every file, replacing its partitions, so a
    rerun never doubles rows.  ``on_batch(table, files)`` is called after each
    committed batch.
    """
    done = _committed(spark, out) if resume else set()
    for spec in ALL_SPECS:
        lines = read_dump_lines(spark, root, spec.dump)
        files = sorted(r[0] for r in lines.select("file").distinct().collect())
        todo = [f for f in files if (spec.dump, f) not in done]
        for start in range(0, len(todo), files_per_batch):
            chunk = todo[start:start + files_per_batch]
            _write_batch(spark, lines, spec, chunk, out)
            if on_batch is not None:
                on_batch(spec.dump, chunk)
    return load_report(spark, root, out)


def stored_table(spark: SparkSession, out: str, spec: TableSpec) -> DataFrame:
    """A stored typed table, without its file partition column."""
    return spark.read.parquet(f"{out}/{spec.name}").select("line_id", *spec.column_names)


def stored_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/quarantine").select("table_name", "line_id", "reason", "value")


def load_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Per dump: lines, envelope lines, rows loaded, rows rejected - checked to add up."""
    rejected = {r[0]: r[1] for r in stored_quarantine(spark, out).groupBy("table_name").count().collect()}
    rows = []
    for spec in ALL_SPECS:
        counts = read_dump_lines(spark, root, spec.dump).agg(
            F.count(F.lit(1)).alias("lines"),
            F.expr(f"count_if({is_envelope('line', spec.root)})").alias("envelope")).first()
        loaded = stored_table(spark, out, spec).count()
        bad = rejected.get(spec.dump, 0)
        if counts["lines"] != counts["envelope"] + loaded + bad:
            raise RuntimeError(f"{spec.name}: {counts['lines']} lines but {counts['envelope']} envelope"
                               f" + {loaded} loaded + {bad} rejected")
        rows.append((spec.name, counts["lines"], counts["envelope"], loaded, bad))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def ingest_dump_full(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All seven dumps to stored typed tables and a quarantine; returns the load report.

    Each run writes a new version under ``out`` and switches to it when complete.
    """
    load = VersionedTable(spark, out or f"{work_dir(spark)}/ingest/{run_id(root)}")
    version = load.new_version()
    report = load_dumps(spark, root, load.folder(version), resume=False)
    load.commit(version)
    return report


def latest_load(spark: SparkSession, out: str) -> str:
    """The folder of the latest complete load under ``out``."""
    load = VersionedTable(spark, out)
    return load.folder(load.latest_version())


def restart_dir(spark: SparkSession, root: str) -> str:
    """The output folder a restartable load of ``root`` reuses across runs."""
    return f"{work_dir(spark)}/ingest-restartable/{run_id(root)}"


def ingest_dump_restart(spark: SparkSession, root: str, out: str | None = None, on_batch=None) -> DataFrame:
    """As ``ingest_dump_full``, resuming a stopped run from its committed files."""
    return load_dumps(spark, root, out or restart_dir(spark, root), resume=True, on_batch=on_batch)

