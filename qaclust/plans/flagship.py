"""The flagship job and the reports built on its labelled users.

``run_cluster_users`` is the end-to-end job: ingest the users dump, keep one
row per user and cluster five features with k = 8 over 50 iterations with
restarts.  Only after success are rejected lines, the attempt's trace and the
labelled users written, the latter as a table and as text lines
``(cluster,f0,...,f4)`` into a folder that must not exist yet.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.operators import ingest as ing
from qaclust.operators import kmeans as km
from qaclust.operators import evaluate
from qaclust.plans.clustering import (
    DISTANCE_CAP, FLAGSHIP, FLAGSHIP_FEATURES, RESTARTS, format_assignment, labelled_users, points_of,
)
from qaclust.plans.current import latest_rows
from qaclust.sources.lines import line_number, read_dump_lines, read_dump_text
from qaclust.sources.specs import USERS
from qaclust.sources.tables import VersionedTable, fresh_dir, work_dir

FLAGSHIP_RUN = replace(FLAGSHIP, max_attempts=RESTARTS)
REFERENCE_RUN = replace(FLAGSHIP_RUN, update=km.MIDPOINT, distance_cap=DISTANCE_CAP)


@dataclass
class FlagshipRun:
    out: str
    result: km.KMeansResult

    @property
    def labelled_path(self) -> str:
        return f"{self.out}/labelled_users"

    @property
    def text_path(self) -> str:
        return f"{self.out}/assignments"

    @property
    def trace_path(self) -> str:
        return f"{self.out}/trace"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"


def run_cluster_users(spark: SparkSession, root: str, out: str | None = None,
                      params: km.KMeansParams = FLAGSHIP_RUN) -> FlagshipRun:
    """Run the flagship job, writing its outputs under ``out`` (a fresh folder by default)."""
    return cluster_lines(read_dump_lines(spark, root, USERS.dump), out, params)


def cluster_lines(lines: DataFrame, out: str | None = None, params: km.KMeansParams = FLAGSHIP_RUN) -> FlagshipRun:
    """The flagship job on the lines of users dumps."""
    spark = lines.sparkSession
    out = out or fresh_dir(spark, "cluster_users")
    users = latest_rows(lines, USERS, FLAGSHIP_FEATURES).select("Id", "line_id", *FLAGSHIP_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = km.fit(points_of(users, FLAGSHIP_FEATURES), len(FLAGSHIP_FEATURES), params)
        run = FlagshipRun(out, result)
        bad = ing.parse(lines, USERS, columns=[]).where("reason IS NOT NULL")
        bad.select("file", line_number(F.col("line_id")).alias("line_no"), "reason", "value").write.mode("errorifexists").parquet(run.quarantine_path)
        km.trace_frame(spark, result).coalesce(1).write.mode("errorifexists").parquet(run.trace_path)
        # Labels of the last iteration used the centres before its update.
        label_centres = result.records[-2].centres if len(result.records) > 1 else result.centres
        labelled = labelled_users(users, label_centres, result.attempt, cap=params.distance_cap, carry=("line_id",))
        labelled.write.mode("errorifexists").parquet(run.labelled_path)
    finally:
        users.unpersist()
    stored = spark.read.parquet(run.labelled_path)
    stored.select(format_assignment(F.col("cluster"), [F.col(c) for c in FLAGSHIP_FEATURES]).alias("value")) \
        .write.mode("errorifexists").text(run.text_path)
    return run


def cluster_users(spark: SparkSession, root: str) -> DataFrame:
    """Labelled users of the flagship run: Id, attempt, cluster and the five features."""
    run = run_cluster_users(spark, root)
    return spark.read.parquet(run.labelled_path).drop("line_id")


def cluster_xml_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The flagship job on a folder of users .xml files: each user's cluster, and the file and line it comes from.

    Among versions of a user the later date folder wins, then the greater path, then the later line.
    """
    lines = read_dump_text(spark, folder)
    run = cluster_lines(lines, out)
    labelled = spark.read.parquet(run.labelled_path)
    return labelled.join(lines.select("line_id", "file"), "line_id").select(
        "Id", "attempt", "cluster", "file", line_number(F.col("line_id")).alias("line_no"))


def assignments_text_sink(spark: SparkSession, root: str) -> DataFrame:
    """The flagship's labelled-output text files, read back: one line per user."""
    run = run_cluster_users(spark, root)
    return spark.read.text(run.text_path).select(F.col("value").alias("line"))


def export_labelled_users(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Store the labelled users partitioned by cluster, replacing the table whole; read it back."""
    run = run_cluster_users(spark, root)
    table = VersionedTable(spark, table_path or f"{work_dir(spark)}/labelled_users/{km.run_id(root)}")
    table.write(spark.read.parquet(run.labelled_path), partition_by=["cluster"])
    return table.read().select("Id", "attempt", "cluster", *FLAGSHIP_FEATURES)


def cluster_users_reference_mode(spark: SparkSession, root: str) -> DataFrame:
    """The flagship in compatibility mode: distance cap, midpoint fold, 32-bit float centres."""
    run = run_cluster_users(spark, root, params=REFERENCE_RUN)
    res = run.result
    rows = [(res.attempt, c, [float(v) for v in centre], int(res.sizes[c]))
            for c, centre in enumerate(res.centres)]
    return spark.createDataFrame(rows, "attempt int, cluster int, centre array<float>, size bigint")


PROFILE_NAMES = {"Reputation": "reputation", "UpVotes": "upvotes", "DownVotes": "downvotes",
                 "CreationDate": "creation_day", "LastAccessDate": "last_access_day"}


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    """As ``cluster_users``, from a stored table that is made anew only when the users lines have changed."""
    lines = km.digest(read_dump_lines(spark, root, USERS.dump))
    table = VersionedTable(spark, f"{work_dir(spark)}/flagship_labels/{km.run_id(root, FLAGSHIP_RUN.__dict__)}")
    version = table.versions().get(lines) or table.write(cluster_users(spark, root), content=lines)
    return table.read(version)


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per flagship cluster: size and each feature's minimum, maximum and mean."""
    return evaluate.profile(stored_labels(spark, root), "cluster", PROFILE_NAMES)


def cluster_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each feature within each flagship cluster."""
    return evaluate.quantiles(stored_labels(spark, root), "cluster", PROFILE_NAMES)


def cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette per flagship cluster, from a bounded summary of each cluster."""
    return evaluate.silhouette(stored_labels(spark, root), "cluster", FLAGSHIP_FEATURES)
