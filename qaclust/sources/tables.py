"""Where jobs write, and tables that are replaced whole.

Writable locations come from the session: ``spark.checkpoint.dir`` names the
shared folder (HDFS, object store) that every executor can reach.  Nothing
here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and state: ``<spark.checkpoint.dir>/qaclust``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/") + "/qaclust"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder under ``work_dir`` that no earlier run used."""
    return f"{work_dir(spark)}/{name}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is read several times to a folder of its own, so that it is computed once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure, such as a folder that can't be read, is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class VersionedTable:
    """Parquet data replaced whole on every write.

    Each write goes to a new ``data/version=<v>`` folder; only after it has
    committed is ``v`` appended to the small ``_versions`` log.  Readers take
    the latest logged version, so they see either the previous data or the
    new one, never a mix or a half-written folder.  Older versions stay on
    disk for readers still using them.  ``content`` tells what a version was
    made from.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def folder(self, version: str) -> str:
        return f"{self.path}/data/version={version}"

    def commit(self, version: str, content: str = "") -> None:
        (self.spark.createDataFrame([(version, content)], "version string, content string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_versions"))

    def write(self, df: DataFrame, partition_by: list[str] | None = None, content: str = "") -> str:
        version = self.new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.folder(version))
        self.commit(version, content)
        return version

    def versions(self) -> dict[str, str]:
        """The latest version of each content, oldest first."""
        log = read_if_written(self.spark, f"{self.path}/_versions")
        return {} if log is None else {r["content"]: r["version"] for r in log.orderBy("version").collect()}

    def latest_version(self) -> str | None:
        return max(self.versions().values(), default=None)

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version of {self.path}")
        return self.spark.read.parquet(self.folder(version))
