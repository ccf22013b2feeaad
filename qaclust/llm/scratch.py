"""Written intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under spark.checkpoint.dir, removed when the session's JVM ends.

    A session on one machine may leave the setting out; a temporary folder then serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = "file://" + tempfile.mkdtemp(prefix="corpus-")
    path = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def stored(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write df as Parquet to the shared folder and read it back: cuts the lineage, survives lost executors."""
    path = shared_folder(df.sparkSession)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame) -> Iterator[DataFrame]:
    """Like stored, but the files go when the block ends."""
    spark = df.sparkSession
    path = shared_folder(spark)
    try:
        df.write.option("compression", "zstd").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def stored_by(df: DataFrame, column: str) -> DataFrame:
    """Like stored, but in buckets of a column, so that later joins on it need not move these rows.

    The files form an external table with a name of its own in the session's catalog.
    """
    spark = df.sparkSession
    name = f"corpus_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("compression", "zstd").option("path", shared_folder(spark))
    writer.bucketBy(partitions(spark), column).saveAsTable(name)
    return spark.table(name)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
