"""Announce users who enter a segment or change it, as users lines arrive.

A log keeps the rows of every batch.  Each batch looks up the earlier rows of its own users, so a row may also arrive
that belongs before the latest one: the announcements from there on are then made anew under their numbers, and
replace the earlier ones.  What was announced before is not announced again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def changes_among(rows: DataFrame) -> DataFrame:
    """Entries and changes of rows (Id, delivery, line_id, cluster), numbered for each user from 0."""
    in_order = Window.partitionBy("Id").orderBy("delivery", "line_id", "cluster")
    changed = rows.withColumn("from_cluster", F.lag("cluster").over(in_order)).where("NOT cluster <=> from_cluster")
    number = F.row_number().over(in_order) - 1
    return changed.select("Id", number.alias("change_no"), "line_id", "delivery", "from_cluster", F.col("cluster").alias("to_cluster"))


def announce_changes(labelled: DataFrame, out: str, checkpoint: str):
    """Start the stream that turns labelled rows (Id, delivery, line_id, cluster) into announcements under ``out``.

    A batch replayed after a failure rewrites its own folders, so nothing is announced twice.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        log = batch.sparkSession.read.parquet(f"{out}/rows").where(F.col("batch") <= batch_id)
        own = log.join(log.where(F.col("batch") == batch_id).select("Id").distinct(), "Id", "left_semi")
        told = changes_among(own.where(F.col("batch") < batch_id))
        changes_among(own).exceptAll(told).write.mode("overwrite").parquet(f"{out}/changes/batch={batch_id}")

    return (labelled.select("Id", "delivery", "line_id", "cluster").writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{checkpoint}/changes").trigger(availableNow=True).queryName("segment_changes").start())


def announced(spark: SparkSession, out: str) -> DataFrame:
    """Every entry and change as last announced."""
    rows = spark.read.parquet(f"{out}/changes")
    columns = rows.columns[2:-1]
    return rows.groupBy("Id", "change_no").agg(F.max_by(F.struct(*columns), "batch").alias("last")).select("Id", "change_no", "last.*")
