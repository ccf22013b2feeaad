"""Group users' actions into visits as they arrive, in any order.

Two logs grow with the batches.  The first holds the versions of each row of a dump; what a new version changes, an
action that counts from now on or one that counts no longer, goes to the second.  Each batch groups the actions of the
users it touches, and only the visits that differ from before are given out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.functions.casts import MILLIS_PER_DAY

LONGEST_PAUSE = MILLIS_PER_DAY


def visits_among(actions: DataFrame) -> DataFrame:
    """``UserId, start_ms, end_ms, actions`` of changes (UserId, at, n), which sum up to how many actions each instant has."""
    counted = actions.groupBy("UserId", "at").agg(F.sum("n").alias("n")).where("n > 0")
    by_time = Window.partitionBy("UserId").orderBy("at")
    begins = F.coalesce(F.col("at") - F.lag("at").over(by_time) > LONGEST_PAUSE, F.lit(True))
    numbered = counted.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(by_time))
    return numbered.groupBy("UserId", "visit").agg(F.min("at").alias("start_ms"), F.max("at").alias("end_ms"), F.sum("n").alias("actions")).drop("visit")


def changed_actions(versions: DataFrame, batch_id: int) -> DataFrame:
    """``UserId, at, n``: what the versions of a batch add to the actions (1) and take from them (-1)."""
    touched = versions.where(F.col("batch") == batch_id).select("dump", "Id").distinct()
    version = F.struct("delivery", "line_id", "UserId", "at")
    rows = versions.join(touched, ["dump", "Id"], "left_semi").groupBy("dump", "Id").agg(
        F.max(version).alias("new"), F.max(F.when(F.col("batch") < batch_id, version)).alias("old"))
    ends = rows.select(F.explode(F.array(F.struct("new.UserId", "new.at", F.lit(1).alias("n")), F.struct("old.UserId", "old.at", F.lit(-1).alias("n")))).alias("c"))
    return ends.select("c.*").where("UserId != -1").groupBy("UserId", "at").agg(F.sum("n").alias("n")).where("n != 0")


def changed_visits(actions: DataFrame, batch_id: int) -> DataFrame:
    """The visits that the actions of a batch change; 0 actions mark a start at which no visit begins any more."""
    touched = actions.where(F.col("batch") == batch_id).select("UserId").distinct()
    own = actions.join(touched, "UserId", "left_semi")
    before = visits_among(own.where(F.col("batch") < batch_id)).select("UserId", "start_ms", F.struct("end_ms", "actions").alias("before"))
    after = visits_among(own).select("UserId", "start_ms", F.struct("end_ms", "actions").alias("after"))
    changed = after.join(before, ["UserId", "start_ms"], "full").where("NOT after <=> before")
    return changed.select("UserId", "start_ms", F.coalesce("after.end_ms", "before.end_ms").alias("end_ms"), F.coalesce("after.actions", F.lit(0)).alias("actions"))


def group_visits(versions: DataFrame, out: str, checkpoint: str):
    """Start the stream that turns rows (dump, Id, delivery, line_id, UserId, at) into visits under ``out``.

    UserId -1 stands for a row that is no action.  A batch replayed after a failure rewrites its own folders.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        def logged(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
            return batch.sparkSession.read.parquet(f"{out}/{name}").where(F.col("batch") <= batch_id)

        actions = logged(changed_actions(logged(batch, "versions"), batch_id), "actions")
        logged(changed_visits(actions, batch_id), "visits")

    return (versions.writeStream.foreachBatch(store).option("checkpointLocation", f"{checkpoint}/visits")
            .trigger(availableNow=True).queryName("user_visits").start())


def visits_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Every visit as last given out."""
    last = spark.read.parquet(f"{out}/visits").groupBy("UserId", "start_ms").agg(F.max_by(F.struct("end_ms", "actions"), "batch").alias("last"))
    return last.select("UserId", "start_ms", "last.*").where("actions > 0")
