"""Which text of a post its votes judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.plans.current import current_table
from qaclust.sources.specs import POST_HISTORY, VOTES
from qaclust.sources.tables import stored_once

FIRST_TEXT, EDITED_TEXT = 2, 5


def vote_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per vote: the revision of the post's text in force on its day, and how many followed."""
    votes = stored_once(current_table(spark, root, VOTES, ["PostId", "VoteTypeId", "CreationDate"]), "votes")
    texts = current_table(spark, root, POST_HISTORY, ["PostHistoryTypeId", "PostId", "CreationDate"]).where(F.col("PostHistoryTypeId").isin(FIRST_TEXT, EDITED_TEXT))
    return in_force(votes, texts).select("Id", "PostId", "VoteTypeId", "revision_id", "revision_day", "revisions_since")


def in_force(votes: DataFrame, revisions: DataFrame) -> DataFrame:
    """Add to votes (PostId, CreationDate, ...) the last revision (Id, PostId, CreationDate) of the post up to that day.

    The answer is the same for all votes on a post and day, so it is found once for each such day: posts and
    days meet in a window, in which a post has at most two rows a day however many votes it draws, and
    the votes then look up their day.  ``votes`` is read twice.
    """
    day = ["PostId", "CreationDate"]
    changed = revisions.where("PostId != -1").groupBy(*day).agg(F.max("Id").alias("last"), F.count(F.lit(1)).alias("n"))
    asked = votes.where("PostId != -1").select(*day, F.lit(None).cast("int").alias("last"), F.lit(0).cast("long").alias("n")).distinct()
    days = changed.unionByName(asked).groupBy(*day).agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    post = Window.partitionBy("PostId")
    until = post.orderBy("CreationDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = days.select(
        *day, F.last("last", ignorenulls=True).over(until).alias("revision_id"),
        F.max(F.when(F.col("last").isNotNull(), F.col("CreationDate"))).over(until).alias("revision_day"),
        (F.sum("n").over(post) - F.sum("n").over(until)).alias("revisions_since"))
    return votes.join(answers, day, "left").withColumn("revisions_since", F.coalesce("revisions_since", F.lit(0)).cast("long"))
