"""People behind each topic over any span of days, from a stored table of mergeable counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.plans.community import ANSWER, QUESTION, tag_names
from qaclust.plans.current import current_table
from qaclust.sources.specs import COMMENTS, POSTS
from qaclust.sources.tables import stored_once

PRECISION = 14   # log2 of a sketch's cells: a standard error of about 0.8 %


def taking_part(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``tag, user, day``: who asked, answered or commented, for each tag of the question, once a day.

    A user's comments on a post count once a day before they meet the posts, so a busy post stays small.
    ``posts`` is read several times.
    """
    questions = posts.where((F.col("PostTypeId") == QUESTION) & (F.col("Id") != -1)).select(F.col("Id").alias("question"), "OwnerUserId", "CreationDate", "Tags")
    answers = posts.where((F.col("PostTypeId") == ANSWER) & (F.col("ParentID") != -1)).select(F.col("Id").alias("post"), F.col("ParentID").alias("question"), "OwnerUserId", "CreationDate")
    threads = answers.select("post", "question").unionByName(questions.select(F.col("question").alias("post"), "question"))
    said = comments.where("PostId != -1 AND UserId != -1").select(F.col("PostId").alias("post"), F.col("UserId").alias("user"), F.col("CreationDate").alias("day")).distinct()
    people = reduce(DataFrame.unionByName, [
        *(df.select("question", F.col("OwnerUserId").alias("user"), F.col("CreationDate").alias("day")) for df in (questions, answers)),
        said.join(threads, "post").select("question", "user", "day")]).where("user != -1").distinct()
    return people.join(questions.select("question", "Tags"), "question").select(F.explode(tag_names(F.col("Tags"))).alias("tag"), "user", "day")


def daily_sketches(people: DataFrame) -> DataFrame:
    """``tag, day, people``: a distinct-count sketch of the users of each tag and day."""
    return people.groupBy("tag", "day").agg(F.hll_sketch_agg("user", F.lit(PRECISION)).alias("people"))


def participants(sketches: DataFrame, *by: Column | str) -> DataFrame:
    """``tag, <by>, participants``: merge daily sketches, of any days chosen before, by tag and further columns."""
    merged = sketches.groupBy("tag", *by).agg(F.hll_union_agg("people").alias("people"))
    return merged.withColumn("participants", F.hll_sketch_estimate("people").cast("double")).drop("people")


def tag_participants(spark: SparkSession, root: str) -> DataFrame:
    """Users per tag in each month, each year and altogether, all from one stored table of days."""
    posts = stored_once(current_table(spark, root, POSTS, ["PostTypeId", "ParentID", "OwnerUserId", "CreationDate", "Tags"])
                        .where(F.col("PostTypeId").isin(QUESTION, ANSWER)), "participants-posts")
    comments = current_table(spark, root, COMMENTS, ["PostId", "UserId", "CreationDate"])
    days = stored_once(daily_sketches(taking_part(posts, comments)), "tag-days")
    date = F.date_from_unix_date("day")
    periods = F.explode(F.array(F.date_format(date, "yyyy-MM"), F.date_format(date, "yyyy"), F.lit("all")))
    return participants(days.withColumn("period", periods), "period").select("tag", "period", "participants")
