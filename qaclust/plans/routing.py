"""Bring open questions to the users who can answer them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.plans.community import ANSWER, QUESTION, tag_names
from qaclust.plans.current import current_table
from qaclust.sources.specs import POSTS, USERS
from qaclust.sources.tables import stored_once

PLACES = 5
LEADERS = 20    # users of each tag whose scores tell what a place takes at least
SHARES = 8      # parts that the users of a popular tag are dealt into


def route_open_questions(spark: SparkSession, root: str) -> DataFrame:
    """Per unanswered, unclosed question: the five users with most answers to questions with its tags."""
    posts = stored_once(current_table(spark, root, POSTS, ["PostTypeId", "ParentID", "OwnerUserId", "ClosedDate", "Tags"])
                        .where(F.col("PostTypeId").isin(QUESTION, ANSWER)), "routed-posts")
    questions = posts.where(F.col("PostTypeId") == QUESTION).select("Id", "OwnerUserId", "ClosedDate", F.array_sort(tag_names(F.col("Tags"))).alias("tags"))
    answers = (posts.where((F.col("PostTypeId") == ANSWER) & (F.col("ParentID") != -1))
               .groupBy(F.col("ParentID").alias("Id"), F.col("OwnerUserId").alias("UserId")).agg(F.count(F.lit(1)).alias("n")))
    users = current_table(spark, root, USERS, []).where("Id != -1").select(F.col("Id").alias("UserId"))
    experience = (answers.join(questions.select("Id", "tags"), "Id").select("UserId", "n", F.explode("tags").alias("tag"))
                  .groupBy("tag", "UserId").agg(F.sum("n").alias("n")).join(users, "UserId", "left_semi"))
    unanswered = questions.where("ClosedDate IS NULL").join(answers.select("Id"), "Id", "left_anti")
    return most_experienced(unanswered, experience)


def _level(n: Column) -> Column:
    """The number of binary digits."""
    return F.length(F.bin(n))


def _score() -> Column:
    """A user's sum of experience (known: tag -> n) in the tags of a set."""
    return F.aggregate("tags", F.lit(0).cast("long"), lambda total, tag: total + F.coalesce(F.col("known")[tag], F.lit(0)))


def _best(scores: DataFrame, filled: int) -> DataFrame:
    """The first places of each set of tags (tags, UserId, score), numbered."""
    order = Window.partitionBy("tags").orderBy(F.desc("score"), "UserId")
    return scores.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= filled)


def most_experienced(questions: DataFrame, experience: DataFrame, places: int = PLACES) -> DataFrame:
    """The users with the highest sum of experience (tag, UserId, n) in the tags of each question (Id, OwnerUserId, tags).

    Questions with the same tags have the same experts, but for their owners, so one more place than asked is
    filled for each set of tags.  The leaders of its tags fill a set's places first; the sum in the last place is the
    least that anybody needs.  Whoever reaches it has an equal part of it in one tag or more, so experience meets the
    sets by tag and number of binary digits, and beginners in a popular tag meet few of its sets.  A user brings all
    experience along and is scored on the spot, once for each set: only those who reach the least sum are kept.
    """
    filled = places + 1
    experience = stored_once(experience, "experience")
    users = experience.groupBy("UserId").agg(F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("known"))
    sets = stored_once(questions.select("tags").distinct(), "tag-sets")
    by_tag = sets.select("tags", F.explode("tags").alias("tag"))

    strongest = Window.partitionBy("tag").orderBy(F.desc("n"), "UserId")
    leaders = (experience.withColumn("nth", F.row_number().over(strongest)).where(F.col("nth") <= max(LEADERS, filled))
               .groupBy("UserId").agg(F.collect_list("tag").alias("leads")).join(users, "UserId"))
    led = (leaders.select("*", F.explode("leads").alias("tag")).join(by_tag, "tag")
           .where(F.get(F.array_intersect("tags", "leads"), F.lit(0)) == F.col("tag")).select("tags", "UserId", _score().alias("score")))
    least = _best(led, filled).groupBy("tags").agg(F.coalesce(F.max(F.when(F.col("nth") == filled, F.col("score"))), F.lit(1)).alias("least"))

    part = F.ceil(F.col("least") / F.size("tags"))
    most = experience.groupBy("tag").agg(F.max("n").alias("most"))
    asked = (least.select("tags", "least", part.alias("part"), F.explode("tags").alias("tag")).join(most, "tag").where("part <= most")
             .select("tags", "tag", "least", "part", F.explode(F.sequence(_level(F.col("part")), _level(F.col("most")))).alias("level"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")))
    offered = users.select("UserId", "known", F.explode("known").alias("tag", "n")).select(
        "UserId", "known", "tag", _level(F.col("n")).alias("level"), F.pmod(F.hash("UserId"), F.lit(SHARES)).alias("share"))
    first = F.get(F.filter("tags", lambda tag: F.col("known")[tag] >= F.col("part")), F.lit(0))
    scores = (offered.join(asked, ["tag", "level", "share"]).where((first == F.col("tag")) & (_score() >= F.col("least")))
              .select("tags", "UserId", _score().alias("score")))
    experts = _best(scores, filled).groupBy("tags").agg(F.array_sort(F.collect_list(F.struct("nth", "UserId", "score"))).alias("experts"))
    others = F.slice(F.filter("experts", lambda e: e["UserId"] != F.col("OwnerUserId")), 1, places)
    return questions.join(experts, "tags").select("Id", F.posexplode(others).alias("at", "expert")).select(
        "Id", (F.col("at") + 1).alias("place"), "expert.UserId", "expert.score")
