"""Who answers whom: users ranked by whose questions they answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.plans.community import ANSWER, QUESTION
from qaclust.plans.current import posts_current, users_current
from qaclust.sources.tables import fresh_dir

DAMPING = 0.85


def answer_links(posts: DataFrame, users: DataFrame) -> DataFrame:
    """``asker, answerer, answers``: how often one user answered another's questions.

    Posts without a known owner, answers to one's own question and the system account (-1) don't count.
    """
    questions = posts.where((F.col("PostTypeId") == QUESTION) & (F.col("OwnerUserId") != -1) & (F.col("Id") != -1))
    answers = posts.where((F.col("PostTypeId") == ANSWER) & (F.col("OwnerUserId") != -1))
    links = (answers.select(F.col("ParentID").alias("question"), F.col("OwnerUserId").alias("answerer"))
             .join(questions.select(F.col("Id").alias("question"), F.col("OwnerUserId").alias("asker")), "question")
             .where("asker != answerer").groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("answers")))
    for side in ("asker", "answerer"):
        links = links.join(users.select(F.col("Id").alias(side)), side, "left_semi")
    return links


def influence(links: DataFrame, tolerance: float = 1e-4, steps: int = 4) -> DataFrame:
    """``answerer, weight``: influence of users who answered someone, in units of that of users who never did.

    A user's weight is 1 plus the damped shares of the askers' weights.  What
    users without askers of their own hand out evenly raises everyone alike, so
    it only matters for the scale.  Weights grow from 1 and their total gains at
    most DAMPING times the last gain in each step: the steps end when no
    weight can still grow by more than ``tolerance``.
    """
    spark = links.sparkSession
    base = fresh_dir(spark, "influence")
    asked = links.groupBy("asker").agg(F.sum("answers").alias("all"))
    links.join(asked, "asker").select("asker", "answerer", (F.col("answers") / F.col("all")).alias("share")).write.parquet(f"{base}/shares")
    shares = spark.read.parquet(f"{base}/shares")
    weights = shares.select("answerer").distinct().withColumn("weight", F.lit(1.0))
    total, turn = weights.agg(F.sum("weight")).first()[0] or 0.0, 0
    while True:
        for _ in range(steps):
            asker = weights.select(F.col("answerer").alias("asker"), "weight")
            weights = (shares.join(asker, "asker", "left").groupBy("answerer")
                       .agg((1 + DAMPING * F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight")))
        weights.write.parquet(f"{base}/weights-{turn}")
        weights = spark.read.parquet(f"{base}/weights-{turn}")
        before, total = total, weights.agg(F.sum("weight")).first()[0] or 0.0
        # gains shrink, so the last one is at most the mean of these steps
        if (total - before) / steps * DAMPING / (1 - DAMPING) <= tolerance:
            return weights
        turn += 1


def user_influence(spark: SparkSession, root: str) -> DataFrame:
    """Per current user: influence (all add up to 1) and the number of answers to other users' questions."""
    base = fresh_dir(spark, "influence-input")
    users_current(spark, root, []).where("Id != -1").select("Id").write.parquet(f"{base}/users")
    users = spark.read.parquet(f"{base}/users")
    posts_current(spark, root, ["PostTypeId", "ParentID", "OwnerUserId"]).where(F.col("PostTypeId").isin(QUESTION, ANSWER)).write.parquet(f"{base}/posts")
    answer_links(spark.read.parquet(f"{base}/posts"), users).write.parquet(f"{base}/links")
    links = spark.read.parquet(f"{base}/links")
    weights = influence(links)
    extra = weights.agg(F.sum(F.col("weight") - 1)).first()[0] or 0.0
    total = users.count() + extra
    answers = links.groupBy("answerer").agg(F.sum("answers").alias("answers"))
    found = weights.join(answers, "answerer").withColumnRenamed("answerer", "Id")
    return users.join(found, "Id", "left").select(
        "Id", (F.coalesce("weight", F.lit(1.0)) / F.lit(float(total or 1))).alias("influence"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"))
