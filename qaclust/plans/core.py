"""How deep each user sits in the network of those who answer each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.plans.community import ANSWER, QUESTION
from qaclust.plans.current import posts_current, users_current
from qaclust.plans.influence import answer_links
from qaclust.sources.tables import stored_once


def cores(partners: DataFrame) -> DataFrame:
    """``a, partners, core`` for a network given as pairs (a, b), each once in both directions.

    A user's core is at most the number of partners, and at most the greatest k for which k partners may have
    core k or more.  Lowering every user to that bound until nobody changes gives the cores.  Partners are counted
    by their bound before they meet in a window, so a user has no more rows there than its own bound.  Joins are
    merges, as the bounds of all users would otherwise pass through the driver in every step.
    """
    bounds = stored_once(partners.groupBy("a").agg(F.count(F.lit(1)).alias("partners")).withColumn("core", F.col("partners")), "core-bounds")
    higher = Window.partitionBy("a").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        own = partners.join(bounds.select("a", F.col("core").alias("own")).hint("merge"), "a").join(bounds.select(F.col("a").alias("b"), F.col("core").alias("other")).hint("merge"), "b")
        levels = own.groupBy("a", F.least("own", "other").alias("level")).agg(F.count(F.lit(1)).alias("n"))
        lower = levels.select("a", F.least("level", F.sum("n").over(higher)).alias("k")).groupBy("a").agg(F.max("k").alias("lower"))
        after = stored_once(bounds.join(lower.hint("merge"), "a").select("a", "partners", F.col("lower").alias("core"), (F.col("lower") < F.col("core")).alias("moved")), "core-bounds")
        bounds = after.drop("moved")
        if after.where("moved").isEmpty():
            return bounds


def answering_core(spark: SparkSession, root: str) -> DataFrame:
    """Per user who answered another or was answered: partners, and the deepest core that holds the user."""
    users = stored_once(users_current(spark, root, []).where("Id != -1").select("Id"), "core-users")
    posts = stored_once(posts_current(spark, root, ["PostTypeId", "ParentID", "OwnerUserId"]).where(F.col("PostTypeId").isin(QUESTION, ANSWER)), "core-posts")
    links = answer_links(posts, users)
    pairs = links.select(F.explode(F.expr("array(struct(asker AS a, answerer AS b), struct(answerer AS a, asker AS b))")).alias("p")).select("p.a", "p.b").distinct()
    return cores(stored_once(pairs, "partners")).select(F.col("a").alias("Id"), F.col("partners").cast("long").alias("partners"), F.col("core").cast("int").alias("core"))
