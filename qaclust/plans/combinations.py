"""Topics that go together more or less often than chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.plans.community import QUESTION, tag_names
from qaclust.plans.current import current_table
from qaclust.sources.specs import POSTS
from qaclust.sources.tables import stored_once

LARGEST = 5
LEAST_QUESTIONS, ONE_IN = 2, 5000


def frequent_sets(tagged: DataFrame) -> DataFrame:
    """``set, n``: sets of up to LARGEST tags that enough of the questions (``tags``, in order) carry together.

    Sets grow by one tag at a time, and only from sets that are frequent themselves: a larger set can't be if one
    within it isn't.  Each question brings its own sets and the tags that may still follow, so it is never looked up again.
    """
    least = max(LEAST_QUESTIONS, -(-tagged.count() // ONE_IN))
    rows, found = tagged.select(F.expr("CAST(array() AS array<string>)").alias("set"), F.col("tags").alias("rest")), []
    for _ in range(LARGEST):
        longer = rows.select("set", "rest", F.posexplode("rest").alias("at", "tag")).select(
            F.array_append("set", F.col("tag")).alias("set"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"))
        grown = stored_once(longer, "tag-sets")
        found.append(stored_once(grown.groupBy("set").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "frequent-tag-sets"))
        rows = grown.where(F.size("rest") > 0).join(found[-1], "set", "left_semi")
    return reduce(DataFrame.unionByName, found)


def combinations(tagged: DataFrame) -> DataFrame:
    """Per frequent set of two tags or more: its size, its questions, and how much that exceeds chance."""
    total = tagged.count()
    sets = stored_once(frequent_sets(tagged), "tag-combinations")
    single = sets.where(F.size("set") == 1).select(F.col("set")[0].alias("tag"), F.col("n").alias("alone"))
    several = sets.where(F.size("set") > 1)
    expected = several.select("set", "n", F.explode("set").alias("tag")).join(single, "tag").groupBy("set", "n").agg(F.product(F.col("alone") / F.lit(total or 1)).alias("chance"))
    return expected.select(F.concat(F.lit("<"), F.array_join("set", "><"), F.lit(">")).alias("tags"), F.size("set").alias("tag_count"),
                           F.col("n").alias("questions"), (F.col("n") / F.lit(total or 1) / F.col("chance")).alias("lift"))


def tag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Sets of tags that questions often carry at once."""
    questions = current_table(spark, root, POSTS, ["PostTypeId", "Tags"]).where(F.col("PostTypeId") == QUESTION)
    tagged = questions.select(F.array_sort(tag_names(F.col("Tags"))).alias("tags")).where(F.size("tags") > 0)
    return combinations(stored_once(tagged, "question-tags"))
