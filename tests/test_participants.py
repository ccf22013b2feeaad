"""Users per tag and period against exact counts."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from qaclust.plans import participants
from qaclust.plans.current import current_table
from qaclust.sources.specs import COMMENTS, POSTS


def test_counts_are_within_5_percent_of_exact_ones(spark, sf001):
    posts = {r["Id"]: r for r in current_table(spark, sf001, POSTS, ["PostTypeId", "ParentID", "OwnerUserId", "CreationDate", "Tags"]).collect()}
    thread = {i: i if r["PostTypeId"] == 1 else r["ParentID"] for i, r in posts.items() if r["PostTypeId"] in (1, 2) and i != -1}
    acts = [(thread[i], posts[i]["OwnerUserId"], posts[i]["CreationDate"]) for i in thread]
    acts += [(thread[r["PostId"]], r["UserId"], r["CreationDate"]) for r in current_table(spark, sf001, COMMENTS, ["PostId", "UserId", "CreationDate"]).collect() if r["PostId"] in thread]
    want = defaultdict(set)
    for question, user, day in acts:
        if user != -1 and question in posts and posts[question]["PostTypeId"] == 1:
            when = (date(1970, 1, 1) + timedelta(day)).isoformat()
            for tag in set(posts[question]["Tags"].strip("<>").split("><")) - {""}:
                for period in (when[:7], when[:4], "all"):
                    want[tag, period].add(user)
    got = {(r["tag"], r["period"]): r["participants"] for r in participants.tag_participants(spark, sf001).collect()}
    assert set(got) == set(want) and len(got) > 100
    assert all(abs(got[k] - len(users)) <= 0.05 * len(users) for k, users in want.items())


def test_any_span_of_days(spark):
    rows = [("a", user, day) for day in range(50) for user in range(day, day + 200)]
    days = participants.daily_sketches(spark.createDataFrame(rows, "tag string, user int, day int"))
    span = participants.participants(days.where(F.col("day").between(10, 19))).collect()
    assert len(span) == 1 and abs(span[0]["participants"] - 209) <= 0.05 * 209
