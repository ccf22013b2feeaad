"""Text in force at a vote, against a plain look-up."""

import random

from qaclust.plans import revisions


def test_revision_in_force(spark):
    rng = random.Random(6)
    texts = [(n, rng.choice([-1, 1, 2, 3, 11]), rng.randint(0, 40)) for n in rng.sample(range(1000), 120)]
    votes = [(n, rng.choice([-1, 1, 2, 4, 11, 11, 11]), 2, rng.randint(-2, 42)) for n in range(600)]
    want = set()
    for vote, post, kind, day in votes:
        own = sorted((d, i) for i, p, d in texts if p == post != -1)
        before = [r for r in own if r[0] <= day]
        want.add((vote, post, kind, before[-1][1] if before else None, before[-1][0] if before else None, len(own) - len(before)))
    got = revisions.in_force(spark.createDataFrame(votes, "Id int, PostId int, VoteTypeId int, CreationDate int"),
                             spark.createDataFrame(texts, "Id int, PostId int, CreationDate int"))
    rows = [tuple(r) for r in got.select("Id", "PostId", "VoteTypeId", "revision_id", "revision_day", "revisions_since").collect()]
    assert set(rows) == want and len(rows) == len(votes)


def test_every_vote_has_a_row(spark, odd_dir):
    from qaclust.plans.current import current_table
    from qaclust.sources.specs import VOTES

    got = revisions.vote_revisions(spark, odd_dir)
    assert got.count() == current_table(spark, odd_dir, VOTES, []).count()
    assert got.where("revision_id IS NULL").count() < got.count()
