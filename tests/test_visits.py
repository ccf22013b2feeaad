"""Streamed visits against a plain grouping of each user's latest actions, with rows in any order."""

import random

from qaclust.streaming import visits

SCHEMA = "dump string, Id int, delivery string, line_id long, UserId int, at long"
HOUR = 3_600_000


def plain(rows):
    latest = {}
    for dump, i, *version in rows:
        latest[dump, i] = max(latest.get((dump, i), version), version)
    out = set()
    for user in {v[2] for v in latest.values()} - {-1}:
        times = sorted(v[3] for v in latest.values() if v[2] == user)
        while times:
            n = 1
            while n < len(times) and times[n] - times[n - 1] <= 24 * HOUR:
                n += 1
            out.add((user, times[0], times[n - 1], n))
            times = times[n:]
    return out


def test_visits_equal_a_plain_grouping_after_every_arrival(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice(["posts", "comments"]), rng.randint(1, 60), rng.choice(["2024-03-31", "2024-06-30"]), n,
             rng.choice([-1, 1, 1, 1, 2, 3]), rng.randint(-20, 60) * 12 * HOUR + rng.choice([0, 0, 1])) for n in range(150)]
    rng.shuffle(rows)
    for arrival in range(3):  # each run goes on from the last one's checkpoint
        spark.createDataFrame(rows[arrival * 50:(arrival + 1) * 50], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        visits.group_visits(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        got = [tuple(r) for r in visits.visits_so_far(spark, str(tmp_path / "out")).collect()]
        assert set(got) == plain(rows[:(arrival + 1) * 50]) and len(got) == len(set(got))
