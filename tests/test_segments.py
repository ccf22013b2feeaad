"""Announced segment changes against a plain walk through each user's rows, in order and out of order."""

import random
from itertools import groupby

import pytest

from qaclust.streaming import segments

SCHEMA = "Id int, delivery string, line_id long, cluster int"


def plain(rows):
    out = set()
    for user, own in groupby(sorted(rows), key=lambda r: r[0]):
        before, number = None, 0
        for _, delivery, line_id, cluster in own:
            if cluster != before:
                out.add((user, number, line_id, delivery, before, cluster))
                before, number = cluster, number + 1
    return out


@pytest.mark.parametrize("in_order", [True, False])
def test_changes_equal_a_plain_walk(spark, tmp_path, in_order):
    rng = random.Random(5)
    rows = [(rng.randint(-1, 12), rng.choice(["2024-03-31", "2024-06-30"]), n, rng.choice([0, 0, 0, 1, 2])) for n in range(150)]
    rows.sort(key=(lambda r: r[1:3]) if in_order else lambda r: rng.random())
    announced = []
    for arrival in range(3):  # each run goes on from the last one's checkpoint
        spark.createDataFrame(rows[arrival * 50:(arrival + 1) * 50], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "in"))
        segments.announce_changes(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
        got = [tuple(r) for r in segments.announced(spark, str(tmp_path / "out")).collect()]
        assert set(got) == plain(rows[:(arrival + 1) * 50]) and len(got) == len(set(got))
        announced.append(spark.read.parquet(str(tmp_path / "out" / "changes")).count())
    if in_order:
        assert announced[-1] == len(got)  # nothing was announced twice
