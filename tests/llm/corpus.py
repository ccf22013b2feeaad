"""Small made-up documents with repeats, ties, empty, null and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def texts(seed: int = 1, n: int = 60, vocabulary: int = 400) -> list[tuple[int, str | None]]:
    """Documents that share passages, copies and edited copies; ids are not in row order."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7))) for _ in range(vocabulary)]
    prose = lambda k: [rng.choice(words) for _ in range(k)]
    shared = [prose(k) for k in (12, 25, 40, 70)]
    rows: list[tuple[int, str | None]] = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "a " * 90), (7, "a " * 45), (1005, "x" * 350), (1006, "one"), (1007, "one")]
    for i in range(n):
        own = prose(rng.randint(1, 120))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(shared)
        rows.append((i * 3 + 10, rng.choice([" ", "  ", "\n"]).join(own)))
    for i in range(12):
        own = (rng.choice(rows[10:])[1] or "").split(" ")
        if i % 3:
            own[rng.randrange(len(own))] = "changed"
        rows.append((i * 3 + 11, " ".join(own)))
    rng.shuffle(rows)
    return rows


def frame(spark: SparkSession, rows: list[tuple[int, str | None]]) -> DataFrame:
    """The rows as documents, with columns whose names clash with those that operators use."""
    odd = [(i, t, "x", None, 1) for i, t in rows]
    return spark.createDataFrame(odd, "doc_id long, text string, bucket string, start int, rows int").repartition(3)
