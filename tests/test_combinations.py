"""Tag combinations against counting every set."""

import math
import random
from collections import Counter
from itertools import combinations as subsets

from qaclust.plans import combinations


def test_sets_equal_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(combinations, "ONE_IN", 60)
    rng = random.Random(3)
    names = ["c", "c++", "c#", "java", "été", "漢字", "\U0001d49c", "ａ", "sql", "x-y"]
    rows = [sorted(set(rng.choices(names, range(1, 11), k=rng.randint(1, 9)))) for _ in range(300)]
    count = Counter(s for r in rows for k in range(1, 6) for s in subsets(r, k))
    want = {"".join(f"<{t}>" for t in s): (len(s), n, n / 300 / math.prod(count[t,] / 300 for t in s)) for s, n in count.items() if len(s) > 1 and n >= 5}
    got = {r["tags"]: (r["tag_count"], r["questions"], r["lift"]) for r in combinations.combinations(spark.createDataFrame([(r,) for r in rows], "tags array<string>")).collect()}
    assert set(got) == set(want) and len(got) > 50
    assert all(got[t][:2] == want[t][:2] and math.isclose(got[t][2], want[t][2]) for t in want)


def test_no_questions(spark):
    assert combinations.combinations(spark.createDataFrame([], "tags array<string>")).collect() == []
