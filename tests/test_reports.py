"""Cluster reports against exact computations, and plan shape of the parse."""

import math

import numpy as np
import pytest

from qaclust.operators import evaluate
from qaclust.plans import flagship

FEATURES = flagship.FLAGSHIP_FEATURES


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    return flagship.cluster_users(spark, sf001).cache()


def _exact_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = {}
    clusters = sorted(set(lab))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = lab == lab[i]
        n_own = own.sum()
        if n_own == 1:
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, lab == c].mean() for c in clusters if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    for c in clusters:
        out[c] = (int((lab == c).sum()), float(s[lab == c].mean()))
    return out


def test_silhouette_within_tolerance(labelled):
    rows = labelled.collect()
    x = np.array([[r[f] for f in FEATURES] for r in rows], dtype=np.float64)
    lab = np.array([r["cluster"] for r in rows])
    exact = _exact_silhouette(x, lab)
    got = {r["cluster"]: (r["size"], r["silhouette"])
           for r in evaluate.silhouette(labelled, "cluster", FEATURES).collect()}
    assert set(got) == set(exact)
    for c, (n, s) in exact.items():
        assert got[c][0] == n
        assert abs(got[c][1] - s) <= 0.02, (c, got[c][1], s)


def test_quantiles_are_values_with_near_ranks(labelled):
    rows = labelled.collect()
    got = evaluate.quantiles(labelled, "cluster", flagship.PROFILE_NAMES).collect()
    for r in got:
        col = next(k for k, v in flagship.PROFILE_NAMES.items() if v == r["feature"])
        values = sorted(u[col] for u in rows if u["cluster"] == r["cluster"])
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, name)


def test_profile_matches_rows(labelled):
    rows = labelled.collect()
    prof = {r["cluster"]: r for r in flagship.evaluate.profile(labelled, "cluster", flagship.PROFILE_NAMES).collect()}
    for c, p in prof.items():
        mine = [u for u in rows if u["cluster"] == c]
        assert p["size"] == len(mine)
        assert p["reputation_max"] == max(u["Reputation"] for u in mine)
        assert p["creation_day_min"] == min(u["CreationDate"] for u in mine)


def test_parse_plan_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    from qaclust.operators import ingest as ing
    from qaclust.sources.lines import read_dump_lines
    from qaclust.sources.specs import USERS

    parsed = ing.parse(read_dump_lines(spark, sf001, USERS.dump), USERS)
    df = ing.accepted(parsed, USERS).select("Id", "Reputation")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("FileScan") == 1


def test_unused_texts_are_neither_decoded_nor_shuffled(spark, sf001):
    from qaclust.plans import clustering

    plan = clustering.feature_select(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Reputation" in plan and "AboutMe" not in plan


def test_flagship_labels_follow_the_centres_before_the_last_update(labelled, spark, sf001):
    from qaclust.plans import clustering

    res = clustering.fit_users(spark, sf001, flagship.FLAGSHIP_RUN)
    centres = np.array(res.records[-2].centres)
    for r in labelled.collect():
        x = np.array([r[f] for f in FEATURES], np.float32).astype(float)
        assert r["attempt"] == res.attempt and r["cluster"] == np.sqrt(((x - centres) ** 2).sum(axis=1)).argmin()


def test_activity_clusters_restart_until_none_is_empty(spark, sf001):
    from qaclust.plans import clustering, current

    rows = clustering.cluster_user_activity(spark, sf001).collect()
    assert sorted(r["cluster"] for r in rows) == list(range(8)) and len({r["attempt"] for r in rows}) == 1
    assert sum(r["size"] for r in rows) == current.users_current(spark, sf001, []).count()


def test_assignment_line_format(spark):
    from pyspark.sql import functions as F

    from qaclust.plans.clustering import format_assignment

    cases = {101: "(3,101.0)", -1: "(3,-1.0)", 12345678: "(3,1.2345678E7)", 16777217: "(3,1.6777216E7)",
             9999999: "(3,9999999.0)", 10000000: "(3,1.0E7)",
             123456792: "(3,1.2345679E8)", -20000000: "(3,-2.0E7)", 0: "(3,0.0)"}
    df = spark.createDataFrame([(v,) for v in cases], "v int")
    got = dict(df.select("v", format_assignment(F.lit(3), [F.col("v")]).alias("l")).collect())
    assert got == cases


def test_flagship_on_odd_tables_labels_every_current_user(spark, odd_dir):
    from qaclust.plans import current

    labelled = flagship.cluster_users(spark, odd_dir)
    ids = [r["Id"] for r in labelled.select("Id").collect()]
    assert len(ids) == len(set(ids)) == current.users_current(spark, odd_dir).count()
    assert labelled.where("cluster < 0 OR cluster > 7").count() == 0
