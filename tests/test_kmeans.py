"""k-means on hand-worked cases and against a plain numpy restatement."""

import hashlib

import numpy as np
import pytest

from qaclust.operators import kmeans as km
from qaclust.plans import clustering

EIGHT = [(0, 0), (0, 2), (4, 0), (4, 2), (20, 20), (20, 24), (24, 20), (24, 24)]


def _points(spark, pts):
    rows = [(i + 1, *map(float, p)) for i, p in enumerate(pts)]
    cols = [f"x{j}" for j in range(len(pts[0]))]
    df = spark.createDataFrame(rows, ", ".join(["id int"] + [f"{c} double" for c in cols]))
    return km.prepare_points(df, "id", cols)


def _seeds(pts, ids):
    return [(i, [float(v) for v in pts[i - 1]]) for i in ids]


def test_mean_update_small_case(spark):
    res = km.fit(_points(spark, EIGHT), 2, km.KMeansParams(k=2, iterations=2), seeds=_seeds(EIGHT, [1, 4]))
    start, it0, it1 = res.records
    assert start.centres == [[0.0, 1.0], [5.0, 4.0]]
    assert it0.sizes == [3, 5] and it0.centres == [[4 / 3, 2 / 3], [18.4, 18.0]]
    assert it1.sizes == [4, 4] and it1.centres == [[2.0, 1.0], [22.0, 22.0]]


def test_midpoint_update_small_case(spark):
    params = km.KMeansParams(k=2, iterations=2, update=km.MIDPOINT)
    res = km.fit(_points(spark, EIGHT), 2, params, seeds=_seeds(EIGHT, [1, 4]))
    _, it0, it1 = res.records
    assert it0.sizes == [3, 5] and it0.centres == [[2.0, 0.5], [22.0, 21.375]]
    assert it1.sizes == [4, 4] and it1.centres == [[3.0, 1.25], [23.0, 22.5]]


def test_ties_go_to_lowest_cluster_and_labels_lag(spark):
    pts = _points(spark, EIGHT)
    labels = dict((r["_key"], r["label"]) for r in km.label_points(pts, [[0.0, 1.0], [5.0, 4.0]], 2).collect())
    assert labels[3] == 0 and labels[4] == 1
    final = dict((r["_key"], r["label"]) for r in km.label_points(pts, [[4 / 3, 2 / 3], [18.4, 18.0]], 2).collect())
    assert final[4] == 0


def test_distance_cap(spark):
    pts = _points(spark, [(3000000,)])
    assert km.label_points(pts, [[0.0], [1000000.0]], 1).first()["label"] == 1
    assert km.label_points(pts, [[0.0], [1000000.0]], 1, distance_cap=999999.0).first()["label"] == 0


def test_empty_cluster_and_restarts(spark):
    pts = _points(spark, [(0, 0), (0, 0), (-10, -10)])
    with pytest.raises(km.EmptyClusterError):
        km.fit(pts, 2, km.KMeansParams(k=2, iterations=3), seeds=_seeds([(0, 0), (0, 0)], [1, 2]))
    same = _points(spark, [(5, 5)] * 20)
    with pytest.raises(km.NoValidAttemptError) as e:
        km.fit(same, 2, km.KMeansParams(k=2, iterations=3, max_attempts=3))
    assert [f[0] for f in e.value.failures] == [0, 1, 2]
    with pytest.raises(ValueError):
        km.fit(_points(spark, [(1, 1), (2, 2), (3, 3)]), 2, km.KMeansParams(k=8))


def test_midpoint_fold_tail_is_exact(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(-1_000_000, 1_000_000, size=(3000, 2)).astype(np.float32)
    df = spark.createDataFrame([(i, float(a), float(b), 0) for i, (a, b) in enumerate(vals)],
                               "_key int, _f0 float, _f1 float, label int")
    got = km._midpoint_centres(df, 2, {0: len(vals)}, {0: vals.min(0).tolist()}, {0: vals.max(0).tolist()}, 16)
    c = vals[0].copy()
    for x in vals[1:]:
        c = ((c + x).astype(np.float32) / np.float32(2)).astype(np.float32)
    assert got[0] == [float(v) for v in c]


def test_midpoint_fold_is_exact_when_the_tail_does_not_tell(spark):
    # a long constant tail keeps values a rounding step apart, so the last rows alone can't decide
    vals = np.concatenate([np.linspace(0, 3, 50), np.full(900, 1.0000001)]).astype(np.float32)
    df = spark.createDataFrame([(i, float(a), 3) for i, a in enumerate(vals)], "_key int, _f0 float, label int").repartition(4)
    want = km.midpoint_fold([[float(v)] for v in vals])
    assert km._midpoint_centres(df, 1, {3: len(vals)}, {3: [0.0]}, {3: [3.0]}, 4) == {3: want}
    assert km._folded_apart(df, 1, {3: [0.0]}, {3: [3.0]}) == {3: want}


def test_midpoint_run_sorts_its_points_once(spark, monkeypatch):
    # cluster 1 ends in a long constant tail, so that most ranges of keys need the value carried in
    near = np.random.default_rng(3).integers(0, 50, 6000)
    far = np.concatenate([np.linspace(900, 903, 50), np.full(5950, 900.00006)])
    vals = np.stack([near, far], 1).astype(np.float32).reshape(-1)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, x float").repartition(5)
    sorts, order = [], km.in_key_order
    monkeypatch.setattr(km, "in_key_order", lambda points: sorts.append(1) or order(points))
    params = km.KMeansParams(k=2, iterations=3, update=km.MIDPOINT, offset=False)
    got = km.fit(km.prepare_points(df, "id", ["x"]), 1, params, seeds=[(0, [0.0]), (1, [900.0])])
    assert got.centres == [km.midpoint_fold([[v] for v in vals[c::2]]) for c in (0, 1)]
    assert got.sizes == [6000, 6000] and len(sorts) == 1


def test_state_of_other_points_is_ignored(spark, tmp_path):
    params, state = km.KMeansParams(k=2, iterations=2), str(tmp_path / "state")
    km.fit(_points(spark, EIGHT), 2, params, state)
    moved = [(x + 100, y) for x, y in EIGHT]
    assert km.fit(_points(spark, moved), 2, params, state).centres == km.fit(_points(spark, moved), 2, params).centres


def _numpy_kmeans(ids, feats, k, iterations, seed=42, attempts=1, offset=True, kind=np.float32, start_only=False, attempt=0):
    """(attempt, centres, sizes) of the first attempt without an empty cluster, or its starting centres only."""
    order = lambda a: sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"{seed}:{a}:{ids[i]}".encode()).hexdigest(), ids[i]))
    x = feats.astype(kind).astype(np.float64)
    for a in range(attempt, attempt + attempts):
        pick = order(a)[:k]
        centres = np.array([[x[p][j] + (i + j) * offset for j in range(x.shape[1])] for i, p in enumerate(pick)])
        if start_only:
            return centres
        ok = True
        for _ in range(iterations):
            d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
            lab = d.argmin(axis=1)
            sizes = np.bincount(lab, minlength=k)
            if (sizes == 0).any():
                ok = False
                break
            centres = np.array([x[lab == c].mean(axis=0) for c in range(k)])
        if ok:
            return a, centres, sizes
    return None


def test_flagship_fit_matches_numpy(spark, sf001):
    users = clustering.feature_select(spark, sf001).orderBy("Id").collect()
    ids = [r["Id"] for r in users]
    feats = np.array([[r[c] for c in clustering.FLAGSHIP_FEATURES] for r in users], dtype=np.float64)
    want = _numpy_kmeans(ids, feats, 8, 50)
    got = clustering.fit_users(spark, sf001)
    assert got.attempt == want[0]
    assert got.sizes == [int(s) for s in want[2]]
    np.testing.assert_allclose(np.array(got.centres), want[1], rtol=1e-12)


def test_restart_run_matches_numpy(spark, sf001):
    users = clustering.feature_select(spark, sf001).orderBy("Id").collect()
    ids = [r["Id"] for r in users]
    feats = np.array([[r["UpVotes"], r["DownVotes"]] for r in users], dtype=np.float64)
    want = _numpy_kmeans(ids, feats, 5, 5, attempts=10)
    got = clustering.fit_users(spark, sf001, clustering.RESTART_PARAMS, clustering.RESTART_FEATURES)
    assert got.attempt == want[0]
    assert got.sizes == [int(s) for s in want[2]]


def test_cost_never_rises(spark, sf001):
    rows = clustering.kmeans_cost_trace(spark, sf001).orderBy("iteration").collect()
    costs = [r["cost"] for r in rows]
    assert len(rows) == 50 and rows[0]["moved"] == clustering.feature_select(spark, sf001).count()
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_resume_after_stop_equals_uninterrupted(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")

    class Stop(Exception):
        pass

    def stop_at_7(rec):
        if rec.iteration == 7:
            raise Stop()

    with pytest.raises(Stop):
        clustering.kmeans_resume_after_stop(spark, sf0001, state, on_iteration=stop_at_7)
    resumed = {(r[0], r[1]): (r[2], r[3]) for r in clustering.kmeans_resume_after_stop(spark, sf0001, state).collect()}
    clean = {(r[0], r[1]): (r[2], r[3]) for r in clustering.kmeans_trace(spark, sf0001).collect()}
    assert resumed == clean and len(clean) == 51 * 8


def test_cluster_transitions_cover_users_in_both_deliveries(spark, sf001):
    from qaclust.plans import current

    rows = clustering.cluster_transitions(spark, sf001).collect()
    report = {r["table_name"]: r for r in current.upsert_later_delivery(spark, sf001).collect()}
    assert sum(r["users"] for r in rows) == report["users"]["updated"] + report["users"]["unchanged"]
    assert all(0 <= r["from_cluster"] < 8 and 0 <= r["to_cluster"] < 8 for r in rows)


def test_cluster_transitions_match_brute_force(spark, sf001):
    import brute

    from qaclust.sources.specs import USERS

    raw = [tuple(r) for r in spark.read.parquet(f"{sf001}/users_dump.parquet").collect()]
    acc, _ = brute.ingest_rows(raw, USERS)
    files = {r[0]: r[1].split("/")[-2] for r in raw}
    lines = {r[0]: r[2] for r in raw}
    base, later = {}, {}
    for line_id, row in acc.items():
        if brute.strict_int(brute.attribute(brute.parse_element(brute.clean(lines[line_id])), "Id")) is None:
            continue
        side = base if files[line_id] <= "2024-03-31" else later
        if row[0] not in side or line_id > side[row[0]][0]:
            side[row[0]] = (line_id, row)
    centres = np.array(clustering.model_centres(clustering.trained_model(spark, sf001)))
    cols = [USERS.column_names.index(c) for c in clustering.FLAGSHIP_FEATURES]

    def label(row):
        x = np.array([row[i] for i in cols], dtype=np.float32).astype(np.float64)
        return int(np.sqrt(((x[None, :] - centres) ** 2).sum(axis=1)).argmin())

    want = {}
    for i in set(base) & set(later):
        key = (label(base[i][1]), label(later[i][1]))
        want[key] = want.get(key, 0) + 1
    got = {(r["from_cluster"], r["to_cluster"]): r["users"] for r in clustering.cluster_transitions(spark, sf001).collect()}
    assert got == want
