"""Variants of the clustering job, each against a numpy restatement over the same rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from qaclust.operators import kmeans as km
from qaclust.plans import clustering, current, flagship
from test_kmeans import _numpy_kmeans


@pytest.fixture(scope="module")
def users(spark, sf001):
    return current.users_current(spark, sf001, [*clustering.FLAGSHIP_FEATURES, "Views"]).orderBy("Id").toPandas()


def _start(users):
    """Ids, 32-bit features and starting centres of the flagship."""
    x = users[clustering.FLAGSHIP_FEATURES].to_numpy(np.float32).astype(np.float64)
    return x, _numpy_kmeans(users["Id"].tolist(), x, 8, 0, start_only=True)


def _distances(x, centres):
    return np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))


def test_starting_labels_sizes_and_distances(spark, sf001, users):
    x, centres = _start(users)
    want = _distances(x, centres)
    row = {u: i for i, u in enumerate(users["Id"])}
    got = clustering.centre_distances(spark, sf001).toPandas()
    assert len(got) == want.size
    np.testing.assert_allclose(got["distance"], want[got["Id"].map(row), got["cluster"]], rtol=1e-12)
    sizes = {r["cluster"]: r["size"] for r in clustering.cluster_sizes(spark, sf001).collect()}
    assert sizes == dict(enumerate(np.bincount(want.argmin(axis=1), minlength=8)))
    vectors = {r["Id"]: r["features"] for r in clustering.feature_vector(spark, sf001).collect()}
    assert vectors == {u: x[i].tolist() for u, i in row.items()}


def test_two_features(spark, sf001, users):
    _, want, _ = _numpy_kmeans(users["Id"].tolist(), users[["Reputation", "Views"]].to_numpy(), 4, 50)
    got = clustering.cluster_users_2d(spark, sf001).orderBy("cluster").collect()
    np.testing.assert_allclose([r["centre"] for r in got], want, rtol=1e-12)


def test_questions(spark, sf001):
    posts = current.posts_current(spark, sf001, ["PostTypeId", *clustering.POST_FEATURES]).where("PostTypeId = 1").toPandas()
    fitted = _numpy_kmeans(posts["Id"].tolist(), posts[clustering.POST_FEATURES].to_numpy(), 8, 50)
    if fitted is None:
        with pytest.raises(km.EmptyClusterError):
            clustering.cluster_posts(spark, sf001)
        return
    got = clustering.cluster_posts(spark, sf001).orderBy("cluster").collect()
    np.testing.assert_allclose([r["centre"] for r in got], fitted[1], rtol=1e-12)
    assert [r["size"] for r in got] == fitted[2].tolist()


def test_standardized_features(spark, sf001, users):
    x = users[clustering.FLAGSHIP_FEATURES].to_numpy(np.float64)
    scaled = (x - x.mean(axis=0)) / x.std(axis=0)
    fitted = _numpy_kmeans(users["Id"].tolist(), scaled, 8, 50, offset=False, kind=np.float64)
    got = clustering.cluster_users_standardized(spark, sf001).orderBy("cluster").collect()
    np.testing.assert_allclose([r["centre"] for r in got], fitted[1], rtol=1e-6, atol=1e-9)
    assert [r["size"] for r in got] == fitted[2].tolist()


def test_costs_by_number_of_clusters(spark, sf001, users):
    x = users[clustering.FLAGSHIP_FEATURES].to_numpy(np.float32).astype(np.float64)
    got = {r["k"]: r for r in clustering.kmeans_k_sweep(spark, sf001, ks=(2, 5)).collect()}
    for k in (2, 5):
        attempt, centres, _ = _numpy_kmeans(users["Id"].tolist(), x, k, 20, attempts=10)
        assert got[k]["attempt"] == attempt
        assert got[k]["cost"] == pytest.approx((_distances(x, centres).min(axis=1) ** 2).sum(), rel=1e-9)


def test_sampled_fit_groups_users_about_as_closely(spark, sf001, users):
    got = clustering.kmeans_sampled_fit(spark, sf001).toPandas().set_index("Id")["cluster"]
    assert sorted(got.index) == users["Id"].tolist()
    x = users[clustering.FLAGSHIP_FEATURES].to_numpy(np.float64)
    _, centres, _ = _numpy_kmeans(users["Id"].tolist(), x, 8, 50, attempts=10)

    def spread(labels):
        """Distance to the cluster's median, without the farthest hundredth: a sample can miss lone outliers."""
        medians = np.array([np.median(x[labels == c], axis=0) if (labels == c).any() else x[0] for c in range(8)])
        return np.sort(np.linalg.norm(x - medians[labels], axis=1))[: len(x) * 99 // 100].mean()

    one = np.zeros(len(x), np.int64)
    full, sampled = spread(_distances(x, centres).argmin(axis=1)), spread(got.loc[users["Id"]].to_numpy())
    assert sampled < 1.5 * full and sampled < 0.5 * spread(one)


def test_capped_midpoint_run(spark, sf0001):
    users = current.users_current(spark, sf0001, clustering.FLAGSHIP_FEATURES).orderBy("Id").toPandas()
    x = users[clustering.FLAGSHIP_FEATURES].to_numpy(np.float32)
    for attempt in range(10):
        centres = _numpy_kmeans(users["Id"].tolist(), x, 8, 0, start_only=True, attempt=attempt).astype(np.float32)
        for _ in range(50):
            distance = _distances(x.astype(np.float64), centres.astype(np.float64))
            labels = np.where(distance.min(axis=1) < 999999, distance.argmin(axis=1), 0)
            sizes = np.bincount(labels, minlength=8)
            if not sizes.all():
                break
            for c in range(8):
                members = x[labels == c]
                centres[c] = members[0]
                for member in members[1:]:
                    centres[c] = (centres[c] + member) / np.float32(2)
        else:
            break
    else:
        with pytest.raises(km.NoValidAttemptError):
            flagship.cluster_users_reference_mode(spark, sf0001)
        return
    got = flagship.cluster_users_reference_mode(spark, sf0001).orderBy("cluster").collect()
    assert [(r["attempt"], r["size"]) for r in got] == [(attempt, n) for n in sizes]
    assert [r["centre"] for r in got] == centres.astype(np.float64).tolist()


def test_text_and_table_exports_hold_the_same_users(spark, sf0001, tmp_path):
    path = str(tmp_path / "table")
    flagship.export_labelled_users(spark, sf0001, path)
    table = flagship.export_labelled_users(spark, sf0001, path).collect()  # the second run replaces the first
    lines = [r["line"] for r in flagship.assignments_text_sink(spark, sf0001).collect()]
    parsed = [re.fullmatch(r"\((\d+),(.*)\)", line).groups() for line in lines]
    assert sorted((int(c), *(float(v) for v in f.split(","))) for c, f in parsed) == sorted(
        (r["cluster"], *(float(np.float32(r[c])) for c in clustering.FLAGSHIP_FEATURES)) for r in table)
    assert len({r["Id"] for r in table}) == len(table) > 0
