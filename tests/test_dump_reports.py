"""Reports over the dumps, against plain-Python restatements."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from qaclust.operators import kmeans as km
from qaclust.plans import current, flagship, ingestion
from qaclust.sources.specs import ALL_SPECS, BADGES, COMMENTS, POSTS, USERS, VOTES


def _lines(spark, root, spec):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{spec.dump}.parquet").select("line_id", "file", "line").collect()]


def _elements(spark, root, spec):
    """(line_id, attributes) of the well-formed row lines."""
    values = ((i, brute.clean(line)) for i, _, line in _lines(spark, root, spec))
    parsed = ((i, brute.parse_element(v)) for i, v in values if not brute.is_envelope(v, spec.root))
    return [(i, attrs) for i, attrs in parsed if attrs is not None]


def _latest(spark, root, spec):
    """{Id: row as a dict}: the latest delivery's row, then the largest line_id."""
    rows = _lines(spark, root, spec)
    accepted, _ = brute.ingest_rows(rows, spec)
    delivery = {i: file.split("/")[-2] for i, file, _ in rows}
    best = {}
    for i, attrs in _elements(spark, root, spec):
        key = brute.strict_int(brute.attribute(attrs, "Id"))
        if i in accepted and key is not None:
            best[key] = max(best.get(key, ("", -1)), (delivery[i], i))
    return {key: dict(zip(spec.column_names, accepted[i])) for key, (_, i) in best.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_attributes_against_declared_columns(spark, data_dir, which):
    root, want = f"{data_dir}/{which}", {}
    for spec in ALL_SPECS:
        declared = {brute.ascii_lower(c): c for c in spec.column_names}
        seen = Counter(name for _, attrs in _elements(spark, root, spec) for name, _ in attrs)
        want |= {(spec.name, a): (n, declared.get(brute.ascii_lower(a))) for a, n in seen.items()}
        carried = {brute.ascii_lower(a) for a in seen}
        want |= {(spec.name, c): (0, c) for low, c in declared.items() if low not in carried}
    got = ingestion.schema_drift_report(spark, root).collect()
    assert {(r["table_name"], r["attribute"]): (r["lines"], r["spec_column"]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_absent_and_invalid_values(spark, data_dir, which):
    root, want = f"{data_dir}/{which}", {}
    for spec in ALL_SPECS:
        accepted, _ = brute.ingest_rows(_lines(spark, root, spec), spec)
        rows = [attrs for i, attrs in _elements(spark, root, spec) if i in accepted]
        for c in spec.columns:
            values = [brute.attribute(attrs, c.name) for attrs in rows]
            invalid = sum(v is not None and brute.strict_int(v) is None for v in values) if c.kind == "INT" else 0
            want[spec.name, c.name] = len(rows), values.count(None), invalid
    got = ingestion.ingest_quality_report(spark, root).collect()
    assert {(r["table_name"], r["column_name"]): (r["rows"], r["absent"], r["invalid"]) for r in got} == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_activity_counts_and_latest_votes(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    votes = _latest(spark, root, VOTES)
    assert {r["Id"]: {c: r[c] for c in VOTES.column_names} for r in current.dedupe_votes(spark, root).collect()} == votes
    posts = _latest(spark, root, POSTS).values()
    counts = [Counter(p["OwnerUserId"] for p in posts if p["PostTypeId"] == kind) for kind in (1, 2)]
    counts += [Counter(r["UserId"] for r in rows.values()) for rows in (_latest(spark, root, COMMENTS), _latest(spark, root, BADGES), votes)]
    want = {u: (*(0 if u == -1 else c[u] for c in counts), row["Reputation"]) for u, row in _latest(spark, root, USERS).items()}
    got = {r["Id"]: tuple(r)[1:] for r in current.user_activity_features(spark, root).select(
        "Id", "questions", "answers", "comments", "badges", "votes_cast", "reputation").collect()}
    assert got == want


def test_labels_are_computed_once_for_the_same_lines(spark, sf0001, monkeypatch):
    first = {tuple(r) for r in flagship.stored_labels(spark, sf0001).collect()}
    assert first == {tuple(r) for r in flagship.cluster_users(spark, sf0001).select(*flagship.stored_labels(spark, sf0001).columns).collect()}
    runs = []
    compute = flagship.cluster_users
    monkeypatch.setattr(flagship, "cluster_users", lambda *a: runs.append(a) or compute(*a))
    flagship.stored_labels(spark, sf0001)
    assert not runs
    monkeypatch.setattr(km, "digest", lambda df: "other lines")
    flagship.stored_labels(spark, sf0001)
    assert len(runs) == 1
