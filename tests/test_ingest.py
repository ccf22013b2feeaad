"""Typed ingestion against an expat-based restatement, over whole test tables."""

import brute
import pytest

from qaclust.operators import ingest as ing
from qaclust.operators.kmeans import run_id
from qaclust.plans import current, ingestion
from qaclust.sources.lines import LINE_SCHEMA, read_dump_lines
from qaclust.sources.specs import ALL_SPECS, BADGES, POSTS_TITLES
from qaclust.sources.tables import VersionedTable, work_dir


def _raw(spark, root, dump):
    return [tuple(r) for r in spark.read.parquet(f"{root}/{dump}.parquet").select("line_id", "file", "line").collect()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec", ALL_SPECS + (POSTS_TITLES,), ids=lambda s: f"{s.name}-{len(s.columns)}")
def test_ingest_matches_expat(spark, data_dir, which, spec):
    root = f"{data_dir}/{which}"
    parsed = ing.parse(read_dump_lines(spark, root, spec.dump), spec)
    acc = {r[0]: tuple(r[1:]) for r in ing.accepted(parsed, spec).collect()}
    rej = {r[1]: (r[2], r[3]) for r in ing.rejected(parsed, spec.dump).collect()}
    want_acc, want_rej = brute.ingest_rows(_raw(spark, root, spec.dump), spec)
    assert acc == want_acc
    assert rej == want_rej


@pytest.mark.parametrize("spec", ALL_SPECS, ids=lambda s: s.name)
def test_stored_rows_and_quarantine_match_expat(spark, odd_dir, spec):
    typed, quarantine = ingestion.store_parsed(spark, odd_dir, spec)
    want_acc, want_rej = brute.ingest_rows(_raw(spark, odd_dir, spec.dump), spec)
    assert {r[0]: tuple(r[1:]) for r in typed.collect()} == want_acc
    assert {r["line_id"]: (r["reason"], r["value"]) for r in quarantine.collect()} == want_rej


@pytest.mark.parametrize("line", [None, "<row Id='1'", '<row Id="1" CreationDate="2024-01-01T00:00:00.000" />'])
def test_dumps_without_accepted_or_rejected_lines(spark, tmp_path, line):
    """Dumps of no line, or of one, made up for the test."""
    rows = [] if line is None else [(1, "votes/2024-03-31/Votes-00000.xml", line)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/votes_dump.parquet")
    votes = next(s for s in ALL_SPECS if s.name == "votes")
    typed, quarantine = ingestion.store_parsed(spark, str(tmp_path), votes)
    assert typed.columns == ["line_id", *votes.column_names]
    assert (typed.count(), quarantine.count()) == (int(bool(line) and line.endswith("/>")), int(bool(line) and not line.endswith("/>")))


def test_only_rejected_lines_keep_their_text_between_writes(spark):
    good, bad = '<row Id="1" UserId="2" Name="a" Date="2024-01-01T00:00:00.000" />', '<row Id="2"'
    lines = spark.createDataFrame([(1, "f", good), (2, "f", bad)], "line_id long, file string, line string")
    kept = ing.rejected_text_only(ing.parse(lines, BADGES)).orderBy("line_id").collect()
    assert [(r["value"], r["reason"], r["Id"]) for r in kept][0] == (None, None, 1)
    assert (kept[1]["value"], kept[1]["reason"]) == (bad, "malformed")


def test_catalog_counts_add_up(spark, sf001):
    summary = {r["name"]: r for r in ingestion.dump_catalog(spark, sf001).collect()}
    for spec in ALL_SPECS:
        raw = _raw(spark, sf001, spec.dump)
        rows = [r for r in raw if not brute.is_envelope(brute.clean(r[2]), spec.root)]
        s = summary[spec.name]
        assert s["row_count"] + s["quarantined"] == len(rows)
        assert s["column_count"] == len(spec.columns)
    assert spark.sql("SELECT count(*) FROM postLinks").first()[0] == summary["postLinks"]["row_count"]


def test_line_scan_and_envelope(spark, sf001):
    scan = ingestion.xml_line_scan(spark, sf001)
    total = sum(spark.read.parquet(f"{sf001}/{s.dump}.parquet").count() for s in ALL_SPECS)
    assert scan.count() == total
    assert scan.where("startswith(value, '﻿') OR endswith(value, '\r')").count() == 0
    env = ingestion.xml_envelope_filter(spark, sf001)
    assert env.where("trim(value) = '' OR lower(value) LIKE '%<?xml%'").count() == 0


def _current_brute(spark, root, spec):
    raw = _raw(spark, root, spec.dump)
    acc, _ = brute.ingest_rows(raw, spec)
    files = {r[0]: r[1] for r in raw}
    lines = {r[0]: r[2] for r in raw}
    best = {}
    for line_id, row in acc.items():
        attrs = brute.parse_element(brute.clean(lines[line_id]))
        if brute.strict_int(brute.attribute(attrs, "Id")) is None:
            continue
        delivery = files[line_id].split("/")[-2]
        key = row[0]
        cand = (delivery, line_id)
        if key not in best or cand > best[key][0]:
            best[key] = (cand, row)
    return {k: (v[0][1],) + v[1] + (v[0][0],) for k, v in best.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_current_users_and_posts(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    for name, fn in (("users", current.current_users), ("posts", current.current_posts)):
        spec = next(s for s in ALL_SPECS if s.name == name)
        got = {r["Id"]: tuple(r) for r in fn(spark, root).collect()}
        assert got == _current_brute(spark, root, spec)


def test_upsert_report_matches_brute_force(spark, sf001):
    report = {r["table_name"]: r for r in current.upsert_later_delivery(spark, sf001).collect()}
    for spec in ALL_SPECS:
        raw = _raw(spark, sf001, spec.dump)
        acc, _ = brute.ingest_rows(raw, spec)
        files = {r[0]: r[1].split("/")[-2] for r in raw}
        lines = {r[0]: r[2] for r in raw}
        base, later = {}, {}
        for line_id, row in acc.items():
            if brute.strict_int(brute.attribute(brute.parse_element(brute.clean(lines[line_id])), "Id")) is None:
                continue
            side = base if files[line_id] <= current.BASE_DELIVERY else later
            if row[0] not in side or line_id > side[row[0]][0]:
                side[row[0]] = (line_id, row)
        both = set(base) & set(later)
        date_idx = spec.column_names.index("Date" if spec.name == "badges" else "CreationDate")
        inserted = set(later) - set(base)
        r = report[spec.name]
        assert r["inserted"] == len(inserted)
        assert r["updated"] == sum(base[i][1] != later[i][1] for i in both)
        assert r["unchanged"] == sum(base[i][1] == later[i][1] for i in both)
        assert r["late"] == sum(later[i][1][date_idx] < current.BASE_DELIVERY_DAY for i in inserted)
        assert r["total"] == len(set(base) | set(later))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_orphans_match_brute_force(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    tables = {s.name: [dict(zip(["line_id", *s.column_names], r)) for r in _current_brute(spark, root, s).values()] for s in ALL_SPECS}
    ids = {name: {r["Id"] for r in tables[name]} for name in ("posts", "users")}
    want = {}
    for table, column, target in current.REFERENCES:
        values = [r[column] for r in tables[table] if r[column] != -1]
        want[table, column] = (len(values), sum(v not in ids[target] for v in values))
    assert {(r[0], r[1]): (r[2], r[3]) for r in current.orphan_references(spark, root).collect()} == want


def test_gate_reports_every_delivery(spark, sf0001):
    got = {(r[0], r[1]): tuple(r[2:]) for r in ingestion.strict_dump_gate(spark, sf0001).collect()}
    want = {}
    for spec in ALL_SPECS:
        raw = _raw(spark, sf0001, spec.dump)
        rejected = brute.ingest_rows(raw, spec)[1]
        for delivery in {r[1].split("/")[-2] for r in raw}:
            bad = [r[0] for r in raw if r[0] in rejected and r[1].split("/")[-2] == delivery]
            want[spec.name, delivery] = (not bad, len(bad), min(bad, default=None))
    assert got == want


def test_new_deliveries_are_merged_into_the_stored_table(spark, sf0001, tmp_path, monkeypatch):
    """Three later deliveries (the third made up for the test) are merged in one step, and only they are parsed."""
    users = next(s for s in ALL_SPECS if s.name == "users")
    lines, root = spark.read.parquet(f"{sf0001}/users_dump.parquet"), str(tmp_path)
    path = f"{root}/users_dump.parquet"
    parsed, keyed_lines = [], current.keyed_lines

    def watched(lines, *rest):
        parsed.append({r[0].split("/")[-2] for r in lines.select("file").distinct().collect()})
        return keyed_lines(lines, *rest)

    monkeypatch.setattr(current, "keyed_lines", watched)
    stored = lambda: {r["Id"]: tuple(r) for r in current.current_users(spark, root).collect()}
    base = lines.where(f"file LIKE '%{current.BASE_DELIVERY}%'")
    base.write.parquet(path)
    assert stored() == _current_brute(spark, root, users)
    later = lines.where(f"file NOT LIKE '%{current.BASE_DELIVERY}%'")
    later.write.mode("append").parquet(path)
    for n, day in enumerate(("2024-09-30", "2024-12-31"), start=1):
        again = base.where(f"line_id % {n + 2} = 0").selectExpr(
            f"line_id + {n} * 100000000 AS line_id", f"replace(file, '{current.BASE_DELIVERY}', '{day}') AS file",
            f"replace(line, 'Reputation=\"', 'Reputation=\"{n}') AS line")
        again.write.mode("append").parquet(path)
    want = _current_brute(spark, root, users)
    assert stored() == want == stored()
    assert [len(p) for p in parsed] == [1, 3] and parsed[0] == {current.BASE_DELIVERY} and parsed[0].isdisjoint(parsed[1])
    assert {r[-1] for r in want.values()} == parsed[0] | parsed[1]


def test_a_first_load_of_many_deliveries_writes_two_versions(spark, sf0001, tmp_path):
    lines, root = spark.read.parquet(f"{sf0001}/users_dump.parquet"), str(tmp_path)
    days = [f"2024-0{n}-01" for n in range(1, 7)]      # made up for the test
    dealt = lines.selectExpr("line_id", f"concat('users/', element_at(array({str(days)[1:-1]}), cast(line_id % 6 + 1 AS int)), '/Users-00000.xml') AS file", "line")
    dealt.write.parquet(f"{root}/users_dump.parquet")
    users = next(s for s in ALL_SPECS if s.name == "users")
    assert {r["Id"]: tuple(r) for r in current.current_users(spark, root).collect()} == _current_brute(spark, root, users)
    table = VersionedTable(spark, f"{work_dir(spark)}/current/{run_id(root)}/users")
    assert [c.count(",") for c in table.versions()] == [0, 5]
