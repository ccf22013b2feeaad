"""Exported dump files: whole dumps, the current rows of what they were made from, and the same again when exported."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from qaclust.operators import ingest
from qaclust.plans import export
from qaclust.plans.current import latest_rows
from qaclust.plans.ingestion import lines_of
from qaclust.sources.specs import BADGES, POSTS, USERS

SPECS = (USERS, POSTS, BADGES)


def contents(lines, spec):
    return {tuple(r) for r in latest_rows(lines, spec).drop("line_id", "delivery").collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_files_hold_the_current_rows(spark, data_dir, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "IDS_PER_FILE", 100)
    dumps = {s: lines_of(spark, f"{data_dir}/{folder}", s) for s in SPECS}
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    export.write_dumps(dumps, once)
    files = list(Path(once).rglob("*.xml"))
    assert len(files) > len(SPECS)
    for file in files:
        first, root, *rows, last = file.read_bytes().decode().removesuffix("\n").split("\n")
        assert first == export.DECLARATION and last == f"</{root[1:]}" and rows
        assert all("<row " in r and not r.endswith("\r") for r in rows)
    exported = {s: export.read_dump(spark, once, s) for s in SPECS}
    for spec in SPECS:
        assert contents(exported[spec], spec) == contents(dumps[spec], spec)
        assert ingest.quarantine(exported[spec], spec).count() == 0
    export.write_dumps(exported, again)
    for spec in SPECS:
        assert sorted(export.read_dump(spark, again, spec).select("line").collect()) == sorted(exported[spec].select("line").collect())
    with pytest.raises(AnalysisException):
        export.write_dumps(dumps, once)
