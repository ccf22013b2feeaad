"""Queries that have reference SQL agree with it (DuckDB over the same tables)."""

import duckdb
import pytest

from qaclust.plans import ingestion
from qaclust.plans.oracles import oracle_queries
from qaclust.sources.specs import ALL_SPECS

QUERIES = {"xml_line_scan": ingestion.xml_line_scan, "xml_envelope_filter": ingestion.xml_envelope_filter}


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, which):
    root = f"{data_dir}/{which}"
    con = duckdb.connect()
    for spec in ALL_SPECS:
        con.execute(f"CREATE VIEW {spec.dump} AS SELECT * FROM read_parquet('{root}/{spec.dump}.parquet')")
    want = sorted(con.execute(oracle_queries()[name]).fetchall())
    df = QUERIES[name](spark, root)
    got = sorted(tuple(r) for r in df.collect())
    assert got == want
