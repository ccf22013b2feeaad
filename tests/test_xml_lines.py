"""Lines of .xml files keep their numbers however the files are split."""

import pytest
from pyspark.sql import functions as F

from qaclust.sources.lines import line_number, read_dump_text


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    want = {}
    for name, n in (("users/2024-03-31/b +%41.xml", 60), ("users/2024-03-31/a.xml", 5), ("users/2024-06-30/a.xml", 33)):
        lines = ["" if i % 7 == 3 else f"line {i} é" + "x" * (i * 13 % 50) + "\r" * (i % 2) for i in range(n)]
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode())
        want |= {(name, i + 1): line for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_dump_text(spark, str(tmp_path)).withColumn("n", line_number(F.col("line_id"))).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["file"], r["n"]) for r in rows] == sorted(want)
    assert {(r["file"], r["n"]): r["line"] for r in rows} == want
