"""Publish the current rows of all dumps as dump files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.operators import ingest as ing
from qaclust.operators import merge
from qaclust.plans.ingestion import lines_of
from qaclust.sources.specs import ALL_SPECS, TableSpec
from qaclust.sources.tables import fresh_dir

DECLARATION = '<?xml version="1.0" encoding="utf-8"?>'
IDS_PER_FILE = 1_000_000


def clean_dump_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every current row of the seven dumps to new dump files; the row lines that these files hold."""
    folder = fresh_dir(spark, "clean-dumps")
    write_dumps({s: lines_of(spark, root, s) for s in ALL_SPECS}, folder)
    return reduce(DataFrame.unionByName, [
        ing.parse(read_dump(spark, folder, s), s, columns=["Id"]).select(F.lit(s.name).alias("table_name"), "Id", F.col("value").alias("line"))
        for s in ALL_SPECS])


def _with_id(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Id and text of the accepted row lines, one line for each Id."""
    rows = merge.keyed_rows(ing.parse(lines, spec, keep_raw=["Id"], columns=["Id"]), ["Id", "value"])
    return merge.latest_per_key(rows, ["Id", "value"])


def write_dumps(dumps: dict[TableSpec, DataFrame], folder: str) -> None:
    """Write the latest line of each Id to .xml files below a new folder; an existing folder is an error.

    Each file is a whole dump of a range of Ids (those below 0 go with the first): its first row brings the
    declaration and the root tag, its last row the closing tag.  The rows of a file are brought together once, for this
    and for writing.  Files get their names after all are written, so readers of .xml files see no unfinished ones.
    """
    spark = next(iter(dumps.values())).sparkSession
    rows = reduce(DataFrame.unionByName, [
        _with_id(lines, s).select(F.lit(s.name).alias("table_name"), F.lit(s.root).alias("root"), "Id", "value",
                                  F.floor(F.greatest("Id", F.lit(0)) / IDS_PER_FILE).cast("int").alias("part"))
        for s, lines in dumps.items()])
    file = Window.partitionBy("table_name", "part").orderBy("Id")
    first = F.when(F.row_number().over(file) == 1, F.concat(F.lit(f"{DECLARATION}\n<"), "root", F.lit(">\n")))
    last = F.when(F.lead("Id").over(file).isNull(), F.concat(F.lit("\n</"), "root", F.lit(">")))
    text = F.concat(F.coalesce(first, F.lit("")), "value", F.coalesce(last, F.lit("")))
    rows.select("table_name", "part", text.alias("value")).write.mode("errorifexists").partitionBy("table_name", "part").text(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for written in files.globStatus(path(f"{folder}/table_name=*/part=*/part-*.txt")):
        own = written.getPath()
        if not files.rename(own, path(own.getParent(), own.getName().removesuffix(".txt") + ".xml")):
            raise OSError(f"could not name {own}")


def read_dump(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """The lines of a dump that ``write_dumps`` wrote, without numbers; none if it had no rows."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xml").text(folder)
    own = lines.where(F.col("_metadata.file_path").contains(f"/table_name={spec.name}/"))  # leaves out the other files before they are read
    return own.select(F.lit(0).cast("long").alias("line_id"), F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
