"""Readers for dump lines.

A dump is stored as the raw lines a line reader returns: one row per line
with ``line_id`` (ascending in file order within a file), ``file`` (the dump
file path, ``<root>/<delivery date>/<Name>-NNNNN.xml``) and ``line``.

``read_dump_lines`` reads such a table from Parquet.  ``read_dump_text``
reads XML dump files directly with Spark's line reader, for folders that
have not been converted to line tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.functions.xml import clean_line
from qaclust.sources.specs import ALL_SPECS
from qaclust.sources.tables import fresh_dir

LINE_SCHEMA = "line_id bigint, file string, line string"
LINE_BITS = 40
DUMP_TABLES: tuple[str, ...] = tuple(s.dump for s in ALL_SPECS)


def table_path(root: str, table: str) -> str:
    """Location of ``table`` stored as ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def read_dump_lines(spark: SparkSession, root: str, dump: str) -> DataFrame:
    """Raw lines of one dump table: ``line_id, file, line``."""
    return read_table(spark, root, dump).select("line_id", "file", "line")


def line_number(line_id: Column) -> Column:
    """The line's position in its file, for lines that ``read_dump_text`` numbered."""
    return line_id.bitwiseAND(F.lit((1 << LINE_BITS) - 1))


def read_dump_text(spark: SparkSession, folder: str, pattern: str = "*.xml") -> DataFrame:
    """``line_id, file, line`` of all XML files below ``folder``, however they are split for reading.

    ``file`` is the path below the folder.  ``line_id`` ascends by file path, then by line; its low
    ``LINE_BITS`` bits are the line's position in its file, counted from 1.  Each split is numbered as it
    is read and its lines are stored; the lines in the splits before it, a row per split, complete the number.
    """
    location = spark._jvm.org.apache.hadoop.fs.Path(folder)
    base = location.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(location).toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    read = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
            .select(F.substring(path, F.instr(path, base) + len(base), F.length(path)).alias("file"),
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line")))
    stored = fresh_dir(spark, "xml-lines")
    read.write.parquet(stored)
    lines = spark.read.parquet(stored)

    splits = lines.groupBy("file", "split").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col("n")
    files = splits.select("file").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file")).cast("long"))
    starts = splits.withColumn("before", before).join(files, "file").select(
        "file", "split", (F.shiftleft("file_no", LINE_BITS) + F.col("before") + 1 - F.col("first")).alias("start"))
    return lines.join(starts, ["file", "split"]).select((F.col("start") + F.col("nth")).alias("line_id"), "file", "line")


def delivery_of(file_col) -> F.Column:
    """Delivery date folder of a dump file path (``users/2024-06-30/...`` -> ``2024-06-30``)."""
    return F.regexp_extract(file_col, r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)


def scan_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """``table_name, line_id, file, value``: each line without one leading BOM
    and one trailing carriage return; nothing else changes."""
    return lines.select(
        F.lit(table_name).alias("table_name"),
        "line_id",
        "file",
        F.expr(clean_line("line")).alias("value"),
    )
