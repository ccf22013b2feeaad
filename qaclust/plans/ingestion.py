"""Ingestion jobs over the seven dump tables.

Every function takes a session and ``root``, the folder holding the dump line
tables as ``<root>/<name>_dump.parquet``, and returns a DataFrame.  Per-dump
work is independent, so multi-dump reports are unions of per-dump
aggregates and run as one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.functions.casts import epoch_days, int_or_sentinel, missing_to_empty
from qaclust.functions.xml import is_envelope
from qaclust.operators import ingest as ing
from qaclust.sources.lines import delivery_of, read_dump_lines, scan_lines
from qaclust.sources.specs import ALL_SPECS, POSTS_TITLES, SPECS_BY_NAME, USERS, TableSpec
from qaclust.sources.tables import fresh_dir

USER_STRING_COLUMNS = ["DisplayName", "EmailHash", "WebsiteUrl", "Location", "AboutMe"]
USER_INT_COLUMNS = ["Id", "Reputation", "Age", "Views", "UpVotes", "DownVotes"]
USER_DATE_COLUMNS = ["CreationDate", "LastAccessDate"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def lines_of(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    return read_dump_lines(spark, root, spec.dump)


def parsed(spark: SparkSession, root: str, spec: TableSpec, keep_raw=False) -> DataFrame:
    return ing.parse(lines_of(spark, root, spec), spec, keep_raw)


# ------------------------------------------------------------- lines

def xml_line_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of all seven dumps, without one BOM and one trailing CR."""
    return _union([scan_lines(lines_of(spark, root, s), s.dump) for s in ALL_SPECS])


def xml_envelope_filter(spark: SparkSession, root: str) -> DataFrame:
    """Row lines of all dumps: blank lines, declarations and root tags dropped."""
    frames = []
    for s in ALL_SPECS:
        rows = ing.row_lines(lines_of(spark, root, s), s.root)
        frames.append(rows.select(F.lit(s.dump).alias("table_name"), "line_id", "value"))
    return _union(frames)


def xml_attribute_shred(spark: SparkSession, root: str) -> DataFrame:
    """Decoded attribute texts of every well-formed users row line (null when absent).

    Malformed row lines are stored aside with reason 'malformed'.
    """
    attrs = USERS.column_names
    write_quarantine(spark, users_malformed(spark, root), USERS.dump)
    sh = ing.shred(lines_of(spark, root, USERS), USERS.root, attrs)
    return sh.where("well_formed").select("line_id", *attrs)


def users_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Users row lines set aside as malformed: ``line_id, reason``."""
    sh = ing.shred(lines_of(spark, root, USERS), USERS.root, [])
    return sh.where(~F.col("well_formed")).select("line_id", F.lit(ing.MALFORMED).alias("reason"))


def _users_texts(spark: SparkSession, root: str, attrs: list[str]) -> DataFrame:
    sh = ing.shred(lines_of(spark, root, USERS), USERS.root, attrs)
    return sh.where("well_formed").select("line_id", *attrs)


def missing_to_empty_query(spark: SparkSession, root: str) -> DataFrame:
    """Users' string columns: decoded text, or '' when the attribute is absent."""
    t = _users_texts(spark, root, USER_STRING_COLUMNS)
    return t.selectExpr("line_id", *[f"{missing_to_empty(f'`{c}`')} AS `{c}`" for c in USER_STRING_COLUMNS])


def _long_form(t: DataFrame, attrs: list[str], convert, value_name: str, value_type: str) -> DataFrame:
    stacked = t.select(
        "line_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("raw")) for a in attrs]))
        .alias("_a"),
    ).select("line_id", "_a.attribute", "_a.raw")
    return stacked.selectExpr("line_id", "attribute", "raw", f"CAST({convert('raw')} AS {value_type}) AS {value_name}")


def int_or_sentinel_query(spark: SparkSession, root: str) -> DataFrame:
    """Users' integer attributes, one row per line and attribute, -1 for unparseable."""
    t = _users_texts(spark, root, USER_INT_COLUMNS)
    return _long_form(t, USER_INT_COLUMNS, int_or_sentinel, "value", "int")


def timestamp_to_epoch_days_query(spark: SparkSession, root: str) -> DataFrame:
    """Users' dates, one row per line and attribute, as epoch days (null when invalid)."""
    t = _users_texts(spark, root, USER_DATE_COLUMNS)
    return _long_form(t, USER_DATE_COLUMNS, epoch_days, "days", "int")


# ------------------------------------------------------------- typed tables

def write_quarantine(spark: SparkSession, rejected: DataFrame, dump: str) -> str:
    """Store rejected lines in a new folder under the work folder; returns its path."""
    path = fresh_dir(spark, f"quarantine-{dump}")
    rejected.write.mode("errorifexists").parquet(path)
    return path


def store_parsed(spark: SparkSession, root: str, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Parse a dump and store all its row lines; returns the stored typed table and its quarantine.

    Both come from one write, partitioned by whether a line was rejected, so
    the dump is parsed once and not cached.  Typed rows carry no line text.
    """
    rows = parsed(spark, root, spec).select(
        "line_id", *spec.column_names, F.lit(spec.dump).alias("_table_name"), F.col("reason").alias("_reason"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("_value"), F.col("reason").isNotNull().alias("line_rejected"))
    path = fresh_dir(spark, f"ingested-{spec.name}")
    rows.write.mode("errorifexists").partitionBy("line_rejected").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    return (stored.where("NOT line_rejected").select("line_id", *spec.column_names),
            stored.where("line_rejected").select(F.col("_table_name").alias("table_name"), "line_id",
                                             F.col("_reason").alias("reason"), F.col("_value").alias("value")))


def ingest_table(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Stored typed table of one dump: ``line_id`` then the spec's columns; rejected lines are stored beside it."""
    return store_parsed(spark, root, spec)[0]


def xml_table_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Any dump, any spec: posts under ``Title, Id, CreationDate, Tags``."""
    return ingest_table(spark, root, POSTS_TITLES)


def ingest_users(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["users"])


def ingest_badges(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["badges"])


def ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["comments"])


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["posts"])


def ingest_post_history(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["postHistory"])


def ingest_post_links(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["postLinks"])


def ingest_votes(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, SPECS_BY_NAME["votes"])


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected row line of the seven dumps, with its reason and text."""
    return _union([ing.rejected(parsed(spark, root, s), s.dump) for s in ALL_SPECS])


# ------------------------------------------------------------- catalog and reports

class DumpCatalog:
    """The seven typed tables, loaded lazily by spec and looked up by name.

    ``register`` exposes each as a temporary view under its table name, so
    SQL such as ``SELECT * FROM users`` works.
    """

    def __init__(self, spark: SparkSession, root: str, specs=ALL_SPECS):
        self.spark = spark
        self.root = root
        self.specs = {s.name: s for s in specs}
        self._parsed = {}

    def parsed(self, name: str) -> DataFrame:
        if name not in self._parsed:
            self._parsed[name] = parsed(self.spark, self.root, self.specs[name])
        return self._parsed[name]

    def table(self, name: str) -> DataFrame:
        return ing.accepted(self.parsed(name), self.specs[name])

    def register(self) -> DumpCatalog:
        for name in self.specs:
            self.table(name).createOrReplaceTempView(name)
        return self

    def summary(self) -> DataFrame:
        """Per table: rows returned, row lines rejected and typed column count."""
        frames = []
        for name, spec in self.specs.items():
            p = self.parsed(name)
            frames.append(p.agg(
                F.count_if(F.col("reason").isNull()).alias("row_count"),
                F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
            ).select(F.lit(name).alias("name"), "row_count", "quarantined",
                     F.lit(len(spec.columns)).alias("column_count")))
        return _union(frames)


def dump_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Load all seven dumps, register them by name, report what each holds."""
    return DumpCatalog(spark, root).register().summary()


def ingest_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Absent and unparseable values per dump and declared column, among accepted rows."""
    return _union([ing.quality_counts(parsed(spark, root, s, keep_raw=True), s) for s in ALL_SPECS])


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Attributes the dumps carry versus the declared columns.

    One row per dump and attribute name as written, with the number of
    well-formed row lines carrying it and the declared column it matches
    ignoring ASCII case; declared columns nobody carries appear with 0 lines.
    """
    frames = []
    for s in ALL_SPECS:
        lexed = ing.lex(lines_of(spark, root, s), s.root).where("well_formed")
        seen = (lexed.select(F.explode("names").alias("attribute"))
                .groupBy("attribute").agg(F.count(F.lit(1)).alias("lines")))
        declared = spark.createDataFrame([(c, c.lower()) for c in s.column_names],
                                         "spec_column string, _lk string")
        seen = seen.withColumn("_lk", F.translate("attribute", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                   "abcdefghijklmnopqrstuvwxyz"))
        frames.append(seen.join(declared, "_lk", "full").select(
            F.lit(s.name).alias("table_name"), F.coalesce("attribute", "spec_column").alias("attribute"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "spec_column"))
    return _union(frames)


def strict_dump_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per dump and delivery: would a strict loader accept it, and where does it first fail."""
    frames = []
    for s in ALL_SPECS:
        delivery = delivery_of(F.col("file")).alias("delivery")
        every = lines_of(spark, root, s).select(delivery).distinct().withColumn("line_id", F.lit(None).cast("long"))
        bad = ing.parse(lines_of(spark, root, s), s, columns=[]).where("reason IS NOT NULL").select(delivery, "line_id")
        frames.append(every.unionByName(bad).groupBy("delivery").agg(
            F.count("line_id").alias("rejected"), F.min("line_id").alias("first_line_id"),
        ).select(F.lit(s.name).alias("table_name"), "delivery",
                 (F.col("rejected") == 0).alias("ok"), "rejected", "first_line_id"))
    return _union(frames)


def envelope_counts(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """``lines, envelope_lines`` of one dump table."""
    lines = lines_of(spark, root, spec)
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.expr(f"count_if({is_envelope('line', spec.root)})").alias("envelope_lines"))

