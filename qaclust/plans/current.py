"""Current tables: one row per Id across both deliveries, and checks on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from qaclust.operators import ingest as ing
from qaclust.operators import merge
from qaclust.operators.kmeans import run_id
from qaclust.plans.ingestion import lines_of
from qaclust.sources.lines import delivery_of, read_table
from qaclust.sources.specs import ALL_SPECS, SPECS_BY_NAME, TableSpec
from qaclust.sources.tables import VersionedTable, work_dir

BASE_DELIVERY = "2024-03-31"
BASE_DELIVERY_DAY = 19813          # 2024-03-31 as epoch days


def keyed(spark: SparkSession, root: str, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """Accepted rows with a strictly written Id, plus their delivery.

    ``columns`` limits what is decoded (Id comes always).
    """
    return keyed_lines(lines_of(spark, root, spec), spec, columns)


def keyed_lines(lines: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """As ``keyed``, from the dump's lines."""
    names = [c for c in spec.column_names if columns is None or c == "Id" or c in columns]
    return merge.keyed_rows(ing.parse(lines, spec, keep_raw=["Id"], columns=names), names)


def _delivery() -> Column:
    return F.coalesce(delivery_of(F.col("file")), F.lit(""))


def current_table(spark: SparkSession, root: str, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """One row per Id: the latest delivery's row, then the largest line_id."""
    return latest_rows(lines_of(spark, root, spec), spec, columns)


def latest_rows(lines: DataFrame, spec: TableSpec, columns: list[str] | None = None) -> DataFrame:
    """As ``current_table``, from the dump's lines."""
    rows = keyed_lines(lines, spec, columns)
    return merge.latest_per_key(rows, [c for c in rows.columns if c not in ("line_id", "delivery")])


def users_current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The current users table, computed (not stored)."""
    return current_table(spark, root, SPECS_BY_NAME["users"], columns)


def posts_current(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The current posts table, computed (not stored)."""
    return current_table(spark, root, SPECS_BY_NAME["posts"], columns)


def deliveries(spark: SparkSession, root: str, spec: TableSpec) -> list[Row]:
    """The dump's deliveries, oldest first: ``delivery``, ``first`` and ``last`` dump file, and a ``mark`` of the data.

    The mark changes with the names and line counts of the dump files and with the names, sizes and times of the
    stored files that hold them.  Only the column ``file`` is read.
    """
    stored = F.col("_metadata")
    mark = F.xxhash64("file", stored["file_path"], stored["file_size"], stored["file_modification_time"].cast("double"))
    found = read_table(spark, root, spec.dump).groupBy(_delivery().alias("delivery")).agg(
        F.min("file").alias("first"), F.max("file").alias("last"),
        F.concat_ws(":", F.count(F.lit(1)), F.sum(mark.cast("decimal(20,0)"))).alias("mark"))
    return found.orderBy("delivery").collect()


def lines_of_deliveries(lines: DataFrame, wanted: list[Row]) -> DataFrame:
    """The lines of some deliveries; the range of their dump files lets the scan skip the others' data."""
    own = lines.where(_delivery().isin([d["delivery"] for d in wanted]))
    if any(d["delivery"] == "" for d in wanted):      # may hold lines without a file
        return own
    return own.where(F.col("file").between(min(d["first"] for d in wanted), max(d["last"] for d in wanted)))


def stored_current(spark: SparkSession, root: str, spec: TableSpec, last: str | None = None) -> DataFrame:
    """A dump's stored current table after its deliveries up to ``last`` (all by default).

    The oldest delivery is stored first; all later ones that the stored table lacks are then merged into it in one
    step.  A stored table is used again as long as the data of its deliveries keep their marks, so only new
    deliveries are read; after a change the table is built anew.
    """
    steps = [d for d in deliveries(spark, root, spec) if last is None or d["delivery"] <= last]
    if not steps:
        return current_table(spark, root, spec).limit(0)
    contents = [",".join(f"{d['delivery']}:{d['mark']}" for d in steps[:n + 1]) for n in range(len(steps))]
    table = VersionedTable(spark, f"{work_dir(spark)}/current/{run_id(root)}/{spec.name}")
    versions = table.versions()
    done = max((n + 1 for n, c in enumerate(contents) if c in versions), default=0)
    version = versions[contents[done - 1]] if done else None
    while done < len(steps):
        upto = len(steps) if done else 1
        rows = keyed_lines(lines_of_deliveries(lines_of(spark, root, spec), steps[done:upto]), spec)
        if version is not None:
            rows = rows.unionByName(table.read(version))
        version = table.write(merge.latest_per_key(rows, spec.column_names), content=contents[upto - 1])
        done = upto
    return table.read(version)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """All users deliveries merged by Id into one stored current users table."""
    return stored_current(spark, root, SPECS_BY_NAME["users"])


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """All posts deliveries merged by Id into one stored current posts table."""
    return stored_current(spark, root, SPECS_BY_NAME["posts"])


def dedupe_votes(spark: SparkSession, root: str) -> DataFrame:
    """Each vote once: repeats and re-sent rows collapse to one stored row per vote Id."""
    return stored_current(spark, root, SPECS_BY_NAME["votes"])


def upsert_later_delivery(spark: SparkSession, root: str, parallel: int = 4) -> DataFrame:
    """Merge the later delivery into the stored base tables by Id and count the changes.

    The seven dumps are independent and are merged from a few driver threads.
    """
    def report(s: TableSpec) -> DataFrame:
        base = stored_current(spark, root, s, last=BASE_DELIVERY)
        return merge.merge_report(base, stored_current(spark, root, s), s.column_names, BASE_DELIVERY,
                                  "Date" if s.name == "badges" else "CreationDate", BASE_DELIVERY_DAY, s.name)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return reduce(DataFrame.unionByName, pool.map(report, ALL_SPECS))


# Reference columns checked for integrity: (table, column, target table).
REFERENCES = [
    ("posts", "ParentID", "posts"),
    ("posts", "AcceptedAnswerId", "posts"),
    ("posts", "OwnerUserId", "users"),
    ("comments", "PostId", "posts"),
    ("comments", "UserId", "users"),
    ("votes", "PostId", "posts"),
    ("votes", "UserId", "users"),
    ("badges", "UserId", "users"),
    ("postHistory", "PostId", "posts"),
    ("postHistory", "UserId", "users"),
    ("postLinks", "PostId", "posts"),
    ("postLinks", "RelatedPostId", "posts"),
]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per checked reference column: rows referencing something, and those pointing nowhere.

    Every dump is first reduced to one row per Id.  References are counted
    per distinct value before the join, so hot values cost one row each.
    """
    current = {s.name: current_table(spark, root, s, [c for t, c, _ in REFERENCES if t == s.name]) for s in ALL_SPECS}
    refs = []
    for table, column, target in REFERENCES:
        refs.append(merge.reference_counts(current[table], table, column)
                    .withColumn("target", F.lit(target)))
    references = reduce(DataFrame.unionByName, refs)
    targets = reduce(DataFrame.unionByName, [
        current[t].select(F.lit(t).alias("target"), "Id") for t in ("posts", "users")])
    return merge.orphan_counts(references, targets)


def user_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per current user: questions, answers, comments, badges, votes cast and reputation.

    Counts come from the current tables (one row per Id).  All counts are
    pre-aggregated per referenced user in a single grouping over a union, then
    joined to the users once; -1 references are never counted.
    """
    users = users_current(spark, root, ["Reputation"])
    posts = current_table(spark, root, SPECS_BY_NAME["posts"], ["PostTypeId", "OwnerUserId"])
    comments = current_table(spark, root, SPECS_BY_NAME["comments"], ["UserId"])
    badges = current_table(spark, root, SPECS_BY_NAME["badges"], ["UserId"])
    votes = current_table(spark, root, SPECS_BY_NAME["votes"], ["UserId"])
    events = reduce(DataFrame.unionByName, [
        posts.where(F.col("PostTypeId") == 1).select(F.col("OwnerUserId").alias("uid"), F.lit("q").alias("kind")),
        posts.where(F.col("PostTypeId") == 2).select(F.col("OwnerUserId").alias("uid"), F.lit("a").alias("kind")),
        comments.select(F.col("UserId").alias("uid"), F.lit("c").alias("kind")),
        badges.select(F.col("UserId").alias("uid"), F.lit("b").alias("kind")),
        votes.select(F.col("UserId").alias("uid"), F.lit("v").alias("kind")),
    ]).where(F.col("uid") != -1)
    counts = events.groupBy("uid").agg(*[
        F.count_if(F.col("kind") == k).alias(name)
        for k, name in (("q", "questions"), ("a", "answers"), ("c", "comments"),
                        ("b", "badges"), ("v", "votes_cast"))])
    joined = users.select("Id", F.col("Reputation").alias("reputation")).join(
        counts, users["Id"] == counts["uid"], "left")
    return joined.select(
        "Id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("questions", "answers", "comments", "badges", "votes_cast")],
        "reputation",
    )
