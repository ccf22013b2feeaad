"""Structured Streaming: ingest dump files as they arrive, and score users live.

Dump files land whole, each in its own folder under a folder per dump
(``<landing>/<dump>/<arrival>/``), as line tables (``line_id, file, line``) of any number of parts.  A batch takes all
that has arrived, so that its parts are read at the same time.  Every stream keeps its offsets in a
checkpoint folder and writes each micro-batch into its own output folder
``batch=<id>``; a batch replayed after a failure rewrites exactly that
folder, so restarts never duplicate rows.

* ``ingest_stream``: each batch is parsed once and appended to the typed
  table and the quarantine, with per-batch line counts for the load report.
* ``scoring_stream``: users lines are ingested, labelled with fixed centres,
  and reduced to each user's latest version.
* ``trending_stream``: votes lines are ingested and reduced to each vote's
  latest version in the same way; the weekly top posts of the weeks that a
  batch touches are ranked again.
* ``visits_streams``: posts, comments and edits are ingested, and each user's
  actions are grouped into visits.

Scoring and trending keep a log of versions per batch.  What a batch adds to a count is taken
from its own versions and, for the same Ids only, the last ones before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qaclust.functions.casts import epoch_millis
from qaclust.functions.xml import is_envelope
from qaclust.operators import ingest as ing
from qaclust.operators import kmeans as km
from qaclust.operators import merge
from qaclust.plans.clustering import FLAGSHIP_FEATURES
from qaclust.plans.loading import REPORT_SCHEMA
from qaclust.sources.lines import LINE_SCHEMA
from qaclust.sources.specs import ALL_SPECS, COMMENTS, POST_HISTORY, POSTS, USERS, VOTES, TableSpec
from qaclust.sources.tables import read_if_written
from qaclust.streaming import segments, visits


def _dump_stream(spark: SparkSession, landing: str, dump: str) -> DataFrame:
    return spark.readStream.schema(LINE_SCHEMA).parquet(f"{landing.rstrip('/')}/{dump}/*")


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


# ------------------------------------------------------------- ingestion

def ingest_stream(spark: SparkSession, landing: str, spec: TableSpec, out: str, checkpoint: str):
    """Start (and return) the stream that ingests one dump's arriving files."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ing.rejected_text_only(ing.parse(batch, spec)).persist()
        try:
            ing.accepted(parsed, spec).write.mode("overwrite").parquet(
                _batch_dir(f"{out}/{spec.name}", batch_id))
            ing.rejected(parsed, spec.dump).write.mode("overwrite").parquet(
                _batch_dir(f"{out}/quarantine/table_name={spec.dump}", batch_id))
        finally:
            parsed.unpersist()
        batch.agg(F.count(F.lit(1)).alias("lines"),
                  F.expr(f"count_if({is_envelope('line', spec.root)})").alias("envelope_lines")) \
            .coalesce(1).write.mode("overwrite").parquet(_batch_dir(f"{out}/_counts/table_name={spec.name}", batch_id))

    return (_dump_stream(spark, landing, spec.dump).writeStream
            .foreachBatch(per_batch)
            .option("checkpointLocation", f"{checkpoint}/{spec.dump}")
            .trigger(availableNow=True)
            .queryName(f"ingest_{spec.dump}")
            .start())


def run_ingest_streams(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Process every file present in the landing folders, all dumps side by side, then stop."""
    for query in [ingest_stream(spark, landing, spec, out, checkpoint) for spec in ALL_SPECS]:
        query.awaitTermination()


def streamed_report(spark: SparkSession, out: str) -> DataFrame:
    """Load report of everything the ingestion streams have committed."""
    counts = {r["table_name"]: r for r in spark.read.parquet(f"{out}/_counts")
              .groupBy("table_name").agg(F.sum("lines").alias("lines"),
                                         F.sum("envelope_lines").alias("envelope_lines")).collect()}
    rejected = {r[0]: r[1] for r in spark.read.parquet(f"{out}/quarantine")
                .groupBy("table_name").count().collect()}
    rows = []
    for spec in ALL_SPECS:
        loaded = spark.read.parquet(f"{out}/{spec.name}").count()
        c = counts[spec.name]
        bad = rejected.get(spec.dump, 0)
        if c["lines"] != c["envelope_lines"] + loaded + bad:
            raise RuntimeError(f"{spec.name}: line counts do not add up")
        rows.append((spec.name, int(c["lines"]), int(c["envelope_lines"]), loaded, bad))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# ------------------------------------------------------------- latest versions

def _latest(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per Id, the values of the latest delivery's row, then the largest line_id."""
    top = rows.groupBy("Id").agg(F.max(F.struct("delivery", "line_id", *values)).alias("latest"))
    return top.select("Id", "latest.*")


def _log_versions(path: str, rows: DataFrame, batch_id: int, values: list[str]) -> DataFrame:
    """Store the latest versions among a batch's rows; return what they change.

    Versions that count from now on have sign 1, those that they replace sign -1.  An Id whose latest version came
    with an earlier batch changes nothing.
    """
    _latest(rows, values).write.mode("overwrite").parquet(_batch_dir(path, batch_id))
    log = rows.sparkSession.read.parquet(path).where(F.col("batch") <= batch_id)
    version = F.struct("delivery", "line_id", *values)
    own = log.join(log.where(F.col("batch") == batch_id).select("Id"), "Id", "left_semi").groupBy("Id").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("batch") < batch_id, version)).alias("before"))
    signed = F.array(F.struct(F.col("now").alias("version"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("version"), F.lit(-1).alias("sign")))
    return own.where("NOT now <=> before").select(F.inline(signed)).where("version IS NOT NULL").select(*[f"version.{v}" for v in values], "sign")


def _keyed_stream(spark: SparkSession, landing: str, spec: TableSpec, columns: list[str], out: str, checkpoint: str, store):
    """Start the stream that parses a dump's arriving lines once, for the quarantine and for ``store(rows, batch_id)``.

    ``rows`` are the accepted rows with a strictly written Id: ``line_id``, Id, ``columns`` and ``delivery``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ing.rejected_text_only(ing.parse(batch, spec, keep_raw=["Id"], columns=["Id", *columns])).persist()
        try:
            ing.rejected(parsed, spec.dump).write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))
            store(merge.keyed_rows(parsed, ["Id", *columns]), batch_id)
        finally:
            parsed.unpersist()

    return (_dump_stream(spark, landing, spec.dump).writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", f"{checkpoint}/{spec.dump}")
            .trigger(availableNow=True).queryName(f"versions_{spec.dump}").start())


def _quarantine_stream(parsed: DataFrame, spec: TableSpec, out: str, checkpoint: str):
    """Start the stream that stores rejected lines."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))

    return (parsed.where(F.col("reason").isNotNull())
            .select(F.lit(spec.dump).alias("table_name"), "line_id", "reason", "value")
            .writeStream.foreachBatch(store)
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(availableNow=True).queryName(f"quarantine_{spec.dump}").start())


# ------------------------------------------------------------- scoring

def _labelled(users: DataFrame, centres: list[list[float]], features) -> DataFrame:
    """Accepted users rows with their nearest centre."""
    m = len(features)
    pts = users.select("Id", "delivery", "line_id",
                       *[F.col(c).cast("float").alias(n) for c, n in zip(features, km.feature_names(m))])
    return km.with_labels(pts, centres, m).withColumnRenamed("label", "cluster")


def segments_stream(spark: SparkSession, landing: str, centres: list[list[float]], out: str, checkpoint: str,
                    features=FLAGSHIP_FEATURES):
    """Start the streams that announce entries and changes of segments, and quarantine rejected lines."""
    parsed = ing.parse(_dump_stream(spark, landing, USERS.dump), USERS, keep_raw=["Id"])
    labelled = _labelled(merge.keyed_rows(parsed, USERS.column_names), centres, features)
    return _quarantine_stream(parsed, USERS, out, checkpoint), segments.announce_changes(labelled, out, checkpoint)


def scoring_stream(spark: SparkSession, landing: str, centres: list[list[float]], out: str,
                   checkpoint: str, features=FLAGSHIP_FEATURES):
    """Start the stream that ingests users lines, labels them and keeps each user's latest label.

    Outputs: ``quarantine`` (rejected lines), ``labels`` (latest labels of the
    users in each batch) and ``counts`` (users per cluster after each batch).
    """
    k = len(centres)

    def labels_batch(users: DataFrame, batch_id: int) -> None:
        moved = _log_versions(f"{out}/labels", _labelled(users, centres, features), batch_id, ["cluster"])
        totals = (_counts_before(spark, out, batch_id, k)
                  .unionByName(moved.groupBy("cluster").agg(F.sum("sign").alias("d")))
                  .groupBy("cluster").agg(F.sum("d").cast("long").alias("users")))
        totals.coalesce(1).write.mode("overwrite").parquet(_batch_dir(f"{out}/counts", batch_id))

    return _keyed_stream(spark, landing, USERS, list(features), out, checkpoint, labels_batch)


def _counts_before(spark: SparkSession, out: str, batch_id: int, k: int) -> DataFrame:
    """Users per cluster as of the last batch before ``batch_id`` (zeros at the start)."""
    zeros = spark.range(k).select(F.col("id").cast("int").alias("cluster"), F.lit(0).cast("long").alias("d"))
    counts = read_if_written(spark, f"{out}/counts")
    if counts is None:
        return zeros
    prior = counts.where(F.col("batch") < batch_id)
    last = prior.agg(F.max("batch")).first()[0]
    if last is None:
        return zeros
    return zeros.unionByName(prior.where(F.col("batch") == last)
                             .select("cluster", F.col("users").alias("d")))


def run_scoring_streams(spark: SparkSession, landing: str, centres, out: str, checkpoint: str) -> None:
    scoring_stream(spark, landing, centres, out, checkpoint).awaitTermination()


def current_labels(spark: SparkSession, out: str) -> DataFrame:
    """``Id, cluster, delivery``: each user's latest label from the log of labels."""
    return _latest(spark.read.parquet(f"{out}/labels"), ["cluster"]).select("Id", "cluster", "delivery")


def current_counts(spark: SparkSession, out: str, k: int) -> DataFrame:
    """``cluster, users`` after the last committed batch, 0 for clusters with nobody."""
    zeros = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    counts = read_if_written(spark, f"{out}/counts")
    last = None if counts is None else counts.agg(F.max("batch")).first()[0]
    if last is None:
        return zeros.select("cluster", F.lit(0).cast("long").alias("users"))
    latest = counts.where(F.col("batch") == last).select("cluster", "users")
    return zeros.join(latest, "cluster", "left").select(
        "cluster", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"))


# ------------------------------------------------------------- trending posts

UP_VOTE, DOWN_VOTE = 2, 3


def trending_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, places: int = 10):
    """Start the stream that ranks each week's posts by their votes.

    Outputs: ``quarantine`` (rejected lines), ``votes`` (latest versions of the
    votes in each batch), ``scores`` (what each batch adds to a post's week)
    and ``top`` (the top posts of the weeks that each batch touches).
    """
    values = ["PostId", "VoteTypeId", "CreationDate"]

    def votes_batch(votes: DataFrame, batch_id: int) -> None:
        moved = _log_versions(f"{out}/votes", votes, batch_id, values)
        counted = moved.where(F.col("VoteTypeId").isin(UP_VOTE, DOWN_VOTE) & (F.col("PostId") != -1))
        monday = F.col("CreationDate") - F.pmod(F.col("CreationDate") + 3, F.lit(7))
        value = F.when(F.col("VoteTypeId") == UP_VOTE, F.col("sign")).otherwise(-F.col("sign"))
        (counted.groupBy(monday.alias("week"), "PostId").agg(F.sum(value).alias("score"), F.sum("sign").alias("votes"))
         .write.mode("overwrite").parquet(_batch_dir(f"{out}/scores", batch_id)))
        scores = spark.read.parquet(f"{out}/scores").where(F.col("batch") <= batch_id)
        weeks = scores.where(F.col("batch") == batch_id).select("week").distinct()
        totals = (scores.join(weeks, "week", "left_semi").groupBy("week", "PostId")
                  .agg(F.sum("score").alias("score"), F.sum("votes").alias("votes")).where("votes > 0"))
        order = Window.partitionBy("week").orderBy(F.desc("score"), "PostId")
        top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
        # a week that lost all its votes keeps a row without a place, which hides its earlier ranking
        (weeks.join(top, "week", "left").select("week", "place", "PostId", "score")
         .write.mode("overwrite").parquet(_batch_dir(f"{out}/top", batch_id)))

    return _keyed_stream(spark, landing, VOTES, values, out, checkpoint, votes_batch)


def trending_posts(spark: SparkSession, out: str) -> DataFrame:
    """``week, place, PostId, score``: each week's ranking as of the last batch that touched the week."""
    top = spark.read.parquet(f"{out}/top")
    last = top.groupBy("week").agg(F.max("batch").alias("batch"))
    return top.join(last, ["week", "batch"]).where("place IS NOT NULL").select("week", "place", "PostId", "score")


# ------------------------------------------------------------- visits

EDITS = (4, 5, 6)
# What users do, by dump: the column with the user, and which rows count.
VISIT_ACTIONS = {
    POSTS: ("OwnerUserId", "true"),
    COMMENTS: ("UserId", "true"),
    POST_HISTORY: ("UserId", f"PostHistoryTypeId IN {EDITS}"),
}


def visits_streams(spark: SparkSession, landing: str, out: str, checkpoint: str):
    """Start the streams that group users' posts, comments and edits into visits, and quarantine rejected lines."""
    started, versions = [], []
    for spec, (user, counts) in VISIT_ACTIONS.items():
        parsed = ing.parse(_dump_stream(spark, landing, spec.dump), spec, keep_raw=["Id", "CreationDate"])
        started.append(_quarantine_stream(parsed, spec, f"{out}/{spec.dump}", f"{checkpoint}/{spec.dump}"))
        rows = merge.keyed_rows(parsed, [*spec.column_names, "_raw_CreationDate"])
        versions.append(rows.selectExpr(f"'{spec.dump}' AS dump", "Id", "coalesce(delivery, '') AS delivery", "line_id",
                                        f"CASE WHEN {counts} THEN {user} ELSE -1 END AS UserId", f"{epoch_millis('_raw_CreationDate')} AS at"))
    return *started, visits.group_visits(reduce(DataFrame.unionByName, versions), out, checkpoint)
