"""Lloyd's k-means on DataFrames, with the dumps' job semantics.

Points are rows with a key (a user or post Id) and m numeric features.  The
centres live on the Spark driver as k x m Python floats; each iteration is one
Spark job:

* label every point with its nearest centre - the centres enter the plan as
  literals, so distances are unrolled arithmetic inside whole-stage code
  generation and no join or broadcast is needed;
* aggregate per label: member count, per-feature sums (or bounds for the
  midpoint update), optional cost and moved counts - partial aggregation on
  each partition, then a shuffle of at most k rows per partition;
* collect the <= k result rows and form the next centres on the driver.

Job semantics: seeds are the first k points of a
seeded hash ranking; seed i gets ``i + j`` added to coordinate j; ties go to
the lowest cluster id; an iteration that leaves a cluster empty fails the
attempt, and a restarting run draws a fresh ranking (attempt + 1).  Labels
reported for an iteration use the centres *before* its update.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qaclust.sources.tables import read_if_written

MEAN = "mean"
MIDPOINT = "midpoint"


class EmptyClusterError(RuntimeError):
    """An iteration left at least one cluster without members."""


class NoValidAttemptError(RuntimeError):
    """Every allowed attempt left a cluster empty."""

    def __init__(self, message: str, failures: list[tuple[int, int, list[int]]]):
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class KMeansParams:
    k: int = 8
    iterations: int = 50
    seed: int = 42
    offset: bool = True                 # add i + j to coordinate j of seed i
    update: str = MEAN                  # MEAN or MIDPOINT
    distance_cap: float | None = None   # points this far from every centre go to cluster 0
    max_attempts: int = 1               # 1: an empty cluster fails the job
    track_cost: bool = False            # cost and moved per iteration
    feature_type: str = "float"         # features are cast to this type first
    tail_rows: int = 64                 # last members tried first by the midpoint fold


@dataclass
class IterationRecord:
    iteration: int
    centres: list[list[float]]
    sizes: list[int] | None
    cost: float | None = None
    moved: int | None = None


@dataclass
class KMeansResult:
    params: KMeansParams
    attempt: int
    seeds: list[tuple[int, list[float]]]          # (key, features) per cluster
    records: list[IterationRecord]                 # iteration -1 (start) .. iterations-1
    failures: list[tuple[int, int, list[int]]] = field(default_factory=list)

    @property
    def centres(self) -> list[list[float]]:
        return self.records[-1].centres

    @property
    def sizes(self) -> list[int] | None:
        return self.records[-1].sizes


# ---------------------------------------------------------------- points

def feature_names(m: int) -> list[str]:
    return [f"_f{j}" for j in range(m)]


def prepare_points(df: DataFrame, key: str, features: list[Column | str],
                   feature_type: str = "float") -> DataFrame:
    """``key`` plus one column per feature, cast to ``feature_type``.

    Nulls and NaNs are rejected lazily: a bad value raises when the first
    job runs.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in features]
    out = df.select(F.col(key).alias("_key"), *[c.cast(feature_type).alias(n)
                                                for c, n in zip(cols, feature_names(len(cols)))])
    bad = None
    for n in feature_names(len(cols)):
        cond = F.col(n).isNull() | F.isnan(F.col(n))
        bad = cond if bad is None else bad | cond
    return out.select(
        "_key",
        *[F.when(~bad, F.col(n)).otherwise(F.raise_error(F.lit("null or NaN feature"))).alias(n)
          for n in feature_names(len(cols))],
    )


# ---------------------------------------------------------------- seeding

def seed_rank(seed: int, attempt: int, key: Column) -> Column:
    """Lowercase hex MD5 of '<seed>:<attempt>:<key>' (key in decimal)."""
    return F.md5(F.concat(F.lit(f"{seed}:{attempt}:"), key.cast("string")))


def seed_rows(points: DataFrame, k: int, seed: int, attempt: int) -> DataFrame:
    """The first k points by seeded hash rank, ties by key; planned as a top-k."""
    return (points.withColumn("_rank", seed_rank(seed, attempt, F.col("_key")))
            .orderBy("_rank", "_key").limit(k))


def draw_seeds(points: DataFrame, m: int, k: int, seed: int, attempt: int) -> list[tuple[int, list[float]]]:
    rows = seed_rows(points, k, seed, attempt).collect()
    if len(rows) < k:
        raise ValueError(f"need at least k={k} points to seed, found {len(rows)}")
    return [(r["_key"], [float(r[n]) for n in feature_names(m)]) for r in rows]


def offset_centres(seeds: list[list[float]], offset: bool) -> list[list[float]]:
    """Add i + j to coordinate j of centre i (when ``offset``)."""
    return [[v + ((i + j) if offset else 0) for j, v in enumerate(s)] for i, s in enumerate(seeds)]


# ---------------------------------------------------------------- labelling

def _num(v: float) -> str:
    """A double literal that round-trips exactly."""
    return f"CAST({float(v)!r} AS DOUBLE)" if math.isfinite(v) else f"CAST('{v}' AS DOUBLE)"


def squared_distance(centre: list[float], m: int) -> str:
    """SQL: sum over coordinates, in order, of (feature - centre) squared, in double."""
    diffs = [f"(CAST(_f{j} AS DOUBLE) - {_num(centre[j])})" for j in range(m)]
    return " + ".join(f"{d} * {d}" for d in diffs)


def with_labels(points: DataFrame, centres: list[list[float]], m: int,
                distance_cap: float | None = None, prefix: str = "") -> DataFrame:
    """Add ``<prefix>label`` (nearest centre, ties to the lowest id) and ``<prefix>d2``.

    Distances are Euclidean in double.  With ``distance_cap``, a point whose
    smallest distance is not below the cap gets label 0.  ``d2`` is the
    squared distance to the labelled centre.  Three projections, each
    referring to the previous one's columns, all inside one code-generated
    stage.
    """
    k = len(centres)
    d2 = [f"{prefix}_d2_{c}" for c in range(k)]
    dist = [f"{prefix}_dist_{c}" for c in range(k)]
    near = f"{prefix}_nearest"
    staged = points.selectExpr("*", *[f"{squared_distance(centres[c], m)} AS {d2[c]}" for c in range(k)])
    staged = staged.selectExpr("*", *[f"SQRT({d2[c]}) AS {dist[c]}" for c in range(k)])
    staged = staged.selectExpr("*", (f"LEAST({', '.join(dist)})" if k > 1 else dist[0]) + f" AS {near}")
    label = "CASE " + " ".join(f"WHEN {dist[c]} = {near} THEN {c}" for c in range(k)) + " ELSE 0 END"
    if distance_cap is not None:
        label = f"CASE WHEN {near} < {_num(distance_cap)} THEN {label} ELSE 0 END"
    staged = staged.selectExpr("*", f"{label} AS {prefix}label")
    chosen = "CASE " + " ".join(f"WHEN {prefix}label = {c} THEN {d2[c]}" for c in range(k)) + " END"
    staged = staged.selectExpr("*", f"{chosen} AS {prefix}d2")
    return staged.drop(*d2, *dist, near)


def label_points(points: DataFrame, centres: list[list[float]], m: int,
                 distance_cap: float | None = None) -> DataFrame:
    """``_key, label, d2`` for every point."""
    return with_labels(points, centres, m, distance_cap).select("_key", "label", "d2")


# ---------------------------------------------------------------- one iteration

@dataclass
class StepResult:
    sizes: dict[int, int]
    new_centres: dict[int, list[float]]
    cost: float | None
    moved: int | None


def midpoint_fold(rows: list[list[float]], start: list[float] | None = None) -> list[float]:
    """Fold ``c = (c + x) / 2`` over rows in 32-bit floats, each step rounded.

    Starts from the first row, or from ``start`` treated as the value carried
    in from rows before these.
    """
    it = iter(rows)
    c = np.asarray(start if start is not None else next(it), dtype=np.float32)
    two = np.float32(2)
    for x in it:
        c = (c + np.asarray(x, dtype=np.float32)).astype(np.float32) / two
    return [float(v) for v in c.astype(np.float32)]


def _fold_on(folds: np.ndarray, rows: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Fold rows into several carried values at once.

    With ``bounds`` of the carried values, the last rows are tried first: when their folds from both bounds agree,
    the rows before them don't matter.
    """
    tail = 256
    while bounds is not None and tail < len(rows):
        low, high = _fold_on(bounds, rows[-tail:])
        if (low == high).all():
            return np.array([low] * len(folds))
        tail *= 4
    for x in rows:
        folds = (folds + x) / np.float32(2)
    return folds


def _fold_runs(lo: dict[int, list[float]], hi: dict[int, list[float]], m: int, start: list[float] | None = None):
    """Folds each cluster's rows in a partition sorted by key: from both bounds, and from ``start`` or else its own first row.

    The rows themselves come along where they are few and the bounds disagree.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[int, dict] = {}
        for batch in batches:
            values, labels = batch[feature_names(m)].to_numpy(np.float32), batch["label"].to_numpy()
            for label in np.unique(labels).tolist():
                own = np.flatnonzero(labels == label)
                rows, keys, bounds = values[own], batch["_key"].to_numpy()[own], np.array([lo[label], hi[label]], np.float32)
                run = runs.get(label)
                if run is None:
                    first = rows[0] if start is None else (np.array(start, np.float32) + rows[0]) / np.float32(2)
                    run = runs[label] = {"label": label, "first": keys[0], "folds": np.array([*_fold_on(bounds, rows[:1]), first]), "rows": rows[:1]}
                    rows = rows[1:]
                run["folds"] = _fold_on(run["folds"], rows, bounds)
                run["last"] = keys[-1]
                if run["rows"] is not None:
                    run["rows"] = np.concatenate([run["rows"], rows]) if len(run["rows"]) + len(rows) <= FEW_ROWS else None
        for run in runs.values():
            few = run["rows"] is not None and (run["folds"][0] != run["folds"][1]).any()
            yield pd.DataFrame([run | {"folds": list(run["folds"]), "rows": list(run["rows"]) if few else None}])

    return fold


FEW_ROWS = 512
_RUN_SCHEMA = "label int, first long, last long, folds array<array<float>>, rows array<array<float>>"


def in_key_order(points: DataFrame) -> DataFrame:
    """The points in ranges of keys, sorted within each; two ranges a core, as every range costs each iteration a task."""
    ranges = 2 * points.sparkSession.sparkContext.defaultParallelism
    return points.repartitionByRange(ranges, "_key").sortWithinPartitions("_key")


def _folded_apart(labelled: DataFrame, m: int, lo: dict[int, list[float]], hi: dict[int, list[float]],
                  ordered: bool = False) -> dict[int, list[float]]:
    """Exact midpoint fold of whole clusters: each task folds its range of keys, the driver chains the ranges.

    Each range returns three vectors per cluster.  One whose folds from both
    bounds agree needs no value carried in; only ranges after the last such
    one are folded again, each from the value before it: on the driver where
    they have at most ``FEW_ROWS`` members, else in a task.  ``ordered`` rows
    are ``in_key_order`` already.
    """
    rows = labelled.select("label", F.col("_key").cast("long").alias("_key"), *feature_names(m))
    runs = (rows if ordered else in_key_order(rows)).mapInPandas(_fold_runs(lo, hi, m), _RUN_SCHEMA).collect()
    out = {}
    for c in {r["label"] for r in runs}:
        own = sorted((r for r in runs if r["label"] == c), key=lambda r: r["first"])
        known = max((i for i, r in enumerate(own) if r["folds"][0] == r["folds"][1]), default=0)
        value = list(own[known]["folds"][0 if known else 2])
        for r in own[known + 1:]:
            if r["rows"] is not None:
                value = midpoint_fold(r["rows"], value)
                continue
            part = rows.where((F.col("label") == c) & F.col("_key").between(r["first"], r["last"]))
            value = list(part.repartition(1).sortWithinPartitions("_key")
                         .mapInPandas(_fold_runs(lo, hi, m, value), _RUN_SCHEMA).first()["folds"][2])
        out[c] = value
    return out


def _midpoint_centres(labelled: DataFrame, m: int, members: dict[int, int],
                      lo: dict[int, list[float]], hi: dict[int, list[float]],
                      tail_rows: int) -> dict[int, list[float]]:
    """Exact midpoint fold per cluster in ascending key order.

    The fold is monotone in its carried value and that value stays within the
    cluster's per-coordinate bounds, so folding the last members from both
    bounds brackets the true result.  When both ends agree the result is
    exact; clusters where they don't are folded whole, in parallel ranges.  At
    most ``tail_rows`` rows per cluster reach the driver.
    """
    fn = feature_names(m)
    w = Window.partitionBy("label").orderBy(F.col("_key").desc())
    tails = (labelled.select("label", "_key", *fn).withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") <= tail_rows).collect())
    out: dict[int, list[float]] = {}
    for c in members:
        rows = sorted((r for r in tails if r["label"] == c), key=lambda r: r["_key"])
        vecs = [[float(r[n]) for n in fn] for r in rows]
        if members[c] <= tail_rows:
            out[c] = midpoint_fold(vecs)
        elif (low := midpoint_fold(vecs, lo[c])) == midpoint_fold(vecs, hi[c]):
            out[c] = low
    rest = sorted(set(members) - set(out))
    return out | (_folded_apart(labelled.where(F.col("label").isin(rest)), m, lo, hi) if rest else {})


def step(points: DataFrame, centres: list[list[float]], m: int, params: KMeansParams,
         previous: list[list[float]] | None = None, ordered: bool = False) -> StepResult:
    """One iteration: label with ``centres``, then aggregate per label in one job.

    The midpoint update takes a second job, which sorts nothing if the points are ``ordered`` (see ``in_key_order``).
    """
    labelled = with_labels(points, centres, m, params.distance_cap)
    fn = feature_names(m)
    aggs = [F.count(F.lit(1)).alias("size")]
    if params.update == MEAN:
        aggs += [F.avg(F.col(n).cast("double")).alias(f"mean_{n}") for n in fn]
    else:
        aggs += [F.min(n).alias(f"lo_{n}") for n in fn] + [F.max(n).alias(f"hi_{n}") for n in fn]
    if params.track_cost:
        aggs.append(F.sum("d2").alias("cost"))
        if previous is not None:
            labelled = with_labels(labelled, previous, m, params.distance_cap, prefix="prev_")
            aggs.append(F.count_if(F.col("label") != F.col("prev_label")).alias("moved"))
    if params.update == MIDPOINT and not ordered:
        # The aggregate and the tail windows read the same labels: label once.
        keep = [c for c in ("_key", "label", "d2", *fn, "prev_label") if c in labelled.columns]
        labelled = labelled.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _aggregate_step(labelled, m, params, previous, aggs, fn, ordered)
    finally:
        if params.update == MIDPOINT and not ordered:
            labelled.unpersist()


def _aggregate_step(labelled: DataFrame, m: int, params: KMeansParams, previous, aggs, fn, ordered: bool) -> StepResult:
    rows = labelled.groupBy("label").agg(*aggs).collect()
    sizes = {r["label"]: r["size"] for r in rows}
    cost = moved = None
    if params.track_cost:
        cost = float(sum(r["cost"] for r in rows))
        moved = int(sum(r["moved"] for r in rows)) if previous is not None else int(sum(sizes.values()))
    if params.update == MEAN:
        new = {r["label"]: [float(r[f"mean_{n}"]) for n in fn] for r in rows}
    else:
        lo = {r["label"]: [float(r[f"lo_{n}"]) for n in fn] for r in rows}
        hi = {r["label"]: [float(r[f"hi_{n}"]) for n in fn] for r in rows}
        new = _folded_apart(labelled, m, lo, hi, ordered) if ordered else _midpoint_centres(labelled, m, sizes, lo, hi, params.tail_rows)
    return StepResult(sizes, new, cost, moved)


# ---------------------------------------------------------------- state

class IterationStore:
    """Durable per-iteration centres and sizes, for resuming a stopped run.

    Every finished iteration is written as its own small Parquet folder
    ``<path>/attempt=<a>/iteration=<n>`` (one file, replaced whole if the
    iteration is written again).  On load, the latest attempt's iterations
    count from -1 up to the first one missing or incomplete.  ``data`` names
    the points; iterations over other points are ignored.
    """

    SCHEMA = T.StructType([
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centre", T.ArrayType(T.DoubleType())),
        T.StructField("size", T.LongType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("moved", T.LongType()),
        T.StructField("seed_key", T.LongType()),
        T.StructField("data", T.StringType()),
    ])

    def __init__(self, spark: SparkSession, path: str, data: str):
        self.spark = spark
        self.data = data
        self.path = path.rstrip("/")

    def save(self, attempt: int, rec: IterationRecord, seeds=None) -> None:
        rows = []
        for c, centre in enumerate(rec.centres):
            rows.append((c, [float(v) for v in centre],
                         None if rec.sizes is None else int(rec.sizes[c]),
                         rec.cost, rec.moved,
                         None if seeds is None else int(seeds[c][0]), self.data))
        (self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1)
         .write.mode("overwrite")
         .parquet(f"{self.path}/attempt={attempt}/iteration={rec.iteration}"))

    def load(self, k: int):
        """``(attempt, records, seeds)`` of the latest stored attempt, or None."""
        schema = T.StructType(list(self.SCHEMA.fields)
                              + [T.StructField("attempt", T.IntegerType()),
                                 T.StructField("iteration", T.IntegerType())])
        stored = read_if_written(self.spark, self.path, schema)
        rows = [] if stored is None else stored.where(F.col("data") == self.data).collect()
        if not rows:
            return None
        attempt = max(r["attempt"] for r in rows)
        by_it: dict[int, list] = {}
        for r in rows:
            if r["attempt"] == attempt:
                by_it.setdefault(r["iteration"], []).append(r)
        records, seeds = [], None
        it = -1
        while it in by_it and len(by_it[it]) == k:
            rs = sorted(by_it[it], key=lambda r: r["cluster"])
            if it == -1:
                seeds = [(r["seed_key"], None) for r in rs]
            sizes = None if rs[0]["size"] is None else [r["size"] for r in rs]
            records.append(IterationRecord(it, [list(r["centre"]) for r in rs], sizes,
                                           rs[0]["cost"], rs[0]["moved"]))
            it += 1
        if not records:
            return None
        return attempt, records, seeds


# ---------------------------------------------------------------- the run

def _run_attempt(points: DataFrame, m: int, params: KMeansParams, attempt: int,
                 store: IterationStore | None, resume: tuple | None,
                 on_iteration=None, given_seeds=None) -> KMeansResult:
    if resume is not None:
        _, records, seeds = resume
    else:
        seeds = given_seeds or draw_seeds(points, m, params.k, params.seed, attempt)
        start = offset_centres([s for _, s in seeds], params.offset)
        if params.update == MIDPOINT:   # this mode keeps its centres in 32 bits
            start = [[float(np.float32(v)) for v in c] for c in start]
        records = [IterationRecord(-1, start, None)]
        if store is not None:
            store.save(attempt, records[0], seeds)
    centres = records[-1].centres
    previous = records[-2].centres if len(records) >= 2 else None
    it = records[-1].iteration + 1
    while it < params.iterations:
        res = step(points, centres, m, params, previous if params.track_cost else None, ordered=params.update == MIDPOINT)
        empty = [c for c in range(params.k) if c not in res.sizes]
        if empty:
            raise EmptyClusterError(json.dumps({"attempt": attempt, "iteration": it, "empty": empty}))
        new = [res.new_centres[c] for c in range(params.k)]
        rec = IterationRecord(it, new, [res.sizes[c] for c in range(params.k)], res.cost, res.moved)
        records.append(rec)
        if store is not None:
            store.save(attempt, rec)
        if on_iteration is not None:
            on_iteration(rec)
        previous, centres = centres, rec.centres
        it += 1
    return KMeansResult(params, attempt, seeds, records)


def materialize(points: DataFrame) -> DataFrame:
    """Cache the points and cut their lineage with a checkpoint.

    Every iteration builds a new plan on top of the points; without the cut,
    each would re-analyse the whole ingestion lineage, and a lost executor
    would recompute it.  The points are cached first so the checkpoint does
    not compute them twice; the checkpoint lives in the session's shared
    checkpoint folder.
    """
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    cached.unpersist()
    return out


def fit(points: DataFrame, m: int, params: KMeansParams, state_path: str | None = None,
        on_iteration=None, seeds: list[tuple[int, list[float]]] | None = None,
        reuse_points: bool = False) -> KMeansResult:
    """Run k-means on prepared points (see ``prepare_points``).

    Attempts 0, 1, ... up to ``params.max_attempts``; an attempt that leaves a
    cluster empty is discarded.  With one attempt, an empty cluster raises
    ``EmptyClusterError``; with more, running out raises ``NoValidAttemptError``.
    ``state_path`` stores every finished iteration, and a rerun with the same
    arguments continues from the last stored one instead of reseeding.
    ``seeds`` (``(key, features)`` per cluster) replaces the first attempt's draw.
    ``reuse_points`` uses ``points`` as given (already materialized and owned
    by the caller) instead of caching and checkpointing them here.
    """
    if params.update not in (MEAN, MIDPOINT):
        raise ValueError(f"unknown update {params.update!r}")
    if params.update == MIDPOINT:       # folds follow the keys: sort once, not in every iteration
        points, reuse_points = in_key_order(points), False
    cached = points if reuse_points else materialize(points)
    store = IterationStore(points.sparkSession, state_path, digest(cached)) if state_path else None
    resume = store.load(params.k) if store is not None else None
    first = resume[0] if resume is not None else 0
    failures: list[tuple[int, int, list[int]]] = []
    try:
        for attempt in range(first, params.max_attempts):
            again = resume if resume is not None and resume[0] == attempt else None
            try:
                result = _run_attempt(cached, m, params, attempt, store, again, on_iteration,
                                      seeds if attempt == first else None)
                result.failures = failures
                return result
            except EmptyClusterError as e:
                info = json.loads(str(e))
                failures.append((info["attempt"], info["iteration"], info["empty"]))
                if params.max_attempts == 1:
                    raise
        raise NoValidAttemptError(
            f"no attempt out of {params.max_attempts} kept every cluster non-empty: {failures}", failures)
    finally:
        if not reuse_points:
            cached.unpersist()


def digest(df: DataFrame) -> str:
    """Tells tables with different rows apart, whatever their order: row count and summed row hashes."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()
    return f"{row[0]}:{row[1]}"


def run_id(*parts) -> str:
    """A stable folder name for a run's state, from its arguments."""
    return uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(parts, sort_keys=True, default=str)).hex


# ---------------------------------------------------------------- frames

CENTRE_SCHEMA = "cluster int, centre array<double>, size bigint"
TRACE_SCHEMA = "iteration int, cluster int, centre array<double>, size bigint"


def centres_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    rows = [(c, [float(v) for v in centre], int(result.sizes[c]))
            for c, centre in enumerate(result.centres)]
    return spark.createDataFrame(rows, CENTRE_SCHEMA)


def trace_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    rows = []
    for rec in result.records:
        for c, centre in enumerate(rec.centres):
            rows.append((rec.iteration, c, [float(v) for v in centre],
                         None if rec.sizes is None else int(rec.sizes[c])))
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def cost_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    rows = [(r.iteration, float(r.cost), int(r.moved)) for r in result.records if r.iteration >= 0]
    return spark.createDataFrame(rows, "iteration int, cost double, moved bigint")


def total_cost(points: DataFrame, centres: list[list[float]], m: int) -> float:
    """Sum over points of the squared distance to the nearest centre."""
    return float(label_points(points, centres, m).agg(F.sum("d2")).first()[0])
