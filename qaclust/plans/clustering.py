"""Clustering jobs: users (and questions) grouped by activity features.

The flagship job reads the users dump, keeps one row per user, takes five
features (Reputation, UpVotes, DownVotes, CreationDate, LastAccessDate, as
32-bit floats and unscaled) and runs 50 iterations of k-means with k = 8,
seeded by an MD5 ranking of ``'42:<attempt>:<Id>'``, restarting with the next
attempt when a cluster empties.  The other jobs vary one thing: features,
k, update rule, distance cap, scaling or what is reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.operators import density
from qaclust.operators import kmeans as km
from qaclust.plans.current import posts_current, user_activity_features, users_current
from qaclust.sources.lines import read_dump_lines
from qaclust.sources.specs import USERS
from qaclust.sources.tables import read_if_written, work_dir

FLAGSHIP_FEATURES = ["Reputation", "UpVotes", "DownVotes", "CreationDate", "LastAccessDate"]
FLAGSHIP = km.KMeansParams(k=8, iterations=50, seed=42)
RESTARTS = 10
DISTANCE_CAP = 999999.0
NEAR, LEAST_NEAR = 0.1, 5     # of density groups, in standard deviations and users

RESTART_FEATURES = ["UpVotes", "DownVotes"]
RESTART_PARAMS = km.KMeansParams(k=5, iterations=5, seed=42, max_attempts=RESTARTS)


def points_of(df: DataFrame, features: list[str], key: str = "Id", feature_type: str = "float") -> DataFrame:
    return km.prepare_points(df, key, features, feature_type)


def user_points(spark: SparkSession, root: str, features=FLAGSHIP_FEATURES) -> DataFrame:
    return points_of(users_current(spark, root, features), features)


def _start_centres(points: DataFrame, m: int, params: km.KMeansParams, attempt: int = 0):
    seeds = km.draw_seeds(points, m, params.k, params.seed, attempt)
    return seeds, km.offset_centres([s for _, s in seeds], params.offset)


# ------------------------------------------------------------- features and seeds

def feature_select(spark: SparkSession, root: str) -> DataFrame:
    """The five clustering features of each current user, in feature order."""
    return users_current(spark, root, FLAGSHIP_FEATURES).select("Id", *FLAGSHIP_FEATURES)


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """Each current user's features as one array of 32-bit floats."""
    return feature_select(spark, root).select(
        "Id", F.array(*[F.col(c).cast("float") for c in FLAGSHIP_FEATURES]).alias("features"))


def seed_sample(spark: SparkSession, root: str) -> DataFrame:
    """The k = 8 seed users: first by MD5 of '42:0:<Id>', ties by Id."""
    pts = user_points(spark, root)
    seeds = km.draw_seeds(pts, len(FLAGSHIP_FEATURES), FLAGSHIP.k, FLAGSHIP.seed, 0)
    rows = [(c, int(key), [float(v) for v in f]) for c, (key, f) in enumerate(seeds)]
    return spark.createDataFrame(rows, "cluster int, Id int, features array<float>")


def seed_offset(spark: SparkSession, root: str) -> DataFrame:
    """The 8 starting centres: seed i plus i + j on coordinate j."""
    pts = user_points(spark, root)
    _, centres = _start_centres(pts, len(FLAGSHIP_FEATURES), FLAGSHIP)
    return spark.createDataFrame([(c, v) for c, v in enumerate(centres)], "cluster int, centre array<double>")


def centre_distances(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance from every current user to each starting centre."""
    pts = user_points(spark, root)
    m = len(FLAGSHIP_FEATURES)
    _, centres = _start_centres(pts, m, FLAGSHIP)
    per_centre = ", ".join(f"named_struct('cluster', {c}, 'distance', SQRT({km.squared_distance(centre, m)}))"
                           for c, centre in enumerate(centres))
    return pts.selectExpr("_key AS Id", f"explode(array({per_centre})) AS _d").select(
        "Id", "_d.cluster", "_d.distance")


def _start_labels(spark: SparkSession, root: str, cap: float | None = None) -> DataFrame:
    pts = user_points(spark, root)
    m = len(FLAGSHIP_FEATURES)
    _, centres = _start_centres(pts, m, FLAGSHIP)
    return km.with_labels(pts, centres, m, cap)


def nearest_centre(spark: SparkSession, root: str) -> DataFrame:
    """Each current user's nearest starting centre, ties to the lowest id."""
    return _start_labels(spark, root).select(F.col("_key").alias("Id"), F.col("label").alias("cluster"))


def nearest_centre_capped(spark: SparkSession, root: str) -> DataFrame:
    """As ``nearest_centre``, but users 999999 or more from every centre go to cluster 0."""
    return _start_labels(spark, root, DISTANCE_CAP).select(
        F.col("_key").alias("Id"), F.col("label").alias("cluster"))


def float_text(value: F.Column) -> F.Column:
    """A 32-bit float of 0 or at least 0.001 in size as Java lays it out, in the fewest digits that identify it."""
    value = value.cast("float")
    # the sum keeps the optimizer from turning integer -> float -> double into integer -> double
    exact = (value + F.lit(0).cast("float")).cast("double")
    digits = F.transform(F.sequence(F.lit(0), F.lit(8)), lambda n: F.call_function(
        "format_string", F.concat(F.lit("%."), n.cast("string"), F.lit("e")), exact))
    shortest = F.filter(digits, lambda s: s.cast("float") == value)[0]
    mantissa, exponent = F.split_part(shortest, F.lit("e"), F.lit(1)), F.split_part(shortest, F.lit("e"), F.lit(2))
    long = F.concat(mantissa, F.when(F.contains(mantissa, F.lit(".")), "").otherwise(".0"), F.lit("E"), exponent.cast("int").cast("string"))
    return F.when(F.abs(value) < 1e7, value.cast("string")).otherwise(long)


def format_assignment(cluster, features: list) -> F.Column:
    """'(cluster,f0,...,fm)' with 32-bit floats such as '101.0' and '1.2345678E7'."""
    return F.concat(F.lit("("), cluster.cast("string"), F.lit(","), F.concat_ws(",", *map(float_text, features)), F.lit(")"))


def assignment_format(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled user rendered as the labelled-output text line."""
    lab = _start_labels(spark, root)
    fn = km.feature_names(len(FLAGSHIP_FEATURES))
    return lab.select(F.col("_key").alias("Id"),
                      format_assignment(F.col("label"), [F.col(n) for n in fn]).alias("line"))


def centre_update_mean(spark: SparkSession, root: str) -> DataFrame:
    """One mean update from the starting labels: per-feature means per cluster."""
    lab = _start_labels(spark, root)
    fn = km.feature_names(len(FLAGSHIP_FEATURES))
    return lab.groupBy(F.col("label").alias("cluster")).agg(
        F.array(*[F.avg(F.col(n).cast("double")) for n in fn]).alias("centre"))


def centre_update_midpoint(spark: SparkSession, root: str) -> DataFrame:
    """One midpoint-fold update from the starting labels, in 32-bit floats, by ascending Id."""
    pts = user_points(spark, root)
    m = len(FLAGSHIP_FEATURES)
    _, centres = _start_centres(pts, m, FLAGSHIP)
    res = km.step(pts, centres, m, replace(FLAGSHIP, update=km.MIDPOINT))
    rows = [(c, [float(v) for v in res.new_centres[c]]) for c in sorted(res.new_centres)]
    return spark.createDataFrame(rows, "cluster int, centre array<float>")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Users per starting-label cluster, 0 to 7, empty clusters included."""
    lab = _start_labels(spark, root)
    counts = lab.groupBy(F.col("label").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    ids = spark.range(FLAGSHIP.k).select(F.col("id").cast("int").alias("cluster"))
    return ids.join(counts, "cluster", "left").select(
        "cluster", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"))


# ------------------------------------------------------------- full runs

def fit_users(spark: SparkSession, root: str, params: km.KMeansParams = FLAGSHIP,
              features=FLAGSHIP_FEATURES, state_path: str | None = None, on_iteration=None) -> km.KMeansResult:
    return km.fit(user_points(spark, root, features), len(features), params, state_path, on_iteration)


def kmeans_fit(spark: SparkSession, root: str) -> DataFrame:
    """Final centres and last-labelling sizes of 50 mean iterations, k = 8."""
    return km.centres_frame(spark, fit_users(spark, root))


def kmeans_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every centre and size per iteration, from the starting centres (-1) on."""
    return km.trace_frame(spark, fit_users(spark, root))


def kmeans_cost_trace(spark: SparkSession, root: str) -> DataFrame:
    """Per iteration: total squared distance to the labelled centres, and users moved."""
    res = fit_users(spark, root, replace(FLAGSHIP, track_cost=True))
    return km.cost_frame(spark, res)


def kmeans_restart(spark: SparkSession, root: str) -> DataFrame:
    """k = 5 on UpVotes and DownVotes, restarting on empty clusters (at most 10 attempts)."""
    res = fit_users(spark, root, RESTART_PARAMS, RESTART_FEATURES)
    return km.centres_frame(spark, res).select(F.lit(res.attempt).alias("attempt"), "*")


def empty_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters left empty, per discarded attempt and the iteration that ended it."""
    try:
        failures = fit_users(spark, root, RESTART_PARAMS, RESTART_FEATURES).failures
    except km.NoValidAttemptError as e:
        failures = e.failures
    rows = [(a, it, c) for a, it, empty in failures for c in empty]
    return spark.createDataFrame(rows, "attempt int, iteration int, cluster int")


def kmeans_k_sweep(spark: SparkSession, root: str, ks=range(2, 13), iterations: int = 20,
                   parallel: int = 4) -> DataFrame:
    """Final cost for k = 2..12 (restarting runs of 20 iterations), to choose k.

    The runs are independent, so they are submitted from a few driver threads
    and their small per-iteration jobs share the cluster; all read the same
    checkpointed points.
    """
    pts = user_points(spark, root)
    m = len(FLAGSHIP_FEATURES)
    cached = km.materialize(pts)

    def run(k: int):
        params = km.KMeansParams(k=k, iterations=iterations, seed=42, max_attempts=RESTARTS)
        try:
            res = km.fit(cached, m, params, reuse_points=True)
        except km.NoValidAttemptError:
            return (k, None, None)
        return (k, res.attempt, km.total_cost(cached, res.centres, m))

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            rows = list(pool.map(run, list(ks)))
    finally:
        cached.unpersist()
    return spark.createDataFrame(rows, "k int, attempt int, cost double")


def standardized(df: DataFrame, features: list[str]) -> DataFrame:
    """Replace each feature by (value - mean) / population deviation; 0 where that is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features]).first()
    cols = []
    for c in features:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if not sd:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select("Id", *cols)


def cluster_users_standardized(spark: SparkSession, root: str) -> DataFrame:
    """k = 8 on standardized features, no seed offset, 50 mean iterations."""
    users = standardized(users_current(spark, root, FLAGSHIP_FEATURES), FLAGSHIP_FEATURES)
    pts = points_of(users, FLAGSHIP_FEATURES, feature_type="double")
    res = km.fit(pts, len(FLAGSHIP_FEATURES), replace(FLAGSHIP, offset=False, feature_type="double"))
    return km.centres_frame(spark, res)


def user_density_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of alike users of any shape, by standardized features, and the outliers that resemble nobody."""
    users = standardized(users_current(spark, root, FLAGSHIP_FEATURES), FLAGSHIP_FEATURES)
    return density.density_groups(users, FLAGSHIP_FEATURES, NEAR, LEAST_NEAR)


ACTIVITY_FEATURES = ["questions", "answers", "comments", "badges", "votes_cast", "reputation"]


def cluster_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """k = 8 over questions, answers, comments, badges, votes cast and reputation, restarting on empty clusters."""
    act = user_activity_features(spark, root)
    res = km.fit(points_of(act, ACTIVITY_FEATURES), len(ACTIVITY_FEATURES), replace(FLAGSHIP, max_attempts=RESTARTS))
    return km.centres_frame(spark, res).select(F.lit(res.attempt).alias("attempt"), "*")


POST_FEATURES = ["Score", "ViewCount", "AnswerCount", "CommentCount", "FavoriteCount"]


def cluster_posts(spark: SparkSession, root: str) -> DataFrame:
    """k = 8 over questions' score, views, answers, comments and favourites."""
    questions = posts_current(spark, root, ["PostTypeId", *POST_FEATURES]).where(F.col("PostTypeId") == 1)
    res = km.fit(points_of(questions, POST_FEATURES), len(POST_FEATURES), FLAGSHIP)
    return km.centres_frame(spark, res)


def cluster_users_2d(spark: SparkSession, root: str) -> DataFrame:
    """k = 4 on Reputation and Views; centres only; no restart."""
    res = fit_users(spark, root, replace(FLAGSHIP, k=4), ["Reputation", "Views"])
    return km.centres_frame(spark, res).select("cluster", "centre")


def labelled_users(users: DataFrame, centres: list[list[float]], attempt: int,
                   features=FLAGSHIP_FEATURES, cap: float | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per user: Id, attempt, nearest of ``centres``, the integer features and the columns to ``carry``."""
    m = len(features)
    pts = users.select("Id", *features, *carry,
                       *[F.col(c).cast("float").alias(n) for c, n in zip(features, km.feature_names(m))])
    lab = km.with_labels(pts, centres, m, cap)
    return lab.select("Id", F.lit(attempt).alias("attempt"), F.col("label").alias("cluster"), *features, *carry)


def kmeans_sampled_fit(spark: SparkSession, root: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """Fit on a seeded random sample of users, then label every user with that model.

    The sample is a Bernoulli draw keyed by a hash of the user Id, so it does
    not depend on partitioning; the labels use the sampled model's final
    centres.
    """
    users = users_current(spark, root, FLAGSHIP_FEATURES)
    keep = (F.xxhash64(F.lit(seed), F.col("Id")) % 1_000_000).cast("double") / 1e6
    sample = users.where(F.abs(keep) < F.lit(fraction))
    res = km.fit(points_of(sample, FLAGSHIP_FEATURES), len(FLAGSHIP_FEATURES),
                 replace(FLAGSHIP, max_attempts=RESTARTS))
    return labelled_users(users, res.centres, res.attempt).select("Id", "cluster")


def model_dir(spark: SparkSession, root: str, params: km.KMeansParams = FLAGSHIP,
              features=FLAGSHIP_FEATURES) -> str:
    """Where the model of these users lines and parameters is stored; other lines have another folder."""
    lines = km.digest(read_dump_lines(spark, root, USERS.dump))
    return f"{work_dir(spark)}/models/{km.run_id(root, lines, params.__dict__, features)}"


def trained_model(spark: SparkSession, root: str) -> DataFrame:
    """The stored flagship model (``cluster, centre, size``); trained and stored once."""
    path = model_dir(spark, root)
    stored = read_if_written(spark, path)
    if stored is not None:
        return stored
    km.centres_frame(spark, fit_users(spark, root)).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_centres(model: DataFrame) -> list[list[float]]:
    """Centres of a stored model, ordered by cluster (k rows)."""
    return [list(r["centre"]) for r in model.orderBy("cluster").collect()]


def score_users(users: DataFrame, centres: list[list[float]], features=FLAGSHIP_FEATURES) -> DataFrame:
    """``Id, cluster``: nearest of ``centres`` for each user."""
    return labelled_users(users, centres, 0, features).select("Id", "cluster")


def score_users_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Label current users with the stored model's final centres (no one-update lag)."""
    centres = model_centres(trained_model(spark, root))
    return score_users(users_current(spark, root, FLAGSHIP_FEATURES), centres)


def kmeans_resume_after_stop(spark: SparkSession, root: str, state_path: str | None = None,
                             on_iteration=None) -> DataFrame:
    """The flagship fit with every iteration stored; a rerun continues where it stopped."""
    if state_path is None:
        state_path = f"{work_dir(spark)}/state/{km.run_id(root, FLAGSHIP.__dict__, FLAGSHIP_FEATURES)}"
    res = fit_users(spark, root, state_path=state_path, on_iteration=on_iteration)
    return km.trace_frame(spark, res)


def cluster_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How users re-sent in the later delivery moved between flagship clusters.

    For every user Id present in both the base and a later delivery, each
    side's latest row (largest line_id) is labelled with the stored flagship
    model; the result counts users per (from_cluster, to_cluster).  One
    grouping by Id holds both versions side by side, so no join is needed.
    """
    from qaclust.plans.current import BASE_DELIVERY, keyed
    from qaclust.sources.specs import SPECS_BY_NAME

    m = len(FLAGSHIP_FEATURES)
    rows = keyed(spark, root, SPECS_BY_NAME["users"], FLAGSHIP_FEATURES)
    version = F.struct("line_id", *FLAGSHIP_FEATURES)
    is_base = F.col("delivery") <= F.lit(BASE_DELIVERY)
    pairs = (rows.groupBy("Id")
             .agg(F.max(F.when(is_base, version)).alias("b"), F.max(F.when(~is_base, version)).alias("l"))
             .where(F.col("b").isNotNull() & F.col("l").isNotNull()))
    centres = model_centres(trained_model(spark, root))
    names = km.feature_names(m)

    def side(df: DataFrame, struct_col: str, out: str) -> DataFrame:
        pts = df.select("*", *[F.col(f"{struct_col}.{c}").cast("float").alias(n)
                               for c, n in zip(FLAGSHIP_FEATURES, names)])
        return km.with_labels(pts, centres, m).drop(*names, "d2").withColumnRenamed("label", out)

    labelled = side(side(pairs, "b", "from_cluster"), "l", "to_cluster")
    return labelled.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("users"))
