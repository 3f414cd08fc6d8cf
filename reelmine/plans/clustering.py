"""End-to-end clustering jobs over the points and initial_centroids tables.

Each k-means job keeps a round log, ``rounds``, written once per round as
the round finishes: the round's centroids are their own output
(``rounds/output=centroids/iteration=<i>``) and its cost is appended to the
cost history (``rounds/output=cost``). Both go out in one write that replaces
only that round's folders, so a replayed round is not written twice.
``resume_kmeans`` continues an equal run on the same output folder after the
last round whose cost was recorded.

Centroids and costs are plain doubles; sums run in whatever order Spark's
partial aggregation meets the rows, so the last bits may differ from run to
run on different partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelmine.operators import clustering as ops
from reelmine.plans.common import output_dir, save, start_run, write_report
from reelmine.sources import tables


def _centroid_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("iteration").cast("int"), F.col("cluster").cast("int"), "centroid")


ROUND_LOG = "output string, iteration int, cluster int, centroid array<double>, cost double"


def _centroid_path(out: str) -> str:
    return f"{out}/rounds/output=centroids"


def _cost_path(out: str) -> str:
    return f"{out}/rounds/output=cost"


def _completed_rounds(spark: SparkSession, out: str) -> list[ops.Round]:
    """Rounds already recorded in ``out``: a round counts once its cost is written."""
    try:
        costs = spark.read.parquet(_cost_path(out)).select("iteration", "cost").collect()
    except AnalysisException:
        return []
    done = sorted((r.iteration, r.cost) for r in costs)
    if not done:
        return []
    cents = spark.read.parquet(_centroid_path(out)).where(F.col("iteration") <= done[-1][0]).collect()
    by_round: dict[int, list] = {}
    for r in cents:
        by_round.setdefault(r.iteration, []).append((r.cluster, list(r.centroid)))
    return [ops.Round(it, [c for _, c in sorted(by_round[it])], cost) for it, cost in done]


def _record_round(spark: SparkSession, out: str, rnd: ops.Round, first: bool) -> None:
    """One write per round: its centroids and its cost, replacing only this round's folders.

    The ``first`` round of a run replaces all rounds of earlier runs.
    """
    rows = [("centroids", rnd.iteration, j, [float(v) for v in c], None) for j, c in enumerate(rnd.centroids)]
    rows.append(("cost", rnd.iteration, None, None, float(rnd.cost)))
    (
        spark.createDataFrame(rows, ROUND_LOG)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if first else "dynamic")
        .partitionBy("output", "iteration")
        .parquet(f"{out}/rounds")
    )


def run_kmeans(
    spark: SparkSession,
    points: DataFrame,
    centroids: DataFrame,
    out: str,
    k: int,
    iterations: int,
    norm: str = "l2",
    update: str = "mean",
    stop_after: int | None = None,
    on_round=None,
    resume: bool = False,
) -> list[ops.Round]:
    """Run k-means into ``out``; returns all completed rounds.

    A run starts afresh and replaces the rounds of earlier ones. With
    ``resume`` it continues after the last recorded round, which must come from
    the same settings, centroids and points; else it raises ``ValueError``.

    ``stop_after`` ends the run after that round, as a stopped job would.
    ``on_round(round)`` writes extra outputs before the round is recorded, so a
    stop between the two repeats both.
    """
    init = ops.initial_centroids(centroids, k)
    dim = len(init[0])
    done = _completed_rounds(spark, out) if resume else []
    settings = {"k": k, "norm": norm, "update": update, "initial_centroids": [[float(v) for v in c] for c in init]}
    start_run(spark, out, settings, points.select("features"), resume, bool(done))
    if not done:
        write_report(spark, out, "kmeans", {"invalid_points": ops.invalid_point_count(points, dim)})
    current = done[-1].centroids if done else init
    start = done[-1].iteration + 1 if done else 1
    px = ops.prepare_points(points, dim)
    try:
        for rnd in ops.kmeans_rounds(px, current, iterations, norm, update, start_iteration=start):
            if on_round is not None:
                on_round(rnd)
            _record_round(spark, out, rnd, first=not done)
            done.append(rnd)
            if stop_after is not None and rnd.iteration >= stop_after:
                break
    finally:
        px.unpersist()
    return done


def _centroid_output(spark: SparkSession, out: str) -> DataFrame:
    return _centroid_rows(spark.read.parquet(_centroid_path(out)))


def _kmeans_job(spark, tables_dir, out_dir, job, k, iterations, norm, update) -> DataFrame:
    out = output_dir(spark, job, out_dir)
    run_kmeans(
        spark,
        tables.points(spark, tables_dir),
        tables.initial_centroids(spark, tables_dir),
        out,
        k,
        iterations,
        norm,
        update,
    )
    return _centroid_output(spark, out)


def kmeans_l2(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """K-means with squared Euclidean distance: every round's centroids."""
    return _kmeans_job(spark, tables_dir, out_dir, "kmeans_l2", k, iterations, "l2", "mean")


def kmeans_l1(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """K-means with Manhattan distance and a mean update: every round's centroids."""
    return _kmeans_job(spark, tables_dir, out_dir, "kmeans_l1", k, iterations, "l1", "mean")


def kmedians(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """K-medians: Manhattan distance and an exact coordinate-wise median update."""
    return _kmeans_job(spark, tables_dir, out_dir, "kmedians", k, iterations, "l1", "median")


def kmeans_cost_history(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 8,
    iterations: int = 10,
    norm: str = "l2",
) -> DataFrame:
    """Cost of every round, measured against the centroids entering that round."""
    out = output_dir(spark, "kmeans_cost_history", out_dir)
    run_kmeans(
        spark, tables.points(spark, tables_dir), tables.initial_centroids(spark, tables_dir), out, k, iterations, norm
    )
    return spark.read.parquet(_cost_path(out)).select(F.col("iteration").cast("int"), "cost")


def resume_kmeans(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 8,
    iterations: int = 10,
    stop_after: int | None = None,
) -> DataFrame:
    """K-means that survives a stop: a run on the same folder continues after the last
    recorded round. Without ``out_dir`` the job demonstrates it: it stops halfway
    and is started again."""
    out = output_dir(spark, "resume_kmeans", out_dir)
    points, cents = tables.points(spark, tables_dir), tables.initial_centroids(spark, tables_dir)
    if stop_after is None and out_dir is None:
        stop_after = max(1, iterations // 2)
    if stop_after is not None:
        run_kmeans(spark, points, cents, out, k, iterations, stop_after=stop_after, resume=True)
    run_kmeans(spark, points, cents, out, k, iterations, resume=True)
    return _centroid_output(spark, out)


def assign_clusters(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, norm: str = "l2"
) -> DataFrame:
    """Every valid point with its nearest initial centroid and the distance to it."""
    out = output_dir(spark, "assign_clusters", out_dir)
    init = ops.initial_centroids(tables.initial_centroids(spark, tables_dir), k)
    px = ops.valid_points(tables.points(spark, tables_dir), len(init[0]))
    assigned = ops.assign(px, init, norm).select("point_id", F.col("cluster").cast("int"), "distance")
    return save(assigned, f"{out}/assignments")


def cluster_sizes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """Size and summed squared distance of each final k-means cluster (empty ones included)."""
    out = output_dir(spark, "cluster_sizes", out_dir)
    points = tables.points(spark, tables_dir)
    rounds = run_kmeans(spark, points, tables.initial_centroids(spark, tables_dir), f"{out}/kmeans", k, iterations)
    final = rounds[-1].centroids
    px = ops.valid_points(points, len(final[0]))
    stats = ops.assign(px, final, "l2").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("distance").alias("sum_distance")
    )
    every = spark.createDataFrame([(j,) for j in range(len(final))], "cluster int")
    sizes = every.join(stats, "cluster", "left").select(
        "cluster",
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
        F.coalesce("sum_distance", F.lit(0.0)).alias("sum_distance"),
    )
    return save(sizes, f"{out}/cluster_sizes")


def kmeans_cost_by_k(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Final k-means cost for every k from 1 to the number of initial centroids.

    All k run side by side: each round is one pass over the points for every k.
    """
    out = output_dir(spark, "kmeans_cost_by_k", out_dir)
    cents = tables.initial_centroids(spark, tables_dir)
    n_init = cents.count()
    models = {k: ops.initial_centroids(cents, k) for k in range(1, n_init + 1)}
    px = ops.prepare_points(tables.points(spark, tables_dir), len(models[1][0]))
    try:
        final = ops.kmeans_many(px, models, iterations)
        costs = ops.costs_many(px, final)
    finally:
        px.unpersist()
    rows = [(k, len(final[k]), float(costs.get(k, 0.0))) for k in sorted(final)]
    df = spark.createDataFrame(rows, "k int, n_clusters int, final_cost double")
    return save(df, f"{out}/cost_by_k")


def approx_cluster_medians(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, accuracy: int = 10_000
) -> DataFrame:
    """Approximate coordinate-wise medians per initial cluster after one Manhattan assignment."""
    out = output_dir(spark, "approx_cluster_medians", out_dir)
    init = ops.initial_centroids(tables.initial_centroids(spark, tables_dir), k)
    dim = len(init[0])
    assigned = ops.assign(ops.valid_points(tables.points(spark, tables_dir), dim), init, "l1")
    med = ops.approx_medians(assigned, dim, accuracy).select(
        F.col("cluster").cast("int"), F.col("dim").cast("int"), "median"
    )
    return save(med, f"{out}/medians")


def kmeans_free_init(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 8,
    max_iterations: int = 100,
    seed: int = 7,
) -> DataFrame:
    """K-means that picks its own initial centroids (k-means||) and runs until stable.

    Uses Spark MLlib's distributed k-means. Returns per cluster its centroid,
    its number of points and their summed squared distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    out = output_dir(spark, "kmeans_free_init", out_dir)
    points = tables.points(spark, tables_dir)
    dim = (
        points.where(F.col("features").isNotNull())
        .groupBy(F.size("features").alias("d"))
        .count()
        .orderBy(F.desc("count"), "d")
        .first()
        .d
    )
    px = ops.prepare_points(points, dim)
    try:
        vec = VectorAssembler(inputCols=ops.coord_cols(dim), outputCol="fv").transform(px)
        model = KMeans(k=k, maxIter=max_iterations, tol=1e-6, seed=seed, featuresCol="fv").fit(vec)
        centers = [[float(v) for v in c] for c in model.clusterCenters()]
        stats = (
            ops.assign(px, centers, "l2")
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum("distance").alias("sum_distance"))
            .collect()
        )
    finally:
        px.unpersist()
    by = {r.cluster: r for r in stats}
    rows = [
        (j, c, int(by[j].n_points) if j in by else 0,
         float(by[j].sum_distance) if j in by else 0.0)
        for j, c in enumerate(centers)
    ]
    df = spark.createDataFrame(rows, "cluster int, centroid array<double>, n_points bigint, sum_distance double")
    return save(df, f"{out}/clusters")
