"""K-means and k-medians from given initial centroids.

Rules
-----
* Distance ``l2`` is the squared Euclidean distance (no square root); ``l1``
  is the Manhattan distance.
* A point goes to its nearest centroid; ties go to the centroid with the
  smaller sum of squared coordinates, then to the smaller cluster number,
  under either distance.
* The update is the coordinate-wise mean (``update="mean"``) or median
  (``update="median"``; the mean of the two middle values for an even count).
* A cluster that receives no point vanishes, and the survivors are renumbered
  0, 1, ... in their previous order.
* There is no convergence test: exactly ``iterations`` rounds. The cost of
  round i is measured against the centroids entering round i.

Plan
----
Points are validated, flattened into one double column per coordinate and
persisted once. The k centroids are small (k rows of d values) and travel to
the tasks as literals inside one arithmetic expression per centroid, so the
assignment is plain code-generated arithmetic, with no join and no Python.
Each round is one partially aggregated group-by on the cluster number: a
cluster holding a third of all points is summed inside the input tasks, and
only k rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NORMS = ("l2", "l1")
UPDATES = ("mean", "median")


def _check(norm: str, update: str = "mean") -> None:
    if norm not in NORMS:
        raise ValueError(f"norm must be one of {NORMS}, got {norm!r}")
    if update not in UPDATES:
        raise ValueError(f"update must be one of {UPDATES}, got {update!r}")


def coord_cols(dim: int) -> list[str]:
    return [f"x{i}" for i in range(dim)]


def valid_points(points: DataFrame, dim: int, id_col: str | None = "point_id") -> DataFrame:
    """Points with a non-null vector of exactly ``dim`` non-null coordinates,
    flattened into columns x0 ... x{dim-1} (plus ``id_col`` when given)."""
    feats = F.col("features")
    ok = feats.isNotNull() & (F.size(feats) == dim) & F.forall(feats, lambda v: v.isNotNull())
    keep = [id_col] if id_col else []
    return points.where(ok).select(*keep, *[F.get(feats, i).alias(c) for i, c in enumerate(coord_cols(dim))])


def invalid_point_count(points: DataFrame, dim: int) -> int:
    feats = F.col("features")
    ok = feats.isNotNull() & (F.size(feats) == dim) & F.forall(feats, lambda v: v.isNotNull())
    return points.where(~F.coalesce(ok, F.lit(False))).count()


def initial_centroids(centroids: DataFrame, k: int) -> list[list[float]]:
    """The initial centroids with cluster number below ``k``, in cluster order.

    At most k rows reach the driver.
    """
    if int(k) != k or k < 1:
        raise ValueError(f"k must be an integer of at least 1, got {k!r}")
    rows = centroids.where(F.col("cluster") < k).orderBy("cluster").select("centroid").collect()
    vectors = [list(r.centroid) for r in rows]
    if not vectors:
        raise ValueError("no initial centroid below k")
    dims = {len(v) for v in vectors}
    if len(dims) != 1 or any(x is None for v in vectors for x in v):
        raise ValueError("initial centroids must share one dimension and hold no null")
    return vectors


def _sq_norm(c: list[float]) -> float:
    total = 0.0
    for v in c:
        total += v * v
    return total


def _double_literal(v: float) -> str:
    """A SQL double literal that reads back to exactly ``v``."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{v}' AS DOUBLE)"
    return f"({v!r}D)"


def distance_sql(c: list[float], norm: str) -> str:
    """SQL for the distance of the flattened point to centroid ``c``, summed in coordinate order."""
    terms = []
    for i, v in enumerate(c):
        diff = f"(x{i} - {_double_literal(v)})"
        terms.append(f"({diff} * {diff})" if norm == "l2" else f"abs{diff}")
    return " + ".join(terms)


def distance_expr(c: list[float], norm: str) -> Column:
    return F.expr(distance_sql(c, norm))


def _tie_order(centroids: list[list[float]]) -> list[int]:
    """Centroid numbers in tie-break order: smaller sum of squares first, then smaller number."""
    return sorted(range(len(centroids)), key=lambda j: (_sq_norm(centroids[j]), j))


def with_nearest(
    points_x: DataFrame, centroids: list[list[float]], norm: str, prefix: str = ""
) -> DataFrame:
    """Add ``{prefix}distance`` and ``{prefix}cluster`` of the nearest centroid.

    Each distance is computed once as its own column; the nearest is their
    ``least``, and its number is the first centroid, in tie-break order,
    whose distance equals it. All plain arithmetic, so the projection stays
    inside whole-stage code generation. The expressions are handed over as
    SQL text: one call per projection however many centroids there are.
    """
    dcols = [f"_{prefix}d{j}" for j in range(len(centroids))]
    dist = f"{prefix}distance"
    with_d = points_x.selectExpr(
        "*", *[f"{distance_sql(c, norm)} AS {name}" for c, name in zip(centroids, dcols)]
    )
    nearest_d = f"least({', '.join(dcols)})" if len(dcols) > 1 else dcols[0]
    pick = ", ".join(f"CASE WHEN {dcols[j]} = {dist} THEN {j} END" for j in _tie_order(centroids))
    keep = [c for c in points_x.columns]
    return with_d.selectExpr("*", f"{nearest_d} AS {dist}").selectExpr(
        *keep, dist, f"coalesce({pick}) AS {prefix}cluster"
    )


def assign(points_x: DataFrame, centroids: list[list[float]], norm: str = "l2") -> DataFrame:
    """Add ``cluster`` and ``distance`` (to the nearest centroid) to flattened points."""
    _check(norm)
    return with_nearest(points_x, centroids, norm)


@dataclass
class Round:
    """One completed round: the centroids it produced and the cost of its assignment."""

    iteration: int
    centroids: list[list[float]]
    cost: float


def _mean_update(assigned: DataFrame, dim: int) -> tuple[list[list[float]], float]:
    rows = (
        assigned.groupBy("cluster")
        .agg(F.sum("distance").alias("cost"), *[F.avg(c).alias(c) for c in coord_cols(dim)])
        .collect()
    )
    rows.sort(key=lambda r: r.cluster)
    cost = sum(r.cost for r in rows)
    return [[r[c] for c in coord_cols(dim)] for r in rows], cost


def _median_update(assigned: DataFrame, dim: int) -> tuple[list[list[float]], float]:
    rows, cost = _exact_median_rows(assigned, dim)
    by_cluster: dict[int, list[float]] = {}
    for cluster, d, median in rows:
        by_cluster.setdefault(cluster, [0.0] * dim)[d] = median
    return [by_cluster[c] for c in sorted(by_cluster)], cost


def lloyd_round(
    points_x: DataFrame, centroids: list[list[float]], norm: str = "l2", update: str = "mean"
) -> tuple[list[list[float]], float]:
    """One assignment and update. Returns the renumbered surviving centroids and the cost."""
    _check(norm, update)
    dim = len(centroids[0])
    assigned = assign(points_x, centroids, norm)
    if update == "mean":
        return _mean_update(assigned, dim)
    return _median_update(assigned, dim)


def kmeans_rounds(
    points_x: DataFrame,
    centroids: list[list[float]],
    iterations: int,
    norm: str = "l2",
    update: str = "mean",
    start_iteration: int = 1,
):
    """Yield :class:`Round` for iterations ``start_iteration`` ... ``iterations``.

    ``points_x`` should be persisted by the caller; each round is one Spark job.
    """
    _check(norm, update)
    if int(iterations) != iterations or iterations < 1:
        raise ValueError(f"iterations must be an integer of at least 1, got {iterations!r}")
    current = centroids
    for it in range(start_iteration, iterations + 1):
        if not current:
            return
        current, cost = lloyd_round(points_x, current, norm, update)
        yield Round(it, current, cost)


def prepare_points(points: DataFrame, dim: int, id_col: str | None = "point_id") -> DataFrame:
    """Valid flattened points, persisted for the rounds that reuse them."""
    return valid_points(points, dim, id_col).persist(StorageLevel.MEMORY_AND_DISK)


def rounds_frame(spark, rounds: list[Round]) -> DataFrame:
    """Rows (iteration, cluster, centroid) for a list of rounds."""
    data = [(r.iteration, j, [float(v) for v in c]) for r in rounds for j, c in enumerate(r.centroids)]
    return spark.createDataFrame(data, "iteration int, cluster int, centroid array<double>").coalesce(1)


def costs_frame(spark, rounds: list[Round]) -> DataFrame:
    return spark.createDataFrame([(r.iteration, float(r.cost)) for r in rounds], "iteration int, cost double").coalesce(1)


# --- several k at once ----------------------------------------------------------------


def _nearest(coords: list[np.ndarray], centroids: list[list[float]], norm: str) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and distance of every point, by the same sums and tie order as :func:`with_nearest`."""
    order = _tie_order(centroids)
    ordered = np.array(centroids, dtype=float)[order]
    distance = np.zeros((len(order), len(coords[0])))
    for x, c in zip(coords, ordered.T):
        diff = x - c[:, None]
        distance += diff * diff if norm == "l2" else np.abs(diff)
    # a distance that is no number counts as the largest
    first = np.where(np.isnan(distance), np.inf, distance).argmin(axis=0)
    return np.array(order)[first], distance[first, np.arange(len(first))]


def _model_totals(points_x: DataFrame, models: dict[int, list[list[float]]], norm: str) -> dict[int, dict[int, list[float]]]:
    """For each model and cluster with points: the sum of every coordinate, the summed distance and the number of points.

    One pass over the points serves all models. Each task adds up its points by
    model and cluster, and returns these sums alone.
    """
    dim = len(next(c for cents in models.values() for c in cents))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {m: np.zeros((dim + 2, len(cents))) for m, cents in models.items()}
        for batch in batches:
            coords = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for m, cents in models.items():
                cluster, distance = _nearest(coords, cents, norm)
                for total, values in zip(sums[m], [*coords, distance, None]):
                    total += np.bincount(cluster, values, len(cents))
        rows = [(m, j, column.tolist()) for m, s in sums.items() for j, column in enumerate(s.T) if column[-1]]
        names = ["model", "cluster", "sums"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(list(zip(names, [pa.int32(), pa.int32(), pa.list_(pa.float64())]))))

    parts = points_x.select(*coord_cols(dim)).mapInArrow(add, "model int, cluster int, sums array<double>")
    totals = parts.groupBy("model", "cluster").agg(F.array(*[F.sum(F.get("sums", i)) for i in range(dim + 2)]).alias("sums"))
    found: dict[int, dict[int, list[float]]] = {m: {} for m in models}
    for row in totals.orderBy("model", "cluster").collect():
        found[row["model"]][row["cluster"]] = row["sums"]
    return found


def kmeans_many(
    points_x: DataFrame, models: dict[int, list[list[float]]], iterations: int, norm: str = "l2"
) -> dict[int, list[list[float]]]:
    """Run one k-means per model key side by side; one Spark job per round for all models.

    Each point is assigned under every model in the same pass, so the number of
    jobs does not grow with the number of models.
    """
    _check(norm)
    current = {m: c for m, c in models.items() if c}
    for _ in range(iterations):
        found = _model_totals(points_x, current, norm)
        current = {m: [[x / n for x in sums] for *sums, _, n in clusters.values()] for m, clusters in found.items()}
    return current


def costs_many(points_x: DataFrame, models: dict[int, list[list[float]]], norm: str = "l2") -> dict[int, float]:
    """Cost of every model's centroids in one pass."""
    found = _model_totals(points_x, models, norm)
    return {m: sum(distance for *_, distance, _ in clusters.values()) for m, clusters in found.items()}


# --- medians -------------------------------------------------------------------------


def _long_coords(assigned: DataFrame, dim: int, with_distance: bool = False) -> DataFrame:
    coords = assigned.select(
        "cluster", *(["distance"] if with_distance else []), F.posexplode(F.array(*coord_cols(dim))).alias("dim", "v")
    )
    if with_distance:
        # the point's distance rides on its first coordinate only, so sums count it once
        coords = coords.withColumn("distance", F.when(F.col("dim") == 0, F.col("distance")).otherwise(F.lit(0.0)))
    return coords


def approx_medians(assigned: DataFrame, dim: int, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per (cluster, dim) from bounded-size quantile summaries.

    The rank error is at most n / ``accuracy`` per group. Columns: cluster, dim, median.
    """
    return (
        _long_coords(assigned, dim)
        .groupBy("cluster", "dim")
        .agg(F.percentile_approx("v", 0.5, accuracy).alias("median"))
    )


def _exact_median_rows(assigned: DataFrame, dim: int, accuracy: int = 10_000):
    """Exact medians as ``[(cluster, dim, median)]`` (k x d rows) and the summed distance.

    Quantile summaries (bounded memory) first bracket the two middle ranks of
    every (cluster, dim); the values inside the bracket are counted per
    distinct value and only that narrow band is ordered, so no task ever sorts
    a whole cluster. A group whose bracket misses a middle rank is redone over
    its full range.
    """
    longf = _long_coords(assigned, dim, with_distance=True).persist(StorageLevel.MEMORY_AND_DISK)
    delta = 3.0 / accuracy
    quantiles = F.array(F.lit(max(0.0, 0.5 - delta)), F.lit(min(1.0, 0.5 + delta)))
    brackets = (
        longf.groupBy("cluster", "dim")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", quantiles, accuracy).alias("q"),
            F.sum("distance").alias("cost"),
        )
        .select("cluster", "dim", "n", F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"), "cost")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        rows = _medians_in_band(longf, brackets).collect()
        cost = sum(r.cost for r in rows if r.cost is not None)
        done = [(r.cluster, r.dim, r.median) for r in rows if r.ok]
        bad = [(r.cluster, r.dim, r.n) for r in rows if not r.ok]
        if bad:
            spark = assigned.sparkSession
            wide = spark.createDataFrame(
                [(c, d, n, float("-inf"), float("inf")) for c, d, n in bad],
                "cluster int, dim int, n long, lo double, hi double",
            )
            done += [(r.cluster, r.dim, r.median) for r in _medians_in_band(longf, wide).collect()]
    finally:
        brackets.unpersist()
        longf.unpersist()
    return done, cost


def exact_medians(assigned: DataFrame, dim: int, accuracy: int = 10_000) -> DataFrame:
    """Exact median per (cluster, dim), the mean of the two middle values for an even count.

    Columns: cluster, dim, median. See :func:`_exact_median_rows` for the plan.
    """
    rows, _ = _exact_median_rows(assigned, dim, accuracy)
    return assigned.sparkSession.createDataFrame(rows, "cluster int, dim int, median double")


def _medians_in_band(longf: DataFrame, brackets: DataFrame) -> DataFrame:
    """Medians from the values inside each group's [lo, hi] band; ``ok`` is false when the
    band does not contain both middle ranks."""
    if "cost" not in brackets.columns:
        brackets = brackets.withColumn("cost", F.lit(0.0))
    b = F.broadcast(brackets.select("cluster", "dim", "n", "lo", "hi", "cost"))  # one row per (cluster, dim)
    tagged = longf.join(b.drop("cost"), ["cluster", "dim"])
    below = tagged.where(F.col("v") < F.col("lo")).groupBy("cluster", "dim").agg(F.count(F.lit(1)).alias("below"))
    band = (
        tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy("cluster", "dim", "n", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("cluster", "dim").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        band.join(F.broadcast(below), ["cluster", "dim"], "left")  # k x d rows at most
        .withColumn("below", F.coalesce("below", F.lit(0)))
        .withColumn("upto", F.sum("c").over(w) + F.col("below"))
        .withColumn("from", F.col("upto") - F.col("c"))
    )
    lo_rank = F.floor((F.col("n") - 1) / 2)
    hi_rank = F.floor(F.col("n") / 2)
    picked = ranked.groupBy("cluster", "dim").agg(
        F.max(F.when((F.col("from") <= lo_rank) & (lo_rank < F.col("upto")), F.col("v"))).alias("a"),
        F.max(F.when((F.col("from") <= hi_rank) & (hi_rank < F.col("upto")), F.col("v"))).alias("b"),
    )
    return (
        b.join(picked, ["cluster", "dim"], "left")
        .select(
            "cluster",
            "dim",
            "n",
            "cost",
            ((F.col("a") + F.col("b")) / 2).alias("median"),
            F.coalesce(F.col("a").isNotNull() & F.col("b").isNotNull(), F.lit(False)).alias("ok"),
        )
    )
