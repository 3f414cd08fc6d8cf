"""K-means over vectors that arrive as a stream, with centroids that move once a day.

A vector joins the centroid that was nearest when its UTC day began. When the
day ends, each centroid becomes the mean of all vectors that ever joined it.
What has to survive between micro-batches is one small row per centroid: where
it stood when the open day began, and the sum and number of its vectors. Each
micro-batch adds its own sums, aggregated by Spark, so neither its size nor
where it cuts a day changes the result.

The state goes to two folders in turn. A micro-batch reads the one that the
batch before wrote and never touches it, so a replay after a stop starts from
the same state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelmine.operators import clustering as ops
from reelmine.plans.common import output_dir
from reelmine.sources import tables
from reelmine.streaming.jobs import run_query, table_stream

STATE = "day long, cluster int, centroid array<double>, sums array<double>, n_points long"
CENTROIDS = "cluster int, centroid array<double>, n_points long"


@dataclass(frozen=True)
class State:
    """Where each centroid stood when the open day began, and the sum and number of all its vectors so far."""

    day: int | None
    centroids: list[list[float]]
    sums: list[list[float]]
    n_points: list[int]

    def after_day(self) -> list[list[float]]:
        """The centroids once the open day has ended; one without vectors stays."""
        return [[x / n for x in sums] if n else old for old, sums, n in zip(self.centroids, self.sums, self.n_points)]


def _save(spark: SparkSession, state: State, path: str) -> None:
    rows = [(state.day, j, *of) for j, of in enumerate(zip(state.centroids, state.sums, state.n_points))]
    spark.createDataFrame(rows, STATE).coalesce(1).write.mode("overwrite").parquet(path)


def _load(spark: SparkSession, path: str) -> State:
    rows = spark.read.schema(STATE).parquet(path).orderBy("cluster").collect()
    return State(rows[0]["day"], *([r[name] for r in rows] for name in ("centroid", "sums", "n_points")))


def _centroid_rows(spark: SparkSession, centroids: list[list[float]], n_points: list[int]) -> DataFrame:
    return spark.createDataFrame([(j, *of) for j, of in enumerate(zip(centroids, n_points))], CENTROIDS).coalesce(1)


def add_vectors(state: State, points: DataFrame, on_day_end: Callable[[State], None]) -> State:
    """The state after more vectors, given as ``day`` and flat coordinates.

    Days are taken one after the other, with one aggregation each. Vectors of a
    day that has ended count toward the open one. ``on_day_end`` gets the state
    of every day that ends, before its centroids move.
    """
    coords = ops.coord_cols(len(state.centroids[0]))
    points = points.withColumn("day", F.greatest("day", F.lit(state.day).cast("long")))
    for day in sorted(r["day"] for r in points.select("day").distinct().collect()):
        if state.day is not None and day > state.day:
            on_day_end(state)
            state = replace(state, centroids=state.after_day())
        joined = ops.assign(points.where(F.col("day") == day), state.centroids).groupBy("cluster")
        sums, n_points = list(state.sums), list(state.n_points)
        for row in joined.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in coords]).collect():
            sums[row["cluster"]] = [old + row[c] for old, c in zip(sums[row["cluster"]], coords)]
            n_points[row["cluster"]] += row["n"]
        state = State(day, state.centroids, sums, n_points)
    return state


def stream_kmeans(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    k: int = 8,
) -> DataFrame:
    """Centroids and their numbers of vectors as they are once the latest day has ended.

    Vectors that are null, hold a null or differ in length from the centroids
    are left out. No centroid vanishes or changes its number. The centroids at
    the end of every day but the latest are kept under ``days/day=<day>``, where
    days count from 1970-01-01.
    """
    out = output_dir(spark, "stream_kmeans", out_dir)
    arrivals = table_stream(spark, tables_dir, "point_arrivals", source, max_files_per_trigger)
    start = ops.initial_centroids(tables.initial_centroids(spark, tables_dir), k)
    first = State(None, start, [[0.0] * len(start[0])] * len(start), [0] * len(start))
    dated = arrivals.select(F.floor(F.col("arrived_at") / 86_400).alias("day"), "features")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession

        def keep_day(state: State) -> None:
            _centroid_rows(s, state.after_day(), state.n_points).write.mode("overwrite").parquet(f"{out}/days/day={state.day}")

        points = ops.valid_points(batch, len(start[0]), "day").persist(StorageLevel.MEMORY_AND_DISK)
        before = _load(s, f"{out}/state/{(batch_id - 1) % 2}") if batch_id else first
        _save(s, add_vectors(before, points, keep_day), f"{out}/state/{batch_id % 2}")
        s.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("overwrite").parquet(f"{out}/latest")
        points.unpersist()

    run_query(dated, out, on_batch, "append", trigger_once)
    try:
        batch_id = spark.read.parquet(f"{out}/latest").first()["batch"]
    except AnalysisException:
        return _centroid_rows(spark, start, first.n_points)
    state = _load(spark, f"{out}/state/{batch_id % 2}")
    return _centroid_rows(spark, state.after_day(), state.n_points)
