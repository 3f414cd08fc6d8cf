"""K-means on sparse vectors, which list only the dimensions they have.

A vector is ``at`` (dimension numbers, ascending) and ``values``. The distance
to a centre ``c`` is the sum over the listed dimensions of ``x * (x - 2c)``,
plus the centre's sum of squares, so absent dimensions cost neither space nor
time. A round is one pass over the vectors: each task sums the vectors by
cluster and returns these sums alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A function from the dimensions, the values and the first place of each vector to a cluster for each vector.
Chooser = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def largest_of(dimensions: list[int]) -> Chooser:
    """Clusters by the dimension, among those given, in which a vector is largest; ties go to the first."""

    def choose(at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        held = np.where(at[:, None] == np.array(dimensions), values[:, None], 0.0)
        return np.add.reduceat(held, starts).argmax(axis=1)

    return choose


def nearest_to(centres: np.ndarray) -> Chooser:
    """Clusters by squared distance; ties go to the centre with the smaller sum of squares, then to the earlier one."""
    squares = (centres**2).sum(axis=1)
    order = np.argsort(squares, kind="stable")

    def choose(at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        parts = values[:, None] * (values[:, None] - 2 * centres.T[at][:, order])
        return order[(np.add.reduceat(parts, starts) + squares[order]).argmin(axis=1)]

    return choose


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All dimensions and values of a batch, and where each vector starts."""
    at, values = batch.column("at"), batch.column("values")
    starts = at.offsets.to_numpy()[:-1] - at.offsets[0].as_py()
    return at.flatten().to_numpy(), values.flatten().to_numpy(), starts


def centre_vectors(vectors: DataFrame, choose: Chooser, n_clusters: int, n_dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors and mean vector of each cluster that has any, in the order of the clusters."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last column counts the vectors
        sums = np.zeros((n_clusters, n_dimensions + 1))
        for batch in batches:
            if batch.num_rows:
                at, values, starts = _lists(batch)
                clusters = choose(at, values, starts)
                np.add.at(sums, (np.repeat(clusters, np.diff(np.append(starts, len(at)))), at), values)
                sums[:, -1] += np.bincount(clusters, minlength=n_clusters)
        cluster, column = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "dimension": column, "total": sums[cluster, column]})

    totals = vectors.select("at", "values").mapInArrow(add, "cluster long, dimension long, total double")
    sums = np.zeros((n_clusters, n_dimensions + 1))
    for row in totals.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).collect():
        sums[row["cluster"], row["dimension"]] = row["total"]
    sums = sums[sums[:, -1] > 0]
    return sums[:, -1].astype(np.int64), sums[:, :-1] / sums[:, -1:]


def assign_vectors(vectors: DataFrame, choose: Chooser, name: str) -> DataFrame:
    """Replace ``at`` and ``values`` by the number of each vector's cluster."""
    kept = [c for c in vectors.columns if c not in ("at", "values")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = choose(*_lists(batch)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(clusters, pa.int32())], names=[*kept, name])

    return vectors.mapInArrow(run, ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept) + f", {name} int")


def sparse_kmeans(vectors: DataFrame, start: Chooser, n_clusters: int, n_dimensions: int, rounds: int) -> np.ndarray:
    """The centres after ``rounds`` rounds that begin with the clusters of ``start``.

    Each round moves the centres to the means of their vectors and drops
    clusters without any; the others are renumbered in order. No vector may be
    empty.
    """
    choose, centres = start, np.zeros((n_clusters, n_dimensions))
    for _ in range(rounds):
        _, centres = centre_vectors(vectors, choose, len(centres), n_dimensions)
        choose = nearest_to(centres)
    return centres
