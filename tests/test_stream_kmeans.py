"""K-means over arriving vectors, against a plain version that takes the days one by one."""

import os
import shutil
import tempfile
from collections import defaultdict

import pytest

from reelmine.streaming.clustering import stream_kmeans
from tests.conftest import tables_dir


def plain(arrivals: list[tuple[int, list]], centroids: list[list[float]]) -> list[list[tuple[list[float], int]]]:
    """(centroid, number of vectors) of every cluster at the end of each day."""
    days = defaultdict(list)
    for at, features in arrivals:
        if features is not None and len(features) == len(centroids[0]) and None not in features:
            days[at // 86_400].append(features)
    sums, n, history = [[0.0] * len(c) for c in centroids], [0] * len(centroids), []
    for day in sorted(days):
        for x in days[day]:
            key = lambda j: (sum((a - b) ** 2 for a, b in zip(x, centroids[j])), sum(a * a for a in centroids[j]), j)
            best = min(range(len(centroids)), key=key)
            sums[best] = [a + b for a, b in zip(sums[best], x)]
            n[best] += 1
        centroids = [[a / m for a in s] if m else c for s, m, c in zip(sums, n, centroids)]
        history.append(list(zip(centroids, n)))
    return history


def same(got: list, want: list) -> None:
    assert [r["n_points"] for r in got] == [n for _, n in want]
    for row, (centroid, _) in zip(got, want):
        assert row["centroid"] == pytest.approx(centroid, rel=1e-9)


def write_parts(spark, rows: list[tuple], cuts: list[int]) -> list[str]:
    """The arrivals as one file per part, in order."""
    files = []
    for i, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        folder = tempfile.mkdtemp(prefix="reelmine-part-")
        part = spark.createDataFrame(rows[a:b], "arrival_id long, arrived_at long, features array<double>")
        part.coalesce(1).write.mode("overwrite").parquet(folder)
        path = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.utime(os.path.join(folder, path), (1_000_000 + i, 1_000_000 + i))
        files.append(os.path.join(folder, path))
    return files


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_any_split_and_a_stop_give_the_plain_result(spark, scale):
    tables = tables_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/point_arrivals.parquet").orderBy("arrival_id").collect()]
    start = spark.read.parquet(f"{tables}/initial_centroids.parquet").where("cluster < 8").orderBy("cluster").collect()
    want = plain([r[1:] for r in rows], [r["centroid"] for r in start])
    assert len(want) >= 7
    same(sorted(stream_kmeans(spark, tables).collect()), want[-1])

    source, out = tempfile.mkdtemp(prefix="reelmine-src-"), tempfile.mkdtemp(prefix="reelmine-stream-")
    n = len(rows)
    files = write_parts(spark, rows, [n // 9, n // 3, n // 3 + 5, n // 2])
    for i, file in enumerate(files):
        shutil.copy2(file, f"{source}/{i}.parquet")
        if i == 2:  # stop in the middle of a day, then go on
            stream_kmeans(spark, tables, out, source=source, max_files_per_trigger=1)
    got = stream_kmeans(spark, tables, out, source=source, max_files_per_trigger=1)
    same(sorted(got.collect()), want[-1])
    kept = spark.read.parquet(f"{out}/days").orderBy("day", "cluster").collect()
    assert len(kept) == 8 * (len(want) - 1)
    for i, day in enumerate(want[:-1]):
        same(kept[8 * i : 8 * i + 8], day)


def test_no_arrivals_leave_the_centroids(spark):
    source = tempfile.mkdtemp(prefix="reelmine-src-")
    got = stream_kmeans(spark, tables_dir(), source=source, k=3).collect()
    assert [(r["cluster"], r["n_points"]) for r in got] == [(0, 0), (1, 0), (2, 0)]
