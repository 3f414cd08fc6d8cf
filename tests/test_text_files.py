"""Jobs over folders of text files give what the same lines give as a table."""

import pytest
from pyspark.sql import functions as F

from reelmine.operators import ratings as rating_ops
from reelmine.plans import text_jobs
from reelmine.plans.ingest import feed_lines
from reelmine.sources import lines as parsers
from tests.conftest import tables_dir


def write_files(lines, folder, files):
    ordered = lines.repartitionByRange(files, "line_id").sortWithinPartitions("line_id")
    ordered.select("line").write.option("lineSep", "\n").text(folder)
    return folder


@pytest.mark.parametrize("files", [1, 3])
def test_genre_report(spark, out_dir, files):
    d = tables_dir("sf0.001")
    feeds = {"ratings": parsers.parse_rating_lines, "genres": parsers.parse_genre_lines, "titles": parsers.parse_title_lines}
    paths = [write_files(feed_lines(spark, d, feed), f"{out_dir}/{feed}", files) for feed in feeds]
    got = text_jobs.text_files_genre_report(spark, *paths, out_dir=f"{out_dir}/out")
    want = rating_ops.genre_period_report(*(parse(feed_lines(spark, d, feed)).valid for feed, parse in feeds.items()))
    key = lambda r: (r.genre, r.period)
    rows = [[(*key(r), r.n_rated, r.review_count, r.movie_id, r.title) for r in sorted(df.collect(), key=key)] for df in (got, want)]
    assert rows[0] == rows[1]
    assert spark.read.text(f"{out_dir}/out/lines").count() >= len(rows[0])


def test_kmeans_starts_from_the_centroid_file(spark, out_dir):
    d = tables_dir("sf0.001")
    lines = feed_lines(spark, d, "points")
    good = parsers.parse_point_lines(lines).valid.where(F.size("features") == 8)
    start = write_files(lines.join(good.select("line_id"), "line_id", "left_semi"), f"{out_dir}/start", 1)
    got = text_jobs.text_files_kmeans(spark, write_files(lines, f"{out_dir}/points", 3), start, f"{out_dir}/out", k=3, iterations=2)

    points = [r.features for r in good.orderBy("line_id").collect()]
    centroids, want, costs = points[:3], [], []
    for iteration in (1, 2):
        groups, cost = [[] for _ in centroids], 0.0
        for p in points:
            distance, _, i = min((sum((a - b) ** 2 for a, b in zip(p, c)), sum(x * x for x in c), i) for i, c in enumerate(centroids))
            groups[i].append(p)
            cost += distance
        costs.append(cost)
        centroids = [[sum(x) / len(g) for x in zip(*g)] for g in groups if g]
        want += [(iteration, i, c) for i, c in enumerate(centroids)]
    rows = sorted((r.iteration, r.cluster, r.centroid) for r in got.collect())
    assert [r[:2] for r in rows] == [w[:2] for w in want]
    assert all(r[2] == pytest.approx(w[2]) for r, w in zip(rows, want))
    written = spark.read.text(f"{out_dir}/out/lines/costs").orderBy("iteration").collect()
    assert [float(r.value) for r in written] == pytest.approx(costs)
