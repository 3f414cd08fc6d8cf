import pytest
from pyspark.sql import functions as F

from reelmine.operators import clustering as ops
from reelmine.plans import clustering as jobs
from tests.conftest import tables_dir
from tests.oracle import duck_rows, package_sql

CASES = ["kmeans_l2", "kmeans_l1", "kmedians", "kmeans_cost_history", "assign_clusters", "cluster_sizes", "resume_kmeans"]


def test_cost_by_k_agrees_with_single_runs(spark, out_dir):
    d = tables_dir("sf0.001")
    by_k = {r.k: r for r in jobs.kmeans_cost_by_k(spark, d, out_dir, iterations=4).collect()}
    assert sorted(by_k) == list(range(1, 13))
    for k in (1, 5, 8, 12):
        single = jobs.cluster_sizes(spark, d, None, k=k, iterations=4).collect()
        assert by_k[k].n_clusters == len(single)
        assert by_k[k].final_cost == pytest.approx(sum(r.sum_distance for r in single), rel=1e-9)


def test_l2_cost_never_rises(spark, out_dir):
    costs = [r.cost for r in jobs.kmeans_cost_history(spark, tables_dir("sf0.001"), out_dir).orderBy("iteration").collect()]
    assert all(b <= a + 1e-6 for a, b in zip(costs, costs[1:]))


def test_resume_does_not_redo_rounds(spark, out_dir):
    d = tables_dir("sf0.001")
    jobs.resume_kmeans(spark, d, out_dir, iterations=6, stop_after=2)
    costs = spark.read.parquet(f"{out_dir}/rounds/output=cost")
    assert sorted(r.iteration for r in costs.collect()) == [1, 2, 3, 4, 5, 6]
    again = jobs.resume_kmeans(spark, d, out_dir, iterations=6)
    assert spark.read.parquet(f"{out_dir}/rounds/output=cost").count() == 6
    whole = jobs.kmeans_l2(spark, d, None, iterations=6)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_approx_medians_within_rank_error(spark, out_dir):
    d = tables_dir("sf0.01")
    med = jobs.approx_cluster_medians(spark, d, out_dir)
    cols, rows = duck_rows(package_sql("reelmine.plans", "assign_clusters").replace("lambda j: (p.f[j] - c.centroid[j]) * (p.f[j] - c.centroid[j])", "lambda j: abs(p.f[j] - c.centroid[j])").replace("SELECT point_id, cluster, dist AS distance FROM a1", "SELECT cluster, f FROM a1"), d)
    by = {}
    for cluster, f in rows:
        by.setdefault(cluster, []).append(f)
    for r in med.collect():
        vals = [f[r.dim] for f in by[r.cluster]]
        c = len(vals)
        assert sum(v < r.median for v in vals) <= c / 2 + 0.01 * c
        assert sum(v > r.median for v in vals) <= c / 2 + 0.01 * c


def test_free_init_beats_given_start(spark, out_dir):
    d = tables_dir("sf0.01")
    free = jobs.kmeans_free_init(spark, d, out_dir)
    fixed = jobs.cluster_sizes(spark, d, None)
    assert free.agg(F.sum("n_points")).first()[0] == fixed.agg(F.sum("n_points")).first()[0]
    assert free.agg(F.sum("sum_distance")).first()[0] <= fixed.agg(F.sum("sum_distance")).first()[0] * 1.05


def test_used_folder_does_not_return_old_rounds(spark, out_dir):
    d = tables_dir("sf0.001")
    jobs.kmeans_l2(spark, d, out_dir, k=4, iterations=3)
    again = jobs.kmeans_l2(spark, d, out_dir, k=2, iterations=1)
    assert {r.iteration for r in again.collect()} == {1} and again.count() <= 2
    with pytest.raises(ValueError):
        jobs.resume_kmeans(spark, d, out_dir, k=3, iterations=2)


@pytest.mark.parametrize("norm", ["l2", "l1"])
def test_models_side_by_side_choose_as_single_ones(spark, norm):
    # a grid, so that many points lie as near to one centroid as to another
    points = spark.range(81).selectExpr("CAST(id % 9 AS DOUBLE) AS x0", "CAST(id DIV 9 AS DOUBLE) AS x1").repartition(3)
    models = {k: [[float(i), float(8 - i)] for i in range(0, 2 * k, 2)] + [[50.0, 50.0]] for k in (1, 3, 5)}
    final = ops.kmeans_many(points, models, 3, norm)
    costs = ops.costs_many(points, final, norm)
    for k, start in models.items():
        rounds = list(ops.kmeans_rounds(points, start, 4, norm))
        assert [x for c in final[k] for x in c] == pytest.approx([x for c in rounds[2].centroids for x in c])
        assert costs[k] == pytest.approx(rounds[3].cost)
