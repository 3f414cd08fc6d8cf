import pytest
from pyspark.sql import functions as F

from reelmine.operators import graph as ops
from reelmine.plans import graph as jobs
from tests.conftest import tables_dir

CASES = ["out_degrees", "pagerank", "pagerank_history", "top_ranked_nodes", "resume_pagerank"]


def test_small_graph_by_hand(spark, out_dir):
    # 1->2, 1->2, 1->3, 2->1: parallel links, node 3 is a dead end, N = 2.
    links = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 1), (4, None)], "src long, dst long")
    jobs.run_pagerank(spark, links, out_dir, 0.8, 2)
    r1 = {r.node: r.rank for r in spark.read.parquet(f"{out_dir}/ranks/iteration=1").collect()}
    r2 = {r.node: r.rank for r in spark.read.parquet(f"{out_dir}/ranks/iteration=2").collect()}
    assert r1 == pytest.approx({1: 0.5, 2: 0.1 + 0.8 * (2 / 3 * 0.5), 3: 0.1 + 0.8 * (1 / 3 * 0.5)})
    assert r2 == pytest.approx({1: 0.1 + 0.8 * r1[2], 2: 0.1 + 0.8 * 2 / 3 * r1[1], 3: 0.1 + 0.8 / 3 * r1[1]})


def test_source_without_in_edges_contributes_base_rank(spark, out_dir):
    # 1->2, 2->3, 3->2: node 1 has no in-edge, so from round 2 it passes (1 - B) / N.
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "src long, dst long")
    jobs.run_pagerank(spark, links, out_dir, 0.8, 2)
    r2 = {r.node: r.rank for r in spark.read.parquet(f"{out_dir}/ranks/iteration=2").collect()}
    assert r2 == pytest.approx({2: 0.386667, 3: 0.546667}, abs=1e-6)


def test_resume_continues_after_last_round(spark, out_dir):
    d = tables_dir("sf0.001")
    jobs.resume_pagerank(spark, d, out_dir, iterations=4, stop_after=2)
    ranks = spark.read.parquet(f"{out_dir}/ranks")
    assert sorted(r.iteration for r in ranks.select("iteration").distinct().collect()) == [1, 2, 3, 4]
    per_round = ranks.groupBy("iteration").count().collect()
    jobs.resume_pagerank(spark, d, out_dir, iterations=4)
    again = spark.read.parquet(f"{out_dir}/ranks").groupBy("iteration").count().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, per_round))


def _brute_pagerank(edges, damping, rounds):
    sources = sorted({s for s, _ in edges})
    n = len(sources)
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    has_in = {d for _, d in edges}
    rank = {s: 1.0 / n for s in sources}
    for t in range(1, rounds + 1):
        nxt = {}
        for s, d in edges:
            r = rank.get(s, (1.0 - damping) / n) if t > 1 else 1.0 / n
            nxt[d] = nxt.get(d, 0.0) + r / out[s]
        rank = {v: (1.0 - damping) / n + damping * nxt.get(v, 0.0) for v in has_in}
    return rank


def test_hot_source_edges_match_brute_force(spark, out_dir):
    import random

    rng = random.Random(11)
    # made-up multigraph: node 0 links out to a third of all edges; parallel and self links included
    edges = [(0, rng.randrange(1, 300)) for _ in range(900)]
    edges += [(rng.randrange(1, 300), rng.randrange(0, 300)) for _ in range(1800)]
    edges += [(5, 5), (7, 8), (7, 8)]
    links = spark.createDataFrame(edges + [(9, None)], "src long, dst long")
    jobs.run_pagerank(spark, links, out_dir, 0.85, 4)
    got = {r.node: r.rank for r in spark.read.parquet(f"{out_dir}/ranks/iteration=4").collect()}
    want = _brute_pagerank(edges, 0.85, 4)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    hot = {r.src for r in spark.read.parquet(f"{out_dir}/out_degrees").where("out_degree > 100").select(F.col("node").alias("src")).collect()}
    assert 0 in hot


def test_used_folder_does_not_return_old_ranks(spark, out_dir):
    first = spark.createDataFrame([(1, 2), (2, 1), (5, 1)], "src long, dst long")
    other = spark.createDataFrame([(7, 8), (8, 7)], "src long, dst long")
    jobs.run_pagerank(spark, first, out_dir, 0.8, 3)
    jobs.run_pagerank(spark, other, out_dir, 0.8, 2)
    ranks = spark.read.parquet(f"{out_dir}/ranks").collect()
    assert {r.node for r in ranks} == {7, 8} and {r.iteration for r in ranks} == {1, 2}
    with pytest.raises(ValueError):
        jobs.run_pagerank(spark, first, out_dir, 0.8, 3, resume=True)


def test_no_usable_link_gives_no_ranks(spark, out_dir):
    links = spark.createDataFrame([(1, None)], "src long, dst long")
    links.write.parquet(f"{out_dir}/tables/links.parquet")
    assert jobs.pagerank(spark, f"{out_dir}/tables", f"{out_dir}/out").count() == 0
    assert jobs.pagerank_history(spark, f"{out_dir}/tables", f"{out_dir}/out").count() == 0


def test_islands_match_union_find(spark):
    d = tables_dir("sf0.001")
    links = [(r.src, r.dst) for r in spark.read.parquet(f"{d}/links.parquet").collect() if r.dst is not None]
    links += [(10**9 + i, 10**9 + i + 1) for i in range(40)] + [(2 * 10**9, 2 * 10**9)]  # a long chain and a lone node
    top = {n: n for edge in links for n in edge}

    def root(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        top[high] = low
    got = ops.link_components(spark.createDataFrame(links + [(3, None)], "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == {n: root(n) for n in top}
