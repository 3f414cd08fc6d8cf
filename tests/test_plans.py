"""Checks on physical plans: pushdown, pruning, partial aggregation, no Python rows, no products."""

from reelmine.operators import clustering as cluster_ops
from reelmine.operators import graph as graph_ops
from reelmine.operators import ratings as rating_ops
from reelmine.session import cut_lineage
from reelmine.sources import lines as parsers
from reelmine.sources import tables
from tests.conftest import tables_dir


def _plan(df) -> str:
    """The physical plan as planned without adaptive execution (whole-stage markers included)."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _no_python_no_product(plan: str) -> None:
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_genre_average_aggregates_before_join(spark):
    d = tables_dir("sf0.001")
    df = rating_ops.genre_period_average(tables.ratings(spark, d), tables.movie_genres(spark, d))
    plan = _plan(df)
    _no_python_no_product(plan)
    assert "partial_sum" in plan and "partial_count" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double,ts:bigint>" in plan
    assert "IsNotNull(rating)" in plan


def test_feed_filter_reaches_the_scan(spark):
    d = tables_dir("sf0.001")
    parsed = parsers.parse_rating_lines(tables.raw_lines(spark, d, "ratings").select("line_id", "line"))
    plan = _plan(parsed.valid)
    _no_python_no_product(plan)
    assert "EqualTo(feed,ratings)" in plan


def test_kmeans_round_is_codegen_arithmetic(spark):
    d = tables_dir("sf0.001")
    init = cluster_ops.initial_centroids(tables.initial_centroids(spark, d), 8)
    px = cluster_ops.valid_points(tables.points(spark, d), len(init[0]))
    assigned = cluster_ops.assign(px, init, "l2").groupBy("cluster").count()
    plan = _plan(assigned)
    _no_python_no_product(plan)
    assert "*(" in plan and "least(" in plan


def test_pagerank_round_does_not_reshuffle_edges(spark):
    d = tables_dir("sf0.001")
    links = tables.links(spark, d)
    degrees = graph_ops.out_degrees(links)
    weighted = graph_ops.partition_edges(graph_ops.weighted_edges(links, degrees), degrees)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # a rank table as large as in production is not broadcast
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = cut_lineage(graph_ops.pagerank_round(weighted, None, 100, 0.8, 1))
        second = graph_ops.pagerank_round(weighted, ranks, 100, 0.8, 2)
        second.collect()
        plan = second._jdf.queryExecution().executedPlan().toString()  # as it ran
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        weighted.release()
    # What a cached table was made from stands indented below it in the plan; leave that out.
    steps, cached_at = [], None
    for line in plan.split("== Initial Plan ==")[0].splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached_at is None or depth <= cached_at:
            cached_at = depth if "InMemoryTableScan" in line else None
            steps.append(line)
    assert any("SortMergeJoin" in step or "ShuffledHashJoin" in step for step in steps)
    # Only the ranks are shuffled to meet the edges, which stay where they are.
    assert sum("Exchange hashpartitioning(src" in step for step in steps) <= 1, "\n".join(steps)
    edges = next(i for i, step in enumerate(steps) if "InMemoryTableScan" in step)
    above = [step for step in steps[:edges] if "Exchange" in step or "Join" in step]
    assert "Join" in above[-1], "\n".join(steps)
