"""End-to-end link-analysis jobs over the links table.

The PageRank job writes out-degrees once (``out_degrees``), the weighted
edges it iterates over (``weighted_edges``) and every round's ranks as their
own output (``ranks/iteration=<t>``). A round's folder is moved into place
only when its write commits, so its presence marks the round as finished.
``resume_pagerank`` continues an equal run on the same folder after its last
finished round, without recomputing degrees or earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelmine.operators import graph as ops
from reelmine.plans.common import output_dir, save, start_run, write_report
from reelmine.sources import tables


def _committed_rounds(spark: SparkSession, out: str) -> list[int]:
    """Rounds whose ranks folder exists (answered from the folder names alone)."""
    try:
        return sorted(r.iteration for r in spark.read.parquet(f"{out}/ranks").select("iteration").distinct().collect())
    except AnalysisException:
        return []


def run_pagerank(
    spark: SparkSession,
    links: DataFrame,
    out: str,
    damping: float = 0.8,
    iterations: int = 5,
    stop_after: int | None = None,
    resume: bool = False,
) -> int:
    """Run PageRank into ``out``; returns the last committed round.

    A run starts afresh and replaces the rounds of earlier ones. With
    ``resume`` it continues after the last committed round, which must come
    from the same damping and links; else it raises ``ValueError``.
    """
    ops.check_parameters(damping, iterations)
    done = _committed_rounds(spark, out) if resume else []
    start_run(spark, out, {"damping": damping}, ops.edges(links), resume, bool(done))
    if not done:
        degrees = save(ops.out_degrees(links), f"{out}/out_degrees")
        n_sources = degrees.count()
        save(ops.weighted_edges(links, degrees), f"{out}/weighted_edges")
        write_report(spark, out, "pagerank", {"n_sources": n_sources, "damping": damping})
    else:
        n_sources = spark.read.parquet(f"{out}/out_degrees").count()
    if n_sources == 0:
        for t in range(1, iterations + 1):
            save(spark.createDataFrame([], "node long, rank double"), f"{out}/ranks/iteration={t}")
        return iterations
    weighted = ops.partition_edges(
        spark.read.parquet(f"{out}/weighted_edges"), spark.read.parquet(f"{out}/out_degrees")
    )
    last = done[-1] if done else 0
    previous = spark.read.parquet(f"{out}/ranks/iteration={last}") if last else None
    try:
        for t in range(last + 1, iterations + 1):
            ranks = ops.pagerank_round(weighted, previous, n_sources, damping, t)
            (
                ranks.withColumn("iteration", F.lit(t))
                .write.mode("overwrite")
                # the first round of a run replaces all rounds of earlier runs
                .option("partitionOverwriteMode", "dynamic" if last else "static")
                .partitionBy("iteration")
                .parquet(f"{out}/ranks")
            )
            previous = spark.read.parquet(f"{out}/ranks/iteration={t}")
            last = t
            if stop_after is not None and t >= stop_after:
                break
    finally:
        weighted.release()
    return last


def _final_ranks(spark: SparkSession, out: str, iterations: int) -> DataFrame:
    return spark.read.parquet(f"{out}/ranks/iteration={iterations}").select("node", "rank")


def out_degrees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-degree of every linking node, parallel links and self-links counted."""
    out = output_dir(spark, "out_degrees", out_dir)
    return save(ops.out_degrees(tables.links(spark, tables_dir)), f"{out}/out_degrees")


def link_components(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The island of the link graph that every node belongs to, named by its smallest node."""
    out = output_dir(spark, "link_components", out_dir)
    return save(ops.link_components(tables.links(spark, tables_dir)), f"{out}/components")


def pagerank(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, damping: float = 0.8, iterations: int = 5
) -> DataFrame:
    """PageRank with damping B for exactly T rounds: rank of every node with an in-edge."""
    out = output_dir(spark, "pagerank", out_dir)
    run_pagerank(spark, tables.links(spark, tables_dir), out, damping, iterations)
    return _final_ranks(spark, out, iterations)


def pagerank_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, damping: float = 0.8, iterations: int = 5
) -> DataFrame:
    """Ranks after every round from 1 to T."""
    out = output_dir(spark, "pagerank_history", out_dir)
    run_pagerank(spark, tables.links(spark, tables_dir), out, damping, iterations)
    return spark.read.parquet(f"{out}/ranks").select(F.col("iteration").cast("int"), "node", "rank")


def top_ranked_nodes(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    damping: float = 0.8,
    iterations: int = 5,
    n: int = 100,
) -> DataFrame:
    """The ``n`` highest-ranked nodes after T rounds, ties to the smaller node id."""
    out = output_dir(spark, "top_ranked_nodes", out_dir)
    run_pagerank(spark, tables.links(spark, tables_dir), out, damping, iterations)
    return save(ops.top_ranked(_final_ranks(spark, out, iterations), n), f"{out}/top_ranked")


def resume_pagerank(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    damping: float = 0.8,
    iterations: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """PageRank that survives a stop: a run on the same folder continues after the last
    committed round. Without ``out_dir`` the job demonstrates it: it stops after
    the first rounds and is started again."""
    out = output_dir(spark, "resume_pagerank", out_dir)
    links = tables.links(spark, tables_dir)
    if stop_after is None and out_dir is None:
        stop_after = max(1, iterations // 2)
    if stop_after is not None:
        run_pagerank(spark, links, out, damping, iterations, stop_after, resume=True)
    run_pagerank(spark, links, out, damping, iterations, resume=True)
    return _final_ranks(spark, out, iterations)
