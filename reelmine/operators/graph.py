"""Out-degrees and PageRank over a directed link multigraph.

Rules
-----
* Links with a null ``dst`` are left out; every other link is an edge,
  parallel links and self-links included.
* N is the number of distinct sources; out(u) is the number of edges leaving u.
* Before round 1 every source has rank 1/N. Round t gives every node v with an
  in-edge ``(1 - B) / N + B * sum(r_{t-1}(u) / out(u))`` over its in-edges.
* A source without in-edges has no computed rank: it contributes 1/N in round
  1 and ``(1 - B) / N`` afterwards. Dead ends receive rank but pass none on;
  nothing is redistributed or normalized.

Plan
----
Parallel edges are collapsed once into ``(src, dst, weight)`` with
``weight = multiplicity / out(src)``; the result is hash-partitioned by
``src`` and persisted, so every round joins it with the previous ranks without
shuffling the edges again (only the one-row-per-node rank table moves). A lost
executor's part is made again from the written edges.
Sources with a very large out-degree are set apart: their edges are spread
over all tasks and meet a broadcast of their few ranks, so no task holds a hot
source alone. The per-node sum is a partially aggregated group-by, so a hub
receiving a tenth of all links is summed inside the input tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

def edges(links: DataFrame) -> DataFrame:
    """Links with a non-null destination. Columns: src, dst."""
    return links.where(F.col("dst").isNotNull() & F.col("src").isNotNull()).select("src", "dst")


def out_degrees(links: DataFrame) -> DataFrame:
    """Edges leaving every source, parallel links and self-links counted. Columns: node, out_degree."""
    return edges(links).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out_degree"))


def weighted_edges(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Distinct edges with ``weight = multiplicity / out_degree(src)``. Columns: src, dst, weight."""
    mult = edges(links).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    deg = degrees.select(F.col("node").alias("src"), "out_degree")
    return mult.join(deg, "src").select("src", "dst", (F.col("m") / F.col("out_degree")).alias("weight"))


@dataclass
class PartitionedEdges:
    """Weighted edges laid out for the rounds.

    ``cold`` holds the edges of ordinary sources, hash-partitioned by src.
    ``hot`` holds the edges of sources whose out-degree exceeds
    ``edges / (4 * partitions)``, spread round-robin; there are at most
    ``4 * partitions`` such sources, listed in ``hot_sources``, so their ranks
    can always be broadcast.
    """

    cold: DataFrame
    hot: DataFrame
    hot_sources: DataFrame

    def release(self) -> None:
        """Free the storage that holds the edges."""
        for part in (self.cold, self.hot, self.hot_sources):
            part.unpersist()


def partition_edges(
    weighted: DataFrame, degrees: DataFrame, partitions: int | None = None
) -> PartitionedEdges:
    """Lay out weighted edges so that no task holds a hot source's edges alone.

    Ordinary edges are hash-partitioned by ``src`` and persisted with that
    partitioning, so each round joins them with the previous ranks without
    moving them. Edges of hot sources (a source may hold a large share of all
    edges) are spread over all tasks and joined with a broadcast of the few hot
    ranks instead.
    """
    spark = weighted.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = degrees.agg(F.sum("out_degree")).first()[0] or 0
    threshold = max(1, total // (4 * n))
    hot_sources = degrees.where(F.col("out_degree") > threshold).select(F.col("node").alias("src")).coalesce(1).persist()
    hot_src = F.broadcast(hot_sources)  # at most 4 * n rows: out-degrees above total / (4n)
    cold = weighted.join(hot_src, "src", "left_anti").repartition(n, "src").persist()
    hot = weighted.join(hot_src, "src", "left_semi").repartition(n).persist()
    return PartitionedEdges(cold, hot, hot_sources)


def pagerank_round(
    edges: PartitionedEdges, previous: DataFrame | None, n_sources: int, damping: float, iteration: int
) -> DataFrame:
    """Ranks after round ``iteration`` from the previous round's ranks (None before round 1).

    Columns: node, rank.
    """
    base = (1.0 - damping) / n_sources
    if previous is None or iteration == 1:
        contrib = edges.cold.unionByName(edges.hot).select(
            "dst", (F.col("weight") * F.lit(1.0 / n_sources)).alias("c")
        )
    else:
        prev = previous.select(F.col("node").alias("src"), F.col("rank").alias("r"))
        hot_ranks = F.broadcast(prev.join(F.broadcast(edges.hot_sources), "src", "left_semi"))
        cold = edges.cold.join(prev, "src", "left")
        hot = edges.hot.join(hot_ranks, "src", "left")
        contrib = cold.unionByName(hot).select(
            "dst", (F.col("weight") * F.coalesce(F.col("r"), F.lit(base))).alias("c")
        )
    return contrib.groupBy(F.col("dst").alias("node")).agg(
        (F.lit(base) + F.lit(damping) * F.sum("c")).alias("rank")
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, label): every node of the edges (a, b) with the smallest node that it is connected to.

    Alternates between linking all larger and all smaller neighbours of a node
    to its smallest one, until the edges form stars.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = None
    while True:
        pairs = cut_lineage(pairs)
        if before == (before := pairs.agg(digest).first()[0]):
            break
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), "m")
        small = large.join(least, F.col("a") == F.col("u")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = small.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def link_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node id it is connected to. Columns: node, component.

    Links count in both directions; a node with only self-links stands alone.
    """
    used = edges(links)
    nodes = used.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = components(used.select(F.col("src").alias("a"), F.col("dst").alias("b"))).withColumnRenamed("node", "n")
    return nodes.join(labels, F.col("node") == F.col("n"), "left").select("node", F.coalesce("label", "node").alias("component"))


def check_parameters(damping: float, iterations: int) -> None:
    if not 0.0 <= damping <= 1.0:
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")
    if int(iterations) != iterations or iterations < 1:
        raise ValueError(f"iterations must be an integer of at least 1, got {iterations!r}")


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ranks, ties to the smaller node. Columns: position, node, rank.

    The limit is a distributed top-k: each task keeps its own best ``n``.
    """
    top = ranks.orderBy(F.desc("rank"), F.asc("node")).limit(n)
    rows = top.collect()
    spark = ranks.sparkSession
    return spark.createDataFrame(
        [(i + 1, r.node, r.rank) for i, r in enumerate(rows)], "position int, node bigint, rank double"
    )
