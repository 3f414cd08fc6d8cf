"""A Merkle manifest: one digest that vouches for every document of a dataset.

Each document is a leaf. Per source, in the order of the ids, every ``ARITY``
neighbouring nodes become one parent until a single one is left, the source's
subroot; the subroots, in the order of the sources, give the root likewise. A
document's proof holds the siblings on its way to the root: with them, anyone
can recompute the root from the document alone.

Nodes stay in the row of their first leaf. One level up is a fixed distance in
rows, so lag and lead over ``ARITY ** level`` rows find the siblings at every
level, masked by the slot in the run and by the size of the tree. A window
holds a block of ``BLOCK`` neighbouring nodes, however large their source is;
the tops of all blocks are the nodes of the next, far smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

ARITY = 3
LEVELS = 7
BLOCK = ARITY**LEVELS


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, joined without anything between; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row. Lengths stand before the values, so that no two different rows read the same."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts])


def line_up(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, each row's place in its ``tree`` counted from 0 in the given order, and ``size``, the rows of the tree.

    Ranges of rows are sorted apart, so a tree of any size spreads over many tasks.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # the number of a range stands above the lower 33 bits, the row inside it below
    numbered = cut_lineage(ranges.withColumn("number", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("range", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    starts = (
        numbered.groupBy("tree", "range")
        .agg(F.min("number").alias("first"), F.count("*").alias("n"))
        .withColumn("size", F.sum("n").over(tree))
        .withColumn("shift", F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first"))
        .select("tree", "range", "size", "shift")
    )
    return numbered.join(starts, ["tree", "range"]).withColumn("at", F.col("number") + F.col("shift")).drop("number", "range", "shift")


def climb(nodes: DataFrame) -> DataFrame:
    """Add ``block``, the digest ``top`` of the block's highest node, and ``path``, the siblings from each node up to it.

    ``nodes`` has (tree, at, size, node) and any other columns. A tree with one node left goes no higher.
    """
    nodes = nodes.withColumn("block", F.expr(f"at div {BLOCK}"))
    block = Window.partitionBy("tree", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    siblings = []
    for level in range(LEVELS):
        step, node = ARITY**level, F.col("node" if level == 0 else f"node{level}")
        slot = F.expr(f"at div {step} % {ARITY}")
        before = [F.when(slot >= i, F.lag(node, i * step).over(block)) for i in range(ARITY - 1, 0, -1)]
        after = [F.when(slot < ARITY - i, F.lead(node, i * step).over(block)) for i in range(1, ARITY)]
        around = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        climbs = F.col("size") > step
        nodes = nodes.withColumns(
            {
                f"siblings{level}": F.when(climbs & node.isNotNull(), around),
                f"node{level + 1}": F.when(F.col("at") % (ARITY * step) == 0, F.when(climbs, digest(node, *after)).otherwise(node)),
            }
        )
        siblings.append(F.last(f"siblings{level}", ignorenulls=True).over(so_far))
    made = [f"siblings{level}" for level in range(LEVELS)] + [f"node{level + 1}" for level in range(LEVELS)]
    path = F.filter(F.array(*siblings), lambda s: s.isNotNull())
    return nodes.withColumns({"path": path, "top": F.last(f"node{LEVELS}", ignorenulls=True).over(so_far)}).drop(*made)


def prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``root``, the last node of their tree, and ``path``, the siblings up to it; and (tree, root) alone."""
    climbed = climb(nodes)
    tops = climbed.where(F.col("at") % BLOCK == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")
    )
    tops = cut_lineage(tops)
    if tops.where("size > 1").isEmpty():
        return climbed.withColumnRenamed("top", "root").drop("block"), tops.select("tree", F.col("node").alias("root"))
    above, roots = prove(tops)
    above = above.select("tree", F.col("at").alias("block"), "root", F.col("path").alias("rest"))
    return climbed.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("block", "top", "rest"), roots


def add_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows of (doc_id, source, leaf); other columns stay.

    ``proof`` lists, level by level, the joined digests that stand before and
    after the document's own node. Rows without a source form a tree of their
    own, before all others; null ids come first. Rows with equal ids are
    ordered by their digests. An empty table gives no rows.
    """
    # sources keep their order behind a sign that tells an empty name from none
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*leaves.columns).alias("row"), tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("node"))
    documents, subroots = prove(line_up(rows, "id", "node"))
    sources, _ = prove(line_up(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("node")), "of"))
    sources = sources.select(F.col("of").alias("tree"), F.col("node").alias("subroot"), F.col("root").alias("all"), F.col("path").alias("rest"))
    return documents.join(sources, "tree").select("row.*", "subroot", F.col("all").alias("root"), F.concat("path", "rest").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a document's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))
