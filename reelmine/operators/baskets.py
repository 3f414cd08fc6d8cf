"""Market-basket mining: item supports, level-wise frequent itemsets, pairwise rules.

Support rules
-------------
* The support of a single item counts its **occurrences** over all basket rows
  (an item twice in one basket counts twice); with ``distinct_items=True`` it
  counts the basket rows holding it.
* The support of two or more items counts the basket rows that contain all of
  them; repeated rows count separately.

Plan
----
Level-wise (Apriori) growth:

1. count single items with a partially aggregated group-by;
2. reduce every basket to its sorted, distinct, frequent items (a semi-join
   against the frequent items, broadcast only after a size check);
3. pairs are generated inside each basket row as two fixed-width columns and
   counted;
4. frequent sets that differ in their last items, which are a frequent pair,
   make the candidates of the next size. The tasks count these on bitmaps of
   their baskets (:mod:`reelmine.operators.bitmaps`), so that no basket lists
   the larger sets that it holds.

Counting is a partial aggregation, so an itemset held by a large share of all
baskets (a blockbuster) is summed inside the input tasks. Every level is
written out so a lost executor restarts from the previous level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.operators.bitmaps import set_supports
from reelmine.session import broadcast_if_small, checkpoint_partitioned, cut_lineage, spread_by


def _present_items(items: Column, distinct_items: bool) -> Column:
    kept = F.filter(items, lambda x: x.isNotNull())
    return F.array_distinct(kept) if distinct_items else kept


def item_supports(baskets: DataFrame, distinct_items: bool = False) -> DataFrame:
    """Support of every item. Columns: item, support."""
    return (
        baskets.select(F.explode(_present_items(F.col("items"), distinct_items)).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def frequent_items(baskets: DataFrame, min_support: int, distinct_items: bool = False) -> DataFrame:
    """Items whose support reaches ``min_support``. Columns: item, support."""
    _check_support(min_support)
    return item_supports(baskets, distinct_items).where(F.col("support") >= min_support)


def _check_support(min_support: int) -> None:
    if int(min_support) != min_support or min_support < 1:
        raise ValueError(f"minimum support must be an integer of at least 1, got {min_support!r}")


def cut_baskets(baskets: DataFrame, f1: DataFrame) -> DataFrame:
    """Every basket row with its sorted distinct frequent items only, if at least two are left.

    Baskets are dealt to more tasks for more items before they are cut. A task
    holds the items of all its baskets until it has put these together again,
    which in a large split of the input would be most of its memory.
    Columns: row_id, items.
    """
    with_id = baskets.select(
        F.monotonically_increasing_id().alias("row_id"), _present_items(F.col("items"), True).alias("items")
    )
    n_items = f1.agg(F.sum("support")).first()[0] or 0
    exploded = spread_by(with_id, "row_id", rows=n_items).select("row_id", F.explode("items").alias("item"))
    kept = exploded.join(broadcast_if_small(f1.select("item")), "item", "left_semi")
    reduced = kept.groupBy("row_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return reduced.where(F.size("items") >= 2)


def frequent_baskets(baskets: DataFrame, f1: DataFrame) -> DataFrame:
    """Distinct baskets reduced to their sorted distinct frequent items, with weights.

    Each basket row is cut to its frequent items; rows with fewer than two such
    items are dropped (they cannot hold a frequent pair). Identical reduced
    baskets are then collapsed into one row whose ``weight`` is their number of
    rows, so repeated rows (a re-delivered basket may make up a large share of
    the table) generate their candidates once and are counted by weight; the
    collapse is a partially aggregated group-by.

    Columns: row_id, items, weight. The rows are hash-partitioned by row_id
    into an explicit number of partitions (adaptive execution does not merge
    them, so a small input that expands into many candidates keeps its
    parallelism) and checkpointed, which also fixes the row ids.
    """
    distinct = cut_baskets(baskets, f1).groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
    n = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = distinct.select(F.monotonically_increasing_id().alias("row_id"), "items", "weight")
    return checkpoint_partitioned(numbered.repartition(n, "row_id"))


# Baskets with more frequent items than this are split into blocks for pair generation.
PAIR_BLOCK = 512


def basket_pairs(prepared: DataFrame, block: int | None = None) -> DataFrame:
    """Every pair a < b of a prepared basket's items. Columns: row_id, weight, a, b.

    Pairs of an ordinary basket are generated inside its row. A basket longer
    than ``block`` items is cut into blocks of sorted items, and each pair of
    blocks (i <= j) becomes its own row, spread round-robin over the tasks, so
    a single huge basket's quadratic pair work is shared by many tasks instead
    of one. Both paths give two fixed-width columns, so counting them is a
    fast hash aggregation.
    """
    block = block or PAIR_BLOCK
    size = F.size("items")
    short = prepared.where(size <= block)
    pairs_in_row = F.flatten(
        F.transform(
            "items",
            lambda x, i: F.transform(
                F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )
    short_pairs = short.select("row_id", "weight", F.inline(pairs_in_row))

    n_blocks = F.ceil(size / F.lit(block)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n_blocks - 1), lambda i: F.slice("items", i * block + 1, block))
    block_pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n_blocks - 1),
            lambda i: F.transform(
                F.sequence(i, n_blocks - 1),
                lambda j: F.struct(
                    (i == j).alias("same"),
                    F.element_at(blocks, i + 1).alias("left"),
                    F.element_at(blocks, j + 1).alias("right"),
                ),
            ),
        )
    )
    spark = prepared.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    long_rows = prepared.where(size > block).select("row_id", "weight", F.inline(block_pairs)).repartition(n)
    within = F.flatten(
        F.transform(
            "left",
            lambda x, i: F.transform(
                F.slice("left", i + 2, F.size("left")), lambda y: F.struct(x.alias("a"), y.alias("b"))
            ),
        )
    )
    across = F.flatten(
        F.transform("left", lambda x: F.transform("right", lambda y: F.struct(x.alias("a"), y.alias("b"))))
    )
    long_pairs = long_rows.select("row_id", "weight", F.inline(F.when(F.col("same"), within).otherwise(across)))
    return short_pairs.unionByName(long_pairs)


def _grown(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sets one item larger, all of whose parts may be frequent. Column: items.

    Two frequent sets that differ in their last items u < v make a candidate if
    (u, v) is a frequent pair.
    """
    prefix = F.slice("items", 1, F.size("items") - 1).alias("prefix")
    left = found.select(prefix, F.element_at("items", -1).alias("a"))
    right = found.select(prefix, F.element_at("items", -1).alias("b"))
    both = left.join(right, "prefix").where(F.col("a") < F.col("b")).join(pairs, ["a", "b"], "left_semi")
    return both.select(F.concat("prefix", F.array("a", "b")).alias("items"))


def frequent_itemsets_by_level(
    baskets: DataFrame, min_support: int, max_size: int, distinct_items: bool = False
):
    """Yield ``(size, itemsets)`` for size 1, 2, ... up to ``max_size``.

    Stops after ``max_size`` or at the first size with no frequent itemset.
    Each yielded DataFrame has columns items, size, support and is
    materialized (checkpointed), so callers may write it as its own output.
    """
    _check_support(min_support)
    if int(max_size) != max_size or max_size < 1:
        raise ValueError(f"maximum itemset size must be an integer of at least 1, got {max_size!r}")
    f1 = frequent_items(baskets, min_support, distinct_items).persist(StorageLevel.MEMORY_AND_DISK)
    yield 1, f1.select(F.array("item").alias("items"), F.lit(1).alias("size"), "support")
    if max_size < 2 or f1.isEmpty():
        return
    prepared = frequent_baskets(baskets, f1)
    pairs = basket_pairs(prepared)
    f2 = cut_lineage(
        pairs.groupBy("a", "b").agg(F.sum("weight").alias("support")).where(F.col("support") >= min_support)
    )
    if f2.isEmpty():
        return
    yield 2, f2.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "support")
    found = f2.select(F.array("a", "b").alias("items"))
    for size in range(3, max_size + 1):
        found = cut_lineage(set_supports(prepared, _grown(found, f2)).where(F.col("support") >= min_support))
        if found.isEmpty():
            return
        yield size, found.select("items", F.lit(size).alias("size"), "support")


def frequent_itemsets(baskets: DataFrame, min_support: int, max_size: int, distinct_items: bool = False) -> DataFrame:
    """All frequent itemsets of size 1 to ``max_size``. Columns: items, size, support."""
    levels = [df for _, df in frequent_itemsets_by_level(baskets, min_support, max_size, distinct_items)]
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def frequent_pairs(baskets: DataFrame, min_support: int, f1: DataFrame) -> DataFrame:
    """Pairs a < b held together by at least ``min_support`` basket rows.

    ``f1`` are the frequent items; a frequent pair can only join two of them.
    Columns: a, b, support.
    """
    pairs = basket_pairs(frequent_baskets(baskets, f1))
    counted = pairs.groupBy("a", "b").agg(F.sum("weight").alias("support"))
    return counted.where(F.col("support") >= min_support)


def association_rules_from(pairs: DataFrame, supports: DataFrame) -> DataFrame:
    """Rules a->b and b->a of every frequent pair, confidence = pair support / support(antecedent).

    Columns: antecedent, consequent, confidence.
    """
    both = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "support"),
                F.struct(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "support"),
            )
        )
    )
    item = supports.select(F.col("item").alias("antecedent"), F.col("support").alias("item_support"))
    return both.join(item, "antecedent").select(
        "antecedent", "consequent", (F.col("support") / F.col("item_support")).alias("confidence")
    )


def association_rules(baskets: DataFrame, min_support: int, distinct_items: bool = False) -> DataFrame:
    """Pairwise association rules for item pairs whose support reaches ``min_support``."""
    f1 = frequent_items(baskets, min_support, distinct_items).persist(StorageLevel.MEMORY_AND_DISK)
    return association_rules_from(frequent_pairs(baskets, min_support, f1), f1)


def support_threshold(n_rows: int, fraction_denominator: int) -> int:
    """``max(2, ceil(n_rows / fraction_denominator))``: e.g. 1% of rows is denominator 100."""
    return max(2, -(-n_rows // fraction_denominator))
