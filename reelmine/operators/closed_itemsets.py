"""Closed itemsets of any size: groups of items that no further item joins without losing baskets.

Items are ranked by support, the most frequent first. An itemset belongs to its
last item in that order, and each item's group holds, for every basket with the
item, the items ranked before it. Equal beginnings are merged with their number,
so the group of a very frequent item stays small: little ranks before it. Each
group grows its itemsets in one task, by adding items one at a time and closing
the result at once, so the parts of a closed itemset are never listed.

A group with more than ``CROWD`` different beginnings is split by the next item
of its itemsets, and again if need be.

Inside a group, an itemset is closed against the items ranked before its last
one. If a later item occurs in all its baskets too, the itemset is a beginning
of a larger result with the same support, and a join on the beginnings of all
results removes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.operators.baskets import frequent_items
from reelmine.session import cut_lineage

# Different beginnings of baskets that one task mines together, at most.
CROWD = 20_000


def ranked_baskets(baskets: DataFrame, ranks: DataFrame) -> DataFrame:
    """(ranks, weight): the distinct sets of ranked items that baskets hold, ascending, with their number of baskets."""
    rows = baskets.select(F.monotonically_increasing_id().alias("row"), F.array_distinct("items").alias("items"))
    held = rows.select("row", F.explode("items").alias("item")).join(ranks, "item").groupBy("row").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    return held.groupBy("ranks").agg(F.count("*").alias("weight"))


def split_groups(groups: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """Groups that a task can hold, and the itemsets (ranks, support) of those that had to be split.

    A group is (chosen, before, weight): the items that its itemsets end with,
    last one first, and what ranks before the first of them in each basket.
    """
    small, found = [], []
    while True:
        crowded = cut_lineage(groups.groupBy("chosen").count().where(F.col("count") > CROWD).select("chosen"))
        if crowded.isEmpty():
            small.append(groups)
            return reduce(DataFrame.unionByName, small), reduce(DataFrame.unionByName, found) if found else None
        small.append(groups.join(crowded, "chosen", "left_anti"))
        large = groups.join(crowded, "chosen", "left_semi")
        support = large.groupBy("chosen").agg(F.sum("weight").alias("support"))
        items = large.select("chosen", F.explode("before").alias("rank"), "weight").groupBy("chosen", "rank").agg(F.sum("weight").alias("n"))
        items = cut_lineage(items.where(F.col("n") >= min_support).join(support, "chosen"))
        closing = items.where("n = support").groupBy("chosen").agg(F.collect_list("rank").alias("joined"))
        joined = F.coalesce("joined", F.array().cast("array<int>"))
        found.append(support.join(closing, "chosen", "left").select(F.array_sort(F.array_union("chosen", joined)).alias("ranks"), "support"))
        following = items.where((F.col("n") < F.col("support")) & (F.col("rank") < F.element_at("chosen", -1))).select("chosen", "rank")
        groups = (
            large.withColumn("rank", F.explode("before"))
            .join(following, ["chosen", "rank"])
            .select(F.concat("chosen", F.array("rank")).alias("chosen"), "before", "weight")
        )
        groups = cut_lineage(groups)


def grow(held: np.ndarray, weights: np.ndarray, last: int, min_support: int) -> Iterator[tuple[np.ndarray, int]]:
    """Closed sets of columns with their support; ``held`` tells which columns each row has.

    Columns from ``last`` on have been tried. A set that would gain one of them
    is found elsewhere.
    """
    counts, support = weights @ held, int(weights.sum())
    closed = counts == support
    yield np.flatnonzero(closed), support
    for column in np.flatnonzero((counts[:last] >= min_support) & ~closed[:last])[::-1]:
        chosen = held[:, column]
        rows, of_rows = held[chosen], weights[chosen]
        if not (rows[:, column + 1 :].all(axis=0) & ~closed[column + 1 :]).any():
            yield from grow(rows, of_rows, column, min_support)


def mine_groups(groups: DataFrame, min_support: int) -> DataFrame:
    """(ranks, support) of the itemsets of every group, each closed against the items ranked before its last one."""

    def mine(table: pa.Table) -> pa.Table:
        chosen = table.column("chosen")[0].as_py()
        before, weights = table.column("before").combine_chunks(), table.column("weight").to_numpy()
        ranks, sets, supports = before.flatten().to_numpy(), [], []
        if weights.sum() >= min_support:
            row = np.repeat(np.arange(len(weights)), np.diff(before.offsets.to_numpy()))
            items, at = np.unique(ranks, return_inverse=True)
            frequent = np.bincount(at, weights[row], len(items)) >= min_support
            place = np.cumsum(frequent) - 1
            held = np.zeros((len(weights), int(frequent.sum())), bool)
            held[row[frequent[at]], place[at[frequent[at]]]] = True
            items = items[frequent]
            for columns, support in grow(held, weights, int(np.searchsorted(items, chosen[-1])), min_support):
                sets.append(sorted({*items[columns].tolist(), *chosen}))
                supports.append(support)
        return pa.table({"ranks": pa.array(sets, pa.list_(pa.int32())), "support": pa.array(supports, pa.int64())})

    return groups.groupBy("chosen").applyInArrow(mine, "ranks array<int>, support long")


def closed_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Columns items, size, support: all closed itemsets that at least ``min_support`` basket rows hold.

    An item counts once per row, however often it repeats there. Null items are
    skipped, and null or empty lists hold nothing.
    """
    # one task ranks the frequent items: their number is bounded by the length of all baskets over the support
    order = Window.orderBy(F.desc("support"), "item")
    ranks = frequent_items(baskets, min_support, distinct_items=True).select("item", (F.row_number().over(order) - 1).alias("rank"))
    ranks = cut_lineage(ranks)
    rows = cut_lineage(ranked_baskets(baskets, ranks))
    beginnings = rows.select("ranks", "weight", F.posexplode("ranks").alias("n", "rank"))
    groups = beginnings.groupBy(F.array("rank").alias("chosen"), F.slice("ranks", 1, F.col("n")).alias("before")).agg(F.sum("weight").alias("weight"))
    groups, found = split_groups(cut_lineage(groups), min_support)
    mined = mine_groups(groups, min_support)
    mined = cut_lineage((mined.unionByName(found) if found else mined).distinct())
    shorter = mined.where(F.size("ranks") > 1).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("ranks") - 1), lambda n: F.slice("ranks", 1, n))).alias("ranks"), "support"
    )
    closed = mined.join(shorter, ["ranks", "support"], "left_anti")
    named = closed.select("ranks", "support", F.explode("ranks").alias("rank")).join(ranks, "rank")
    return named.groupBy("ranks", "support").agg(F.array_sort(F.collect_list("item")).alias("items")).select("items", F.size("items").alias("size"), "support")
