"""Frequent sequences: items that many rows hold in the same order of time.

A history is one row per (owner, item) with the time at which the owner came to
the item. An owner follows a sequence when each of its items comes later than
the one before; equal times are no order, and other items may lie between.

Sequences grow by one item per level. Who follows ``a, b, c`` follows both
``a, b`` and ``b, c``, so two frequent sequences that overlap make a candidate.
The tasks count the candidates on bitmaps of their histories
(:mod:`reelmine.operators.bitmaps`): only counts travel between tasks, never the
sequences that each owner follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.baskets import basket_pairs
from reelmine.operators.bitmaps import sequence_supports
from reelmine.session import broadcast_if_small, cut_lineage, spread_by


def first_times(events: DataFrame, owner: str, item: str, time: str) -> DataFrame:
    """(owner, item, at): when each owner first came to each item. Repeated rows change nothing; rows with a null are left out."""
    known = events.where(F.col(owner).isNotNull() & F.col(item).isNotNull() & F.col(time).isNotNull())
    known = known.select(F.col(owner).alias("owner"), F.col(item).alias("item"), F.col(time).alias("at"))
    return spread_by(known, "owner").groupBy("owner", "item").agg(F.min("at").alias("at"))


def _histories(history: DataFrame, min_support: int) -> DataFrame:
    """(row_id, items, weight): for each owner, (at, item) of their frequent items in order of time."""
    frequent = history.groupBy("item").count().where(F.col("count") >= min_support).select("item")
    kept = history.join(broadcast_if_small(frequent), "item", "left_semi")
    rows = spread_by(kept, "owner", rows=history.count()).groupBy(F.col("owner").alias("row_id"))
    return cut_lineage(rows.agg(F.array_sort(F.collect_list(F.struct("at", "item"))).alias("items")).withColumn("weight", F.lit(1)))


def _frequent_pairs(histories: DataFrame, min_support: int) -> DataFrame:
    """Columns items, support, holders: the frequent sequences of two items."""
    a, b, later = F.col("a.item"), F.col("b.item"), F.col("a.at") < F.col("b.at")
    counts = basket_pairs(histories).groupBy(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).agg(
        F.count_if(later & (a < b)).alias("up"), F.count_if(later & (a > b)).alias("down"), F.count("*").alias("holders")
    )
    up = F.struct(F.array("low", "high").alias("items"), F.col("up").alias("support"), "holders")
    down = F.struct(F.array("high", "low").alias("items"), F.col("down").alias("support"), "holders")
    return cut_lineage(counts.select(F.inline(F.array(up, down))).where(F.col("support") >= min_support))


def _longer(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sequences one item longer, from two that overlap in all but one item. Column: items.

    The first item must come before the last one in a frequent pair, too.
    """
    n = F.size("items")
    left = found.select("items", F.slice("items", 2, n - 1).alias("shared"))
    right = found.select(F.slice("items", 1, n - 1).alias("shared"), F.element_at("items", -1).alias("next"))
    ends = pairs.select(F.col("items")[0].alias("first"), F.col("items")[1].alias("next"))
    longer = left.join(right, "shared").withColumn("first", F.col("items")[0]).join(ends, ["first", "next"], "left_semi")
    return longer.select(F.concat("items", F.array("next")).alias("items"))


def frequent_sequences(history: DataFrame, min_support: int) -> DataFrame:
    """Columns items, support, holders: every sequence of two or more items that ``min_support`` owners follow.

    ``history`` has one row per (owner, item) with its time ``at``. ``support``
    counts the owners who follow the sequence, ``holders`` those who have all its
    items in whatever order. An empty history gives no rows.
    """
    if min_support < 1:
        raise ValueError(f"minimum support must be at least 1, got {min_support!r}")
    histories = _histories(history, min_support)
    pairs = found = _frequent_pairs(histories, min_support)
    levels = [pairs]
    while not found.isEmpty():
        found = cut_lineage(sequence_supports(histories, _longer(found, pairs)).where(F.col("support") >= min_support))
        levels.append(found)
    return reduce(DataFrame.unionByName, levels)
