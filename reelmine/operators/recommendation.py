"""Recommendations from pairwise rules: the unseen items that a user's own items point to best.

Rules are few next to users: each pair behind a rule is held by a fixed share
of all baskets, so their number does not grow with the baskets. They go to the
tasks in blocks of at most ``RULE_BLOCK``, with all rules for one item in one
block, and each basket finds its best items there on the spot. Only the kept
items of every basket travel on, never all pairs of baskets and items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.session import spread_by

# Rules that a task holds at once, at most, unless a single item is recommended by more.
RULE_BLOCK = 2_000_000
BEST = "basket_id string, item long, score double"


class RuleBlock:
    """Rules as arrays, ordered by antecedent. ``items`` are the consequents, and ``consequent`` counts in them."""

    def __init__(self, rules: pa.Table) -> None:
        antecedent = rules.column("antecedent").to_numpy()
        order = np.argsort(antecedent, kind="stable")
        self.antecedents, self.starts = np.unique(antecedent[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.items, consequent = np.unique(rules.column("consequent").to_numpy(), return_inverse=True)
        self.consequent = consequent[order].astype(np.int32)
        self.confidence = rules.column("confidence").to_numpy()[order]

    def best(self, seen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` unseen items with the highest confidence and their scores; ties go to the smaller item."""
        places = np.flatnonzero(np.isin(self.antecedents, seen))
        scores = np.zeros(len(self.items))
        for start, end in zip(self.starts[places], self.ends[places]):
            # a rule's consequent occurs once per antecedent
            at = self.consequent[start:end]
            scores[at] = np.maximum(scores[at], self.confidence[start:end])
        scores[np.isin(self.items, seen)] = 0
        found = np.flatnonzero(scores)
        if len(found) > n:
            found = found[scores[found] >= np.partition(scores[found], -n)[-n]]
        found = found[np.argsort(-scores[found], kind="stable")][:n]
        return self.items[found], scores[found]


def _best_in_block(baskets: DataFrame, rules: RuleBlock, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, items, scores, counts = batch.column("basket_id"), [], [], []
            for seen in batch.column("items"):
                seen = seen.values
                found, score = rules.best(np.unique(seen.drop_null().to_numpy()) if seen else np.zeros(0, np.int64), n)
                items.append(found)
                scores.append(score)
                counts.append(len(found))
            rows = pa.array(np.repeat(np.arange(len(counts)), counts), pa.int64())
            columns = [ids.take(rows), pa.array(np.concatenate(items), pa.int64()), pa.array(np.concatenate(scores), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["basket_id", "item", "score"])

    return baskets.select("basket_id", "items").mapInArrow(run, BEST)


def recommend(baskets: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Columns basket_id, position, item, score: up to ``n`` items that each basket lacks and its rules support best.

    An item's score is the largest confidence among the rules from the basket's
    items to it. Positions count from 1 by falling score; ties go to the smaller
    item. Baskets need unique ids; null items and repeats change nothing.
    """
    n_blocks = -(-rules.count() // RULE_BLOCK)
    blocks = []
    for block in range(n_blocks):
        part = rules.where(F.pmod(F.xxhash64("consequent"), F.lit(n_blocks)) == block)
        blocks.append(_best_in_block(baskets, RuleBlock(part.select("antecedent", "consequent", "confidence").toArrow()), n))
    if not blocks:
        return baskets.sparkSession.createDataFrame([], "basket_id string, position int, item long, score double")
    # each basket has up to n items from every block
    best = spread_by(reduce(DataFrame.unionByName, blocks), "basket_id", rows=baskets.count() * n * n_blocks)
    position = F.row_number().over(Window.partitionBy("basket_id").orderBy(F.desc("score"), "item"))
    return best.withColumn("position", position).where(F.col("position") <= n).select("basket_id", "position", "item", "score")
