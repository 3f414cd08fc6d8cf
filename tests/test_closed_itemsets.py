import random
from itertools import combinations

import pytest

from reelmine.operators import closed_itemsets as ops
from reelmine.plans.baskets import closed_itemsets, frequent_itemsets_distinct
from tests.conftest import tables_dir


def plain(baskets: list, s: int) -> set:
    """All closed itemsets, as the intersections of baskets."""
    rows = [frozenset(x for x in items or () if x is not None) for items in baskets]
    closed = set()
    for row in rows:
        closed |= {row & c for c in closed} | {row}
    support = {c: sum(c <= row for row in rows) for c in closed if c}
    return {(tuple(sorted(c)), len(c), n) for c, n in support.items() if n >= s}


@pytest.mark.parametrize("crowd", [1, 3, 20_000])
def test_equals_intersections_of_baskets(spark, monkeypatch, crowd):
    monkeypatch.setattr(ops, "CROWD", crowd)
    rng = random.Random(4)
    baskets = [[rng.choice([None, *range(9)]) for _ in range(rng.randint(0, 7))] for _ in range(50)] + [None, list(range(20, 45)), list(range(20, 45))]
    table = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "basket_id string, items array<long>")
    for s in (2, 5):
        got = [(tuple(r["items"]), r["size"], r["support"]) for r in ops.closed_itemsets(table, s).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(baskets, s)
    assert ops.closed_itemsets(table, 1000).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parts_are_the_frequent_itemsets(spark, scale):
    d = tables_dir(scale)
    closed = {tuple(r["items"]): r["support"] for r in closed_itemsets(spark, d, min_support=12).collect()}
    parts = {}
    for items, support in closed.items():
        for size in range(1, min(5, len(items)) + 1):
            for part in combinations(items, size):
                parts[part] = max(support, parts.get(part, 0))
    levels = frequent_itemsets_distinct(spark, d, min_support=12, max_size=5)
    assert {tuple(r["items"]): r["support"] for r in levels.collect()} == parts
