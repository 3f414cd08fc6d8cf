import pytest
from pyspark.sql import functions as F

from reelmine import session
from reelmine.operators.baskets import cut_baskets, frequent_items

CASES = [
    "frequent_items",
    "frequent_itemsets",
    "frequent_itemsets_distinct",
    "association_rules",
    "itemsets_from_ratings",
    "rules_from_ratings",
    "export_itemset_lines",
    "export_rule_lines",
]


def test_larger_basket_tables_are_cut_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    # item 1000 + id is rare and goes; the five others stay, whatever their order and repeats
    baskets = spark.range(0, 1000, 1, 1).selectExpr("array(5, 3, id + 1000, 1, 2, 2, NULL, 4) AS items")
    cut = cut_baskets(baskets, frequent_items(baskets, 2))
    tasks = cut.groupBy(F.spark_partition_id()).agg(F.sum(F.size("items")).alias("items")).collect()
    assert len(tasks) == 12 and max(t["items"] for t in tasks) < 1000
    assert [(r["items"], r["count"]) for r in cut.groupBy("items").count().collect()] == [([1, 2, 3, 4, 5], 1000)]
