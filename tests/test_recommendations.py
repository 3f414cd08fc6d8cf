import random

import pytest

from reelmine import session
from reelmine.operators import recommendation
from reelmine.plans import recommendations as jobs
from tests.conftest import tables_dir


def test_no_later_ratings_give_no_rate(spark, out_dir):
    row = jobs.recommendation_hit_rate(spark, tables_dir(), out_dir, cutoff=2**40).first()
    assert tuple(row) == (0, 0, 0, None)


@pytest.mark.parametrize("block", [7, 10_000])
def test_blocks_of_rules_give_the_same_best_items(spark, monkeypatch, block):
    monkeypatch.setattr(recommendation, "RULE_BLOCK", block)
    rng = random.Random(5)
    rules = {(a, b): rng.choice([0.2, 0.5, 0.5, 1.0]) for a in range(9) for b in range(12) if a != b and rng.random() < 0.6}
    baskets = {str(i): [rng.choice([None, *range(14)]) for _ in range(rng.randint(0, 6))] for i in range(40)} | {"none": None}
    want = set()
    for user, seen in baskets.items():
        scores = {}
        for (a, b), confidence in rules.items():
            if a in (seen or ()) and b not in seen:
                scores[b] = max(confidence, scores.get(b, 0))
        want |= {(user, i + 1, b, c) for i, (b, c) in enumerate(sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3])}
    got = recommendation.recommend(
        spark.createDataFrame(list(baskets.items()), "basket_id string, items array<long>"),
        spark.createDataFrame([(*k, v) for k, v in rules.items()], "antecedent long, consequent long, confidence double"),
        n=3,
    )
    assert {tuple(r) for r in got.collect()} == want


def test_more_baskets_are_ranked_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    baskets = spark.range(100).selectExpr("CAST(id AS STRING) AS basket_id", "array(1L) AS items")
    rules = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.7)], "antecedent long, consequent long, confidence double")
    best = recommendation.recommend(baskets, rules)
    assert best.rdd.getNumPartitions() == 20
    assert {(r["position"], r["item"]) for r in best.collect()} == {(1, 3), (2, 2)} and best.count() == 200
