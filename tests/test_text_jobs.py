import pytest

from reelmine.plans import text_jobs as jobs
from tests.conftest import tables_dir

CASES = [
    "text_genre_period_average",
    "text_most_reviewed_by_genre",
    "text_above_average_counts",
    "text_build_baskets",
    "text_frequent_itemsets",
    "text_association_rules",
    "text_pagerank",
    "text_kmeans",
]


def test_text_outputs_read_back(spark, out_dir):
    d = tables_dir("sf0.01")
    rules = jobs.text_association_rules(spark, d, out_dir)
    lines = [r.value for r in spark.read.text(f"{out_dir}/lines/rules").collect()]
    assert len(lines) == rules.count()
    back = {}
    for line in lines:
        head, conf = line.rsplit(",", 1)
        a, b = head.split("->")
        back[(int(a), int(b))] = float(conf)
    assert back == {(r.antecedent, r.consequent): r.confidence for r in rules.collect()}
