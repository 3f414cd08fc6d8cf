from pyspark.sql import functions as F

from reelmine.plans import baskets as basket_jobs
from reelmine.plans import ratings as rating_jobs
from reelmine.plans import text_jobs
from reelmine.sources import lines as parsers
from tests.conftest import tables_dir


def _text(spark, path):
    return parsers.read_text_lines(spark, path)


def test_itemset_lines_read_back(spark, out_dir):
    d = tables_dir("sf0.001")
    lines = basket_jobs.export_itemset_lines(spark, d, out_dir)
    back = parsers.parse_itemset_lines(_text(spark, f"{out_dir}/lines/size=*"))
    table = spark.read.parquet(f"{out_dir}/table/itemsets")
    assert sorted((tuple(r.items), r.size, r.support) for r in back.collect()) == sorted(
        (tuple(r.items), r.size, r.support) for r in table.collect()
    )
    assert lines.count() == table.count()


def test_rule_lines_read_back(spark, out_dir):
    d = tables_dir("sf0.001")
    basket_jobs.export_rule_lines(spark, d, out_dir)
    back = {(r.antecedent, r.consequent): r.confidence for r in parsers.parse_rule_lines(_text(spark, f"{out_dir}/rules")).collect()}
    rules = {(r.antecedent, r.consequent): r.confidence for r in spark.read.parquet(f"{out_dir}/table/rules").collect()}
    assert back == rules


def test_rank_and_degree_lines_read_back(spark, out_dir):
    d = tables_dir("sf0.001")
    ranks = {r.node: r.rank for r in text_jobs.text_pagerank(spark, d, out_dir).collect()}
    back = parsers.parse_node_value_lines(_text(spark, f"{out_dir}/lines/ranks/iteration=5"))
    assert {r.node: r.rank for r in back.collect()} == ranks
    degrees = parsers.parse_node_value_lines(_text(spark, f"{out_dir}/lines/degrees"), "out_degree", True)
    links = spark.read.parquet(f"{out_dir}/links")
    assert degrees.agg(F.sum("out_degree")).first()[0] == links.where("dst IS NOT NULL").count()


def test_title_commas_survive_export(spark, out_dir):
    d = tables_dir("sf0.001")
    rows = rating_jobs.most_reviewed_by_genre(spark, d, f"{out_dir}/t").collect()
    lines = [r.line for r in rating_jobs.export_most_reviewed_lines(spark, d, out_dir).collect()]
    parsed = set()
    for line in lines:
        period, genre, count, movie, title = line.split(",", 4)
        parsed.add((int(period), genre, int(count), int(movie), None if title == "null" else title))
    assert parsed == {tuple(r) for r in rows}


def test_basket_lines_in_text_order(spark, out_dir):
    d = tables_dir("sf0.001")
    numbered = rating_jobs.export_basket_lines(spark, d, out_dir).orderBy("seq").collect()
    written = [r.value for r in spark.read.text(f"{out_dir}/lines").collect()]
    assert [r.line for r in numbered] == written
    ids = [r.line.split(",", 1)[0] for r in numbered]
    assert ids == sorted(ids, key=lambda s: s.encode())
    assert [r.seq for r in numbered] == list(range(1, len(ids) + 1))
