import pytest
from pyspark.sql import functions as F

from reelmine import session
from reelmine.operators.ratings import build_baskets
from reelmine.plans import ratings as jobs
from tests.conftest import tables_dir

CASES = [
    "genre_period_average",
    "genre_period_movie_counts",
    "genre_period_rating_histogram",
    "most_reviewed_by_genre",
    "genre_period_report",
    "export_most_reviewed_lines",
    "orphan_rated_movies",
    "above_average_counts",
    "above_average_from_ratings",
    "build_baskets",
    "export_basket_lines",
    "current_ratings_merge",
]


def test_reports_count_rows_missing_from_catalogs(spark, out_dir):
    from reelmine.plans.common import read_report
    from tests.oracle import duck_rows

    d = tables_dir("odd")
    rating_jobs = jobs
    rating_jobs.genre_period_average(spark, d, f"{out_dir}/a")
    missing = read_report(spark, f"{out_dir}/a")["ratings_without_genres"]
    _, rows = duck_rows(
        "SELECT count(*) FROM ratings r WHERE rating IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM movie_genres g WHERE g.movie_id = r.movie_id)",
        d,
    )
    assert missing == rows[0][0]
    rating_jobs.orphan_rated_movies(spark, d, f"{out_dir}/b")
    affected = read_report(spark, f"{out_dir}/b")["affected_rating_rows"]
    _, rows = duck_rows(
        "SELECT count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movie_genres g WHERE g.movie_id = r.movie_id) "
        "OR NOT EXISTS (SELECT 1 FROM movie_titles t WHERE t.movie_id = r.movie_id)",
        d,
    )
    assert affected == rows[0][0]


def test_larger_tables_are_grouped_in_more_tasks(spark, monkeypatch):
    ratings = spark.range(5_000).selectExpr("CAST(id % 700 AS STRING) AS user_id", "id % 11 AS movie_id")
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    baskets = build_baskets(ratings)
    assert baskets.rdd.getNumPartitions() == 50
    want = {str(u): sorted(i % 11 for i in range(u, 5_000, 700)) for u in range(700)}
    assert {r["basket_id"]: r["items"] for r in baskets.collect()} == want


def test_rows_for_several_tasks_are_not_merged_into_few(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    spread = session.spread_by(spark.range(5000), "id")
    tasks = spread.groupBy("id").count().groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and max(t["count"] for t in tasks) <= 1000
