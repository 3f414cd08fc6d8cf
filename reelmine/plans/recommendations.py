"""Movie recommendations from the rules between movies, and how well they foretell later ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.recommendation import recommend
from reelmine.plans.baskets import rules_of_users
from reelmine.plans.common import output_dir, save
from reelmine.sources import tables

# The start of 2013 in UTC.
CUTOFF = 1_356_998_400


def _recommend(ratings: DataFrame, out: str, min_support: int | None) -> DataFrame:
    """user_id, position, movie_id, score: the ten best movies of every user, from these ratings alone."""
    baskets, rules = rules_of_users(ratings, out, min_support)
    best = recommend(baskets, rules)
    return best.select(F.col("basket_id").alias("user_id"), "position", F.col("item").alias("movie_id"), "score")


def recommend_from_rules(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Up to ten unseen movies per user, those that the rules of the user's movies support best.

    A movie counts as seen if any rating row of the user names it. Without
    ``min_support`` a rule needs 0.5% of the users, at least 2.
    """
    out = output_dir(spark, "recommend_from_rules", out_dir)
    best = _recommend(tables.ratings(spark, tables_dir), out, min_support)
    titles = tables.movie_titles(spark, tables_dir).select("movie_id", "title")
    titled = best.join(titles, "movie_id", "left").select("user_id", "position", "movie_id", "title", "score")
    return save(titled, f"{out}/recommendations")


def recommendation_hit_rate(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    cutoff: int = CUTOFF,
) -> DataFrame:
    """How many movies recommended from the ratings before ``cutoff`` the same users rated later.

    Counts only users who have recommendations and rated anything later.
    """
    out = output_dir(spark, "recommendation_hit_rate", out_dir)
    ratings = tables.ratings(spark, tables_dir)
    best = save(_recommend(ratings.where(F.col("ts") < cutoff), out, min_support), f"{out}/recommendations")
    later = ratings.where(F.col("ts") >= cutoff).select("user_id", "movie_id").distinct()
    hits = later.withColumn("hit", F.lit(1))
    tested = best.join(later.select("user_id").distinct(), "user_id", "left_semi").join(hits, ["user_id", "movie_id"], "left")
    counts = tested.agg(
        F.count_if(F.col("position") == 1).alias("n_users"), F.count("*").alias("n_recommended"), F.count("hit").alias("n_hits")
    )
    return save(counts.withColumn("hit_rate", F.try_divide("n_hits", "n_recommended")), f"{out}/hit_rate")
