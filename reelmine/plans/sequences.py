"""Movies that many users rate in the same order, such as a series or a path into a genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.sequences import first_times, frequent_sequences
from reelmine.plans.common import output_dir, save
from reelmine.session import cut_lineage
from reelmine.sources import tables


def movie_sequences(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Every sequence of movies that at least ``min_support`` users rate in that order.

    A user's first rating row of a movie counts, also without a rating. Without
    ``min_support`` it is 1% of the users, at least 5. ``order_share`` is the
    share of those who follow the order among the users who rated all its movies.
    """
    out = output_dir(spark, "movie_sequences", out_dir)
    history = cut_lineage(first_times(tables.ratings(spark, tables_dir), "user_id", "movie_id", "ts"))
    s = min_support or max(5, -(-history.select("owner").distinct().count() // 100))
    found = frequent_sequences(history, s)
    share = (F.col("support") / F.col("holders")).alias("order_share")
    return save(found.select(F.col("items").alias("movies"), "support", share), f"{out}/sequences")
