"""Rating analytics: genre/period averages, most-reviewed movies, score counts, baskets.

Scale notes
-----------
* Ratings are the only table that grows without bound. Every operator here
  first aggregates ratings by a small key (``movie_id`` and period, or
  ``user_id`` and ``movie_id``) with Spark's partial (map-side) aggregation,
  so a movie or user holding a third of all rows is summed inside each input
  task and never lands whole in one reducer.
* The genre and title catalogs are joined only after that aggregation, so the
  joins see catalog-sized inputs. They are broadcast only after a row count
  check (:func:`reelmine.session.broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.functions.text import trim_control
from reelmine.functions.time import period_start
from reelmine.session import broadcast_if_small, spread_by


def genre_occurrences(genres: DataFrame) -> DataFrame:
    """One row per (movie, genre occurrence): genres trimmed of control characters,
    null elements skipped, repeats and empty strings kept, case kept."""
    return genres.select(
        "movie_id", F.explode(F.filter("genres", lambda g: g.isNotNull())).alias("genre")
    ).select("movie_id", trim_control(F.col("genre")).alias("genre"))


def movie_period_stats(ratings: DataFrame, period_years: int = 5) -> DataFrame:
    """Per (movie_id, period): all rows, rows with a rating, and the rating sum.

    Rows whose year is too large for an INT period are left out.
    """
    return (
        ratings.groupBy("movie_id", period_start(F.col("ts"), period_years).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("rating").alias("n_rated"),
            F.sum("rating").alias("sum_rating"),
        )
        .where(F.col("period").isNotNull())
    )


def genre_period_movie_stats(ratings: DataFrame, genres: DataFrame, period_years: int = 5) -> DataFrame:
    """Per (period, genre, movie_id): row count, rated count and rating sum.

    A genre listed twice for a movie counts the movie's rows twice. Movies with
    no genre row, a null or an empty list contribute nothing.
    """
    stats = movie_period_stats(ratings, period_years)
    occ = broadcast_if_small(genre_occurrences(genres))
    return (
        stats.join(occ, "movie_id")
        .groupBy("period", "genre", "movie_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_rated").alias("n_rated"),
            F.sum("sum_rating").alias("sum_rating"),
        )
    )


def genre_period_average(ratings: DataFrame, genres: DataFrame, period_years: int = 5) -> DataFrame:
    """Average rating per genre and period, each rating counting for every genre occurrence.

    Columns: genre, period, avg_rating.
    """
    return average_from_stats(rated_stats(ratings, period_years), genres)


def rated_stats(ratings: DataFrame, period_years: int = 5) -> DataFrame:
    """Per (movie_id, period) of the rows with a rating: n_rows, n_rated, sum_rating.

    A catalog-sized aggregate; jobs persist it and derive both the averages and
    the count of ratings without a genre row from it, so ratings are read once.
    """
    return movie_period_stats(ratings.where(F.col("rating").isNotNull()), period_years)


def average_from_stats(stats: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre/period averages from :func:`rated_stats`."""
    occ = broadcast_if_small(genre_occurrences(genres))
    return (
        stats.join(occ, "movie_id")
        .groupBy("genre", "period")
        .agg((F.sum("sum_rating") / F.sum("n_rated")).alias("avg_rating"))
    )


def missing_genre_count(stats: DataFrame, genres: DataFrame) -> int:
    """Rated rows of :func:`rated_stats` whose movie has no genre row."""
    row = stats.join(genres.select("movie_id"), "movie_id", "left_anti").agg(F.sum("n_rated")).first()
    return int(row[0] or 0)


def genre_period_rating_histogram(ratings: DataFrame, genres: DataFrame, period_years: int = 5) -> DataFrame:
    """Number of ratings per genre, period and rating value: the distribution behind
    the genre/period averages, with the same genre rules.

    Ratings are counted per (movie, period, value) before the catalog join.
    Columns: genre, period, rating, n_ratings.
    """
    per_value = ratings.where(F.col("rating").isNotNull()).groupBy(
        "movie_id", period_start(F.col("ts"), period_years).alias("period"), "rating"
    ).agg(F.count(F.lit(1)).alias("n"))
    occ = broadcast_if_small(genre_occurrences(genres))
    return (
        per_value.join(occ, "movie_id")
        .groupBy("genre", "period", "rating")
        .agg(F.sum("n").alias("n_ratings"))
    )


def ratings_without_genres(ratings: DataFrame, genres: DataFrame) -> int:
    """Number of rated rows (non-null rating) whose movie has no genre row."""
    return missing_genre_count(rated_stats(ratings), genres)


def _winner_key(count: Column, title: Column, movie_id: Column) -> Column:
    """Ordering of candidates: most rows, then smaller title (missing last), then smaller id."""
    return F.struct(
        (-count).alias("neg_count"),
        title.isNull().alias("no_title"),
        F.coalesce(title, F.lit("")).alias("title"),
        movie_id.alias("movie_id"),
    )


def pick_most_reviewed(counts: DataFrame, titles: DataFrame, extra_aggs: list[Column] | None = None) -> DataFrame:
    """From (period, genre, movie_id, n_rows) pick each group's most-reviewed movie."""
    titled = counts.join(broadcast_if_small(titles.select("movie_id", "title")), "movie_id", "left")
    aggs = [F.min(_winner_key(F.col("n_rows"), F.col("title"), F.col("movie_id"))).alias("_w")]
    picked = titled.groupBy("period", "genre").agg(*(aggs + (extra_aggs or [])))
    return picked.withColumn("review_count", -F.col("_w.neg_count")).withColumn(
        "movie_id", F.col("_w.movie_id")
    ).withColumn("title", F.when(~F.col("_w.no_title"), F.col("_w.title"))).drop("_w")


def genre_period_movie_counts(ratings: DataFrame, genres: DataFrame, period_years: int = 5) -> DataFrame:
    """Rating-row count of every movie within each period and genre.

    Columns: period, genre, movie_id, review_count.
    """
    stats = genre_period_movie_stats(ratings, genres, period_years)
    return stats.select("period", "genre", "movie_id", F.col("n_rows").alias("review_count"))


def most_reviewed_by_genre(
    ratings: DataFrame, genres: DataFrame, titles: DataFrame, period_years: int = 5
) -> DataFrame:
    """Per period and genre, the movie with the most rating rows.

    Ties go to the smaller title in code-point order, then titled movies before
    untitled ones, then the smaller movie_id.
    Columns: period, genre, review_count, movie_id, title.
    """
    stats = genre_period_movie_stats(ratings, genres, period_years)
    picked = pick_most_reviewed(stats, titles)
    return picked.select("period", "genre", "review_count", "movie_id", "title")


def genre_period_report(
    ratings: DataFrame, genres: DataFrame, titles: DataFrame, period_years: int = 5
) -> DataFrame:
    """Average rating and most-reviewed movie per genre and period, from one aggregation.

    Columns: genre, period, avg_rating, n_rated, review_count, movie_id, title.
    """
    stats = genre_period_movie_stats(ratings, genres, period_years)
    picked = pick_most_reviewed(
        stats,
        titles,
        [F.sum("n_rated").alias("n_rated"), F.sum("sum_rating").alias("_sum")],
    )
    return picked.select(
        "genre",
        "period",
        F.when(F.col("n_rated") > 0, F.col("_sum") / F.col("n_rated")).alias("avg_rating"),
        "n_rated",
        "review_count",
        "movie_id",
        "title",
    )


def orphan_rated_movies(ratings: DataFrame, genres: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated movies missing from the genre or the title catalog, with their row counts.

    Columns: movie_id, n_ratings, no_genres, no_title.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    g = broadcast_if_small(genres.select("movie_id", F.lit(True).alias("_g")))
    t = broadcast_if_small(titles.select("movie_id", F.lit(True).alias("_t")))
    flagged = per_movie.join(g, "movie_id", "left").join(t, "movie_id", "left")
    return flagged.select(
        "movie_id",
        "n_ratings",
        F.col("_g").isNull().alias("no_genres"),
        F.col("_t").isNull().alias("no_title"),
    ).where("no_genres OR no_title")


def with_above_mean_count(rows: DataFrame, scores: str = "scores", out: str = "n_above") -> DataFrame:
    """Add the count of a score line's elements strictly above the mean of its positive elements.

    Null elements are ignored; a line without a positive score (or a null or
    empty line) counts 0. The mean enters the comparison as an argument
    (``zip_with`` against ``array_repeat(mean)``), so it is evaluated once per
    line and the pass over the line stays linear even when the optimizer
    merges the projections.
    """
    values = F.col(scores)
    positive = F.filter(values, lambda x: x > 0)
    n_pos = F.coalesce(F.size(positive), F.lit(0))
    mean = F.aggregate(positive, F.lit(0.0), lambda acc, x: acc + x) / n_pos
    flags = F.zip_with(values, F.array_repeat(mean, F.size(values)), lambda x, m: x > m)
    above = F.size(F.filter(flags, lambda b: b))
    return rows.withColumn(out, F.when(n_pos > 0, above).otherwise(F.lit(0)).cast("bigint"))


def above_average_counts(score_rows: DataFrame) -> DataFrame:
    """Per user, scores above their own line's positive mean, summed over lines.

    The per-line count is computed in place on each row; the per-user sum is a
    partially aggregated group-by. Columns: user_id, n_above.
    """
    per_line = with_above_mean_count(score_rows.select("user_id", "scores"), out="_n")
    return per_line.groupBy("user_id").agg(F.sum("_n").alias("n_above"))


def above_average_from_ratings(ratings: DataFrame) -> DataFrame:
    """Per user, ratings strictly above the mean of the user's positive ratings.

    Ratings are first counted per (user, rating value), which collapses a hot
    user's rows map-side; the mean and the count above it are then computed
    over those few value rows per user. Columns: user_id, n_above.
    """
    per_value = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id")
    positive = F.col("rating") > 0
    mean = F.sum(F.when(positive, F.col("rating") * F.col("n"))).over(w) / F.sum(
        F.when(positive, F.col("n"))
    ).over(w)
    return (
        per_value.withColumn("_m", mean)
        .groupBy("user_id")
        .agg(F.coalesce(F.sum(F.when(F.col("rating") > F.col("_m"), F.col("n"))), F.lit(0)).alias("n_above"))
    )


def build_baskets(ratings: DataFrame) -> DataFrame:
    """One basket per user: every rated movie id, once per rating row, ascending.

    The rows of a user meet in one task and are first counted per movie; the
    user's group then holds at most one entry per distinct movie, and the repeats
    are restored with ``array_repeat``. Columns: basket_id, items.
    """
    pairs = spread_by(ratings.select("user_id", "movie_id"), "user_id").groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("movie_id", "n"))).alias("_s"))
    items = F.flatten(F.transform("_s", lambda e: F.array_repeat(e["movie_id"], e["n"].cast("int"))))
    return grouped.select(F.col("user_id").alias("basket_id"), items.alias("items"))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Latest rating per (user, movie): largest ts, ties to the larger rating.

    Null ratings are ignored. Columns: user_id, movie_id, rating, ts.
    """
    win = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("_w"))
    )
    return win.select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"))


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rating events into a current-ratings table.

    A key changes only when the incoming ts is later, or equal with a larger
    rating, so merging the same rows again or in any batch split gives the same
    table.
    """
    cols = ["user_id", "movie_id", "rating", "ts"]
    return latest_ratings(current.select(*cols).unionByName(incoming.select(*cols)))
