"""End-to-end rating jobs over the ratings, movie_genres, movie_titles and score_rows tables.

Every job takes ``(spark, tables_dir)``, reads the tables with declared
schemas, writes its result (and any side outputs or counts) into ``out_dir``
(a fresh folder in the shared work folder when not given) and returns the
written result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators import ratings as ops
from reelmine.operators import sketches
from reelmine.plans.common import output_dir, save, write_report
from reelmine.sources import sinks, tables
from reelmine.sources.sinks import join_fields


def genre_period_average(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Average rating per genre and five-year period; reports ratings lacking a genre row."""
    out = output_dir(spark, "genre_period_average", out_dir)
    g = tables.movie_genres(spark, tables_dir)
    stats = ops.rated_stats(tables.ratings(spark, tables_dir), period_years).persist()
    try:
        result = save(ops.average_from_stats(stats, g), f"{out}/genre_period_average")
        missing = ops.missing_genre_count(stats, g)
    finally:
        stats.unpersist()
    write_report(spark, out, "genre_period_average", {"ratings_without_genres": missing})
    return result


def genre_period_rating_histogram(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Count of ratings per genre, five-year period and rating value."""
    out = output_dir(spark, "genre_period_rating_histogram", out_dir)
    result = ops.genre_period_rating_histogram(
        tables.ratings(spark, tables_dir), tables.movie_genres(spark, tables_dir), period_years
    )
    return save(result, f"{out}/genre_period_rating_histogram")


def most_reviewed_by_genre(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Most-reviewed movie per five-year period and genre, with its row count and title."""
    out = output_dir(spark, "most_reviewed_by_genre", out_dir)
    result = ops.most_reviewed_by_genre(
        tables.ratings(spark, tables_dir),
        tables.movie_genres(spark, tables_dir),
        tables.movie_titles(spark, tables_dir),
        period_years,
    )
    return save(result, f"{out}/most_reviewed_by_genre")


def genre_period_movie_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Row count of every movie within each period and genre (the table behind the pick)."""
    out = output_dir(spark, "genre_period_movie_counts", out_dir)
    result = ops.genre_period_movie_counts(
        tables.ratings(spark, tables_dir), tables.movie_genres(spark, tables_dir), period_years
    )
    return save(result, f"{out}/genre_period_movie_counts")


def genre_period_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Average rating, rated count and most-reviewed movie per genre and period."""
    out = output_dir(spark, "genre_period_report", out_dir)
    result = ops.genre_period_report(
        tables.ratings(spark, tables_dir),
        tables.movie_genres(spark, tables_dir),
        tables.movie_titles(spark, tables_dir),
        period_years,
    )
    return save(result, f"{out}/genre_period_report")


def export_most_reviewed_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """Most-reviewed rows as ``period,genre,count,movie,title`` text lines (unquoted)."""
    out = output_dir(spark, "export_most_reviewed_lines", out_dir)
    picked = most_reviewed_by_genre(spark, tables_dir, f"{out}/table", period_years)
    lines = picked.select(
        join_fields(F.col("period"), F.col("genre"), F.col("review_count"), F.col("movie_id"), F.col("title")).alias(
            "line"
        )
    )
    sinks.write_lines(lines, f"{out}/lines")
    # A title may hold a line break, so the written text isn't read back.
    return lines


def orphan_rated_movies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rated movies that the genre or title catalog lacks; reports the affected row count."""
    out = output_dir(spark, "orphan_rated_movies", out_dir)
    result = save(
        ops.orphan_rated_movies(
            tables.ratings(spark, tables_dir),
            tables.movie_genres(spark, tables_dir),
            tables.movie_titles(spark, tables_dir),
        ),
        f"{out}/orphan_rated_movies",
    )
    affected = result.agg(F.sum("n_ratings")).first()[0] or 0
    write_report(spark, out, "orphan_rated_movies", {"affected_rating_rows": int(affected)})
    return result


def above_average_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user, scores above their own line's positive mean, summed over the user's lines."""
    out = output_dir(spark, "above_average_counts", out_dir)
    return save(ops.above_average_counts(tables.score_rows(spark, tables_dir)), f"{out}/above_average_counts")


def above_average_from_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user, ratings above the mean of the user's positive ratings."""
    out = output_dir(spark, "above_average_from_ratings", out_dir)
    return save(
        ops.above_average_from_ratings(tables.ratings(spark, tables_dir)), f"{out}/above_average_from_ratings"
    )


def build_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One basket per user holding every movie the user rated, once per rating row."""
    out = output_dir(spark, "build_baskets", out_dir)
    return save(ops.build_baskets(tables.ratings(spark, tables_dir)), f"{out}/baskets")


def export_basket_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-user baskets as ``user,m1,m2,...`` lines ordered by user id as text, numbered from 1."""
    out = output_dir(spark, "export_basket_lines", out_dir)
    baskets = build_baskets(spark, tables_dir, f"{out}/table")
    lines = baskets.select("basket_id", sinks.basket_line(F.col("basket_id"), F.col("items")).alias("line"))
    numbered = sinks.with_sequence(lines, "basket_id").select("seq", "line")
    result = save(numbered, f"{out}/numbered")
    sinks.write_sorted_lines(result, f"{out}/lines", "seq")
    return result


def current_ratings_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all rating events into a current-ratings snapshot table keyed by user and movie.

    Each run merges the ratings into the latest committed version and commits
    the next one; a run that stops midway leaves the latest version as it was.
    """
    out = output_dir(spark, "current_ratings_merge", out_dir)
    table = f"{out}/current_ratings"
    events = tables.ratings(spark, tables_dir)
    latest = sinks.latest_version(spark, table)
    current = sinks.read_snapshot(spark, table, tables.RATINGS, latest)
    sinks.commit_snapshot(ops.merge_latest(current, events), table, (latest or 0) + 1)
    return sinks.read_snapshot(spark, table, tables.RATINGS)


def approx_most_reviewed_by_genre(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    period_years: int = 5,
    error: float = 0.01,
) -> DataFrame:
    """Most-reviewed movie per period and genre from bounded-memory heavy-hitter summaries.

    Each (period, genre) keeps at most ``ceil(1 / error)`` counters per task,
    so the returned count is within ``error`` times the group's rows of the
    truth and the returned movie is within that margin of the true winner.
    Where so many movies tie that no counter survives, every movie is within
    that margin, and the smallest movie id is returned with its count.
    """
    out = output_dir(spark, "approx_most_reviewed_by_genre", out_dir)
    group = ["period", "genre"]
    rows = ops.genre_period_movie_stats(
        tables.ratings(spark, tables_dir).select("movie_id", "ts", F.lit(None).cast("double").alias("rating")),
        tables.movie_genres(spark, tables_dir),
        period_years,
    ).select(*group, "movie_id", "n_rows")
    estimates = sketches.heavy_hitters(rows, group, "movie_id", error, "n_rows")
    estimates = estimates.select(*group, "movie_id", F.col("estimate").alias("n_rows"))
    smallest = rows.groupBy(*group).agg(F.min(F.struct("movie_id", "n_rows")).alias("m")).select(*group, "m.*")
    counts = estimates.unionByName(smallest.join(estimates, group, "left_anti"))
    picked = ops.pick_most_reviewed(counts, tables.movie_titles(spark, tables_dir))
    return save(
        picked.select("period", "genre", "review_count", "movie_id", "title"), f"{out}/approx_most_reviewed"
    )
