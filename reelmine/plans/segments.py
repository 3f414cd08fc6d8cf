"""Taste segments: users grouped by the genres of the movies they rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmine.operators import sparse_clustering as sparse
from reelmine.operators.ratings import genre_occurrences
from reelmine.plans.common import output_dir, save
from reelmine.session import broadcast_if_small, cut_lineage, spread_by
from reelmine.sources import tables


def genre_profiles(ratings: DataFrame, genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sparse genre shares per user (user_id, at, values), and the genres (genre, dimension, n) with the most counted first.

    Rating rows count once for each time their movie lists a genre.
    """
    rows = spread_by(ratings.select("user_id", "movie_id"), "user_id")
    counts = rows.join(broadcast_if_small(genre_occurrences(genres)), "movie_id").groupBy("user_id", "genre").agg(F.count("*").alias("n"))
    users = cut_lineage(counts.groupBy("user_id").agg(F.collect_list(F.struct("genre", "n")).alias("held")))
    # one row for each genre of the catalog
    order = Window.orderBy(F.desc("n"), "genre")
    totals = users.select(F.inline("held")).groupBy("genre").agg(F.sum("n").alias("n"))
    numbered = cut_lineage(totals.withColumn("dimension", F.row_number().over(order) - 1))
    dimensions = numbered.agg(F.map_from_entries(F.collect_list(F.struct("genre", "dimension"))).alias("dimensions"))
    known = F.transform("held", lambda g: F.struct(F.col("dimensions")[g["genre"]].alias("dimension"), g["n"].alias("n")))
    held = users.crossJoin(F.broadcast(dimensions)).select("user_id", F.array_sort(known).alias("held"))
    total = F.aggregate("held", F.lit(0).cast("long"), lambda n, genre: n + genre["n"])
    return held.select("user_id", F.col("held.dimension").alias("at"), F.transform("held.n", lambda n: n / total).alias("values")), numbered


def segment_users_by_genre(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """The segment of every user who rated a movie with genres, by k-means on the users' genre shares.

    The ``k`` most counted genres start the segments; each user joins the one
    whose genre they count most. The size and mean shares of every final segment
    go to ``segments``, without the genres that a segment lacks.
    """
    if k < 1 or iterations < 1:
        raise ValueError(f"k and iterations must be at least 1, got {k!r} and {iterations!r}")
    out = output_dir(spark, "segment_users_by_genre", out_dir)
    profiles, genres = genre_profiles(tables.ratings(spark, tables_dir), tables.movie_genres(spark, tables_dir))
    profiles, genres = save(profiles, f"{out}/profiles"), save(genres, f"{out}/genres")
    names = [row["genre"] for row in genres.orderBy("dimension").collect()]
    k = min(k, len(names))
    centres = sparse.sparse_kmeans(profiles, sparse.largest_of(list(range(k))), k, len(names), iterations)
    nearest = sparse.nearest_to(centres)
    users = save(sparse.assign_vectors(profiles, nearest, "segment"), f"{out}/users")
    placed = sparse.assign_vectors(profiles.select("at", "values", F.arrays_zip("at", "values").alias("shares")), nearest, "segment")
    shares = placed.select("segment", F.explode("shares").alias("share"))
    sizes = users.groupBy("segment").agg(F.count("*").alias("n_users"))
    means = (
        shares.groupBy("segment", F.col("share.at").alias("dimension"))
        .agg(F.sum("share.values").alias("total"))
        .join(sizes, "segment")
        .join(genres, "dimension")
        .groupBy("segment", "n_users")
        .agg(F.sort_array(F.collect_list(F.struct((F.col("total") / F.col("n_users")).alias("share"), "genre")), asc=False).alias("profile"))
    )
    save(means, f"{out}/segments")
    return users
