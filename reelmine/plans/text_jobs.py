"""Whole jobs from headerless text lines to headerless text outputs.

Each job reads its feeds as ``(line_id, line)`` rows (``text_*`` jobs from the
``raw_lines`` table, ``text_files_*`` jobs from folders of text files), parses them with the feed rules, quarantines rejected
lines, runs the same operators as the table jobs and writes comma-joined,
unquoted text lines. It returns the typed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators import baskets as basket_ops
from reelmine.operators import clustering as cluster_ops
from reelmine.operators import ratings as rating_ops
from reelmine.plans.clustering import run_kmeans
from reelmine.plans.common import output_dir, save, write_report
from reelmine.plans.graph import run_pagerank
from reelmine.plans.ingest import feed_lines
from reelmine.sources import lines as parsers
from reelmine.sources import sinks, tables


def _parse(spark, tables_dir, out, feed, parser, name) -> DataFrame:
    return _parse_lines(feed_lines(spark, tables_dir, feed), out, feed, parser, name)


def _parse_lines(lines, out, feed, parser, name) -> DataFrame:
    parsed = parser(lines)
    save(parsed.rejects, f"{out}/rejects/{feed}")
    return save(parsed.valid, f"{out}/{name}")


def text_genre_period_average(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """genre,period,avg lines from raw rating and genre lines."""
    out = output_dir(spark, "text_genre_period_average", out_dir)
    r = _parse(spark, tables_dir, out, "ratings", parsers.parse_rating_lines, "ratings")
    g = _parse(spark, tables_dir, out, "genres", parsers.parse_genre_lines, "movie_genres")
    stats = rating_ops.rated_stats(r, period_years).persist()
    try:
        result = save(rating_ops.average_from_stats(stats, g), f"{out}/genre_period_average")
        missing = rating_ops.missing_genre_count(stats, g)
    finally:
        stats.unpersist()
    sinks.write_lines(
        result.select(
            F.concat_ws(",", "genre", F.col("period").cast("string"), sinks.plain_decimal(F.col("avg_rating"))).alias(
                "line"
            )
        ),
        f"{out}/lines",
    )
    write_report(spark, out, "text_genre_period_average", {"ratings_without_genres": missing})
    return result


def text_most_reviewed_by_genre(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, period_years: int = 5
) -> DataFrame:
    """period,genre,count,movie,title lines from raw rating, genre and title lines."""
    out = output_dir(spark, "text_most_reviewed_by_genre", out_dir)
    r = _parse(spark, tables_dir, out, "ratings", parsers.parse_rating_lines, "ratings")
    g = _parse(spark, tables_dir, out, "genres", parsers.parse_genre_lines, "movie_genres")
    t = _parse(spark, tables_dir, out, "titles", parsers.parse_title_lines, "movie_titles")
    result = save(rating_ops.most_reviewed_by_genre(r, g, t, period_years), f"{out}/most_reviewed_by_genre")
    sinks.write_lines(
        result.select(
            sinks.join_fields(*[F.col(c) for c in ("period", "genre", "review_count", "movie_id", "title")]).alias(
                "line"
            )
        ),
        f"{out}/lines",
    )
    return result


def text_above_average_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """user,count lines from raw score lines."""
    out = output_dir(spark, "text_above_average_counts", out_dir)
    s = _parse(spark, tables_dir, out, "scores", parsers.parse_score_lines, "score_rows")
    result = save(rating_ops.above_average_counts(s), f"{out}/above_average_counts")
    sinks.write_lines(result.select(sinks.join_fields(F.col("user_id"), F.col("n_above")).alias("line")), f"{out}/lines")
    return result


def text_build_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """user,m1,m2,... lines, ordered by user as text, from raw rating lines."""
    out = output_dir(spark, "text_build_baskets", out_dir)
    r = _parse(spark, tables_dir, out, "ratings", parsers.parse_rating_lines, "ratings")
    result = save(rating_ops.build_baskets(r), f"{out}/baskets")
    sinks.write_sorted_lines(
        result.select("basket_id", sinks.basket_line(F.col("basket_id"), F.col("items")).alias("line")),
        f"{out}/lines",
        "basket_id",
    )
    return result


def _basket_support(baskets: DataFrame, min_support: int | None) -> int:
    return min_support or basket_ops.support_threshold(baskets.count(), 100)


def text_frequent_itemsets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    max_size: int = 3,
) -> DataFrame:
    """i1,...,ik,support lines, one folder per size, from raw basket lines."""
    out = output_dir(spark, "text_frequent_itemsets", out_dir)
    b = _parse(spark, tables_dir, out, "baskets", parsers.parse_basket_lines, "baskets")
    s = _basket_support(b, min_support)
    sizes = []
    for size, level in basket_ops.frequent_itemsets_by_level(b, s, max_size):
        sizes.append(size)
        level.write.mode("overwrite").parquet(f"{out}/itemsets/size={size}")
        sinks.write_lines(
            level.select(sinks.itemset_line(F.col("items"), F.col("support")).alias("line")), f"{out}/lines/size={size}"
        )
    # An earlier run in the same folder may have left larger sizes.
    written = spark.read.parquet(f"{out}/itemsets").where(F.col("size").isin(sizes))
    return written.select("items", F.col("size").cast("int"), "support")


def text_association_rules(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """item,support lines and a->b,confidence lines from raw basket lines."""
    out = output_dir(spark, "text_association_rules", out_dir)
    b = _parse(spark, tables_dir, out, "baskets", parsers.parse_basket_lines, "baskets")
    s = _basket_support(b, min_support)
    f1 = save(basket_ops.frequent_items(b, s), f"{out}/item_supports")
    rules = save(basket_ops.association_rules_from(basket_ops.frequent_pairs(b, s, f1), f1), f"{out}/rules")
    sinks.write_lines(f1.select(sinks.join_fields(F.col("item"), F.col("support")).alias("line")), f"{out}/lines/items")
    sinks.write_lines(
        rules.select(sinks.rule_line(F.col("antecedent"), F.col("consequent"), F.col("confidence")).alias("line")),
        f"{out}/lines/rules",
    )
    return rules


def text_pagerank(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, damping: float = 0.8, iterations: int = 5
) -> DataFrame:
    """node,degree lines, then node,rank lines per round, from raw edge lines."""
    out = output_dir(spark, "text_pagerank", out_dir)
    links = _parse(spark, tables_dir, out, "edges", parsers.parse_edge_lines, "links")
    run_pagerank(spark, links, f"{out}/pagerank", damping, iterations)
    degrees = spark.read.parquet(f"{out}/pagerank/out_degrees")
    sinks.write_lines(degrees.select(sinks.join_fields(F.col("node"), F.col("out_degree")).alias("line")), f"{out}/lines/degrees")
    for t in range(1, iterations + 1):
        ranks = spark.read.parquet(f"{out}/pagerank/ranks/iteration={t}")
        sinks.write_lines(
            ranks.select(F.concat_ws(",", F.col("node").cast("string"), sinks.plain_decimal(F.col("rank"))).alias("line")),
            f"{out}/lines/ranks/iteration={t}",
        )
    return spark.read.parquet(f"{out}/pagerank/ranks/iteration={iterations}").select("node", "rank")


def text_kmeans(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 8, iterations: int = 10
) -> DataFrame:
    """Comma-joined centroid lines per round and a cost file, from raw coordinate lines."""
    out = output_dir(spark, "text_kmeans", out_dir)
    lines, cents = feed_lines(spark, tables_dir, "points"), tables.initial_centroids(spark, tables_dir)
    return _kmeans_from_lines(spark, lines, cents, out, k, iterations)


def _kmeans_from_lines(spark, lines, cents, out, k, iterations) -> DataFrame:
    parsed = parsers.parse_point_lines(lines)
    dim = len(cluster_ops.initial_centroids(cents, k)[0])
    right = F.size("features") == dim
    points = save(parsed.valid.where(right).select(F.col("line_id").alias("point_id"), "features"), f"{out}/points")
    wrong_dim = parsed.valid.where(~right).select("line_id").join(
        lines, "line_id"
    ).select("line_id", F.lit("points").alias("feed"), "line")
    save(parsed.rejects.unionByName(wrong_dim), f"{out}/rejects/points")

    def write_round(rnd) -> None:
        frame = cluster_ops.rounds_frame(spark, [rnd])
        sinks.write_lines(
            frame.orderBy("cluster").select(sinks.vector_line(F.col("centroid")).alias("line")),
            f"{out}/lines/centroids/iteration={rnd.iteration}",
        )
        cost = cluster_ops.costs_frame(spark, [rnd]).select(sinks.plain_decimal(F.col("cost")).alias("value"))
        cost.coalesce(1).write.mode("overwrite").text(f"{out}/lines/costs/iteration={rnd.iteration}")

    run_kmeans(spark, points, cents, f"{out}/kmeans", k, iterations, on_round=write_round)
    return spark.read.parquet(f"{out}/kmeans/rounds/output=centroids").select(
        F.col("iteration").cast("int"), F.col("cluster").cast("int"), "centroid"
    )


def text_files_genre_report(
    spark: SparkSession,
    ratings_path: str,
    genres_path: str,
    titles_path: str,
    out_dir: str | None = None,
    period_years: int = 5,
) -> DataFrame:
    """genre,period,average,count,reviews,movie,title lines from folders of rating, genre and title files."""
    out = output_dir(spark, "text_files_genre_report", out_dir)
    read = lambda path, *rest: _parse_lines(parsers.read_text_lines(spark, path), out, *rest)
    r = read(ratings_path, "ratings", parsers.parse_rating_lines, "ratings")
    g = read(genres_path, "genres", parsers.parse_genre_lines, "movie_genres")
    t = read(titles_path, "titles", parsers.parse_title_lines, "movie_titles")
    columns = ["genre", "period", "avg_rating", "n_rated", "review_count", "movie_id", "title"]
    result = save(rating_ops.genre_period_report(r, g, t, period_years).select(*columns), f"{out}/report")
    fields = [sinks.plain_decimal(F.col(c)) if c == "avg_rating" else F.col(c) for c in columns]
    sinks.write_lines(result.select(sinks.join_fields(*fields).alias("line")), f"{out}/lines")
    missing = rating_ops.ratings_without_genres(r, g)
    write_report(spark, out, "text_files_genre_report", {"ratings_without_genres": missing})
    return result


def text_files_kmeans(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    out_dir: str | None = None,
    k: int = 8,
    iterations: int = 10,
) -> DataFrame:
    """Centroid lines per round and costs from coordinate files; the first k lines of the centroid file start the clusters."""
    out = output_dir(spark, "text_files_kmeans", out_dir)
    first = parsers.parse_point_lines(parsers.read_text_lines(spark, centroids_path)).valid.orderBy("line_id").limit(k).collect()
    cents = spark.createDataFrame([(i, r.features) for i, r in enumerate(first)], "cluster int, centroid array<double>")
    return _kmeans_from_lines(spark, parsers.read_text_lines(spark, points_path), cents, out, len(first), iterations)
