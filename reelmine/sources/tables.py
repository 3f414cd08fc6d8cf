"""Typed readers for the Parquet tables, always with a declared schema.

Declaring the schema means nothing is inferred at read time, and Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

MOVIE_TITLES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)

SCORE_ROWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.StringType()),
        T.StructField("items", T.ArrayType(T.LongType())),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

POINT_ARRIVALS = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("arrived_at", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

INITIAL_CENTROIDS = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "movie_genres": MOVIE_GENRES,
    "movie_titles": MOVIE_TITLES,
    "score_rows": SCORE_ROWS,
    "baskets": BASKETS,
    "points": POINTS,
    "point_arrivals": POINT_ARRIVALS,
    "initial_centroids": INITIAL_CENTROIDS,
    "links": LINKS,
    "raw_lines": RAW_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_genres")


def movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_titles")


def score_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_rows")


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "baskets")


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def initial_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "initial_centroids")


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def raw_lines(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """Raw text lines; with ``feed`` only that feed's lines (the filter reaches the scan)."""
    df = read_table(spark, tables_dir, "raw_lines")
    if feed is not None:
        df = df.where(df.feed == feed)
    return df
