"""Structured Streaming versions of the rating, basket, link and ingest jobs.

Every job reads its table as a stream of appended Parquet files, keeps its
running aggregates in Spark's state store (checkpointed under
``{out}/_checkpoint``), and after each micro-batch merges the changed rows
into a change-log table (:mod:`reelmine.sources.sinks`): only the rows the
batch changed are written, under the batch id, and readers take the latest
row per key. A batch that is replayed after a failure rewrites its own
folder, so a restart neither loses nor double-counts rows. The result after
all rows have arrived equals the batch job's.

``trigger_once=True`` (the default) processes everything available and
stops, in as many micro-batches as ``max_files_per_trigger`` gives; with
``False`` the query keeps running (``spark.streams.active`` holds it) and the
returned table shows what it had written at the time of the call.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from reelmine.functions.time import period_start
from reelmine.operators import ratings as rating_ops
from reelmine.operators.baskets import support_threshold
from reelmine.plans.common import output_dir
from reelmine.session import broadcast_if_small
from reelmine.sources import lines as parsers
from reelmine.sources import sinks, tables


def stream_source(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or one file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if name.endswith(".parquet"):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        # A file source needs a folder: read the one file through a glob that matches only it.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, source: str | None, max_files: int | None) -> DataFrame:
    """Table ``name`` as a stream, from ``source`` instead of the folder of tables when given."""
    return stream_source(spark, source or tables.table_path(tables_dir, name), tables.SCHEMAS[name], max_files)


def run_query(
    query_df: DataFrame,
    out: str,
    on_batch: Callable[[DataFrame, int], None] | None,
    mode: str,
    trigger_once: bool,
    sink_path: str | None = None,
) -> StreamingQuery:
    """Start a stream that hands its batches to ``on_batch``, or writes them to ``sink_path``; wait for its end if it has one."""
    writer = query_df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint")
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# Every this many micro-batches a change-log table is compacted into a new base.
COMPACT_EVERY = 100


def _record(batch: DataFrame, table: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    sinks.append_changes(batch.select(*schema.fieldNames()), table, batch_id)
    if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
        sinks.compact_changes(batch.sparkSession, table, schema, keys, batch_id)


def _upsert(table: str, schema: T.StructType, keys: list[str]):
    """foreachBatch function recording each micro-batch's changed rows in a change-log table."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _record(batch, table, schema, keys, batch_id)

    return on_batch


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


# --- links ----------------------------------------------------------------------------

OUT_DEGREES = "node bigint, out_degree bigint"


def stream_out_degrees(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Running out-degree per node over appended links."""
    out = output_dir(spark, "stream_out_degrees", out_dir)
    links = table_stream(spark, tables_dir, "links", source, max_files_per_trigger)
    counts = (
        links.where(F.col("dst").isNotNull())
        .groupBy(F.col("src").alias("node"))
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )
    schema = _schema(OUT_DEGREES)
    run_query(counts, out, _upsert(f"{out}/out_degrees", schema, ["node"]), "update", trigger_once)
    return sinks.read_latest(spark, f"{out}/out_degrees", schema, ["node"])


# --- ratings --------------------------------------------------------------------------

GENRE_PERIOD_SUMS = "genre string, period int, sum_rating double, n_rated bigint"


def stream_genre_period_average(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    period_years: int = 5,
) -> DataFrame:
    """Average rating per genre and period kept current over appended ratings; late rows count."""
    out = output_dir(spark, "stream_genre_period_average", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    occ = broadcast_if_small(rating_ops.genre_occurrences(tables.movie_genres(spark, tables_dir)))
    sums = (
        ratings.where(F.col("rating").isNotNull())
        .join(occ, "movie_id")
        .groupBy("genre", period_start(F.col("ts"), period_years).alias("period"))
        .agg(F.sum("rating").alias("sum_rating"), F.count(F.lit(1)).alias("n_rated"))
    )
    schema = _schema(GENRE_PERIOD_SUMS)
    run_query(sums, out, _upsert(f"{out}/sums", schema, ["genre", "period"]), "update", trigger_once)
    snap = sinks.read_latest(spark, f"{out}/sums", schema, ["genre", "period"])
    return snap.select("genre", "period", (F.col("sum_rating") / F.col("n_rated")).alias("avg_rating"))


MOVIE_COUNTS = "period int, genre string, movie_id bigint, n_rows bigint"
MOST_REVIEWED = "period int, genre string, review_count bigint, movie_id bigint, title string"


def stream_most_reviewed_by_genre(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    period_years: int = 5,
) -> DataFrame:
    """Most-reviewed movie per period and genre kept current over appended ratings.

    The state holds one count per (period, genre, movie); after each batch the
    groups it touched are re-picked and merged into the result table.
    """
    out = output_dir(spark, "stream_most_reviewed_by_genre", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    occ = broadcast_if_small(rating_ops.genre_occurrences(tables.movie_genres(spark, tables_dir)))
    titles = tables.movie_titles(spark, tables_dir)
    counts = (
        ratings.join(occ, "movie_id")
        .groupBy(period_start(F.col("ts"), period_years).alias("period"), "genre", "movie_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    count_schema, result_schema = _schema(MOVIE_COUNTS), _schema(MOST_REVIEWED)
    counts_table, result_table = f"{out}/movie_counts", f"{out}/most_reviewed"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        s = batch.sparkSession
        _record(batch, counts_table, count_schema, ["period", "genre", "movie_id"], batch_id)
        touched = batch.select("period", "genre").distinct()
        current = sinks.read_latest(s, counts_table, count_schema, ["period", "genre", "movie_id"], touched)
        picked = rating_ops.pick_most_reviewed(current, titles).select(*result_schema.fieldNames())
        _record(picked, result_table, result_schema, ["period", "genre"], batch_id)
        batch.unpersist()

    run_query(counts, out, on_batch, "update", trigger_once)
    return sinks.read_latest(spark, result_table, result_schema, ["period", "genre"])


PAIR_COUNTS = "user_id string, movie_id bigint, n bigint"
BASKETS = "basket_id string, items array<bigint>"


def stream_build_baskets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Per-user baskets grown as ratings arrive; each batch rebuilds only the users it touched."""
    out = output_dir(spark, "stream_build_baskets", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    pair_schema, basket_schema = _schema(PAIR_COUNTS), _schema(BASKETS)
    pairs_table, baskets_table = f"{out}/pair_counts", f"{out}/baskets"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        s = batch.sparkSession
        _record(batch, pairs_table, pair_schema, ["user_id", "movie_id"], batch_id)
        touched = batch.select("user_id").distinct()
        current = sinks.read_latest(s, pairs_table, pair_schema, ["user_id", "movie_id"], touched)
        grouped = current.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("movie_id", "n"))).alias("_s"))
        items = F.flatten(F.transform("_s", lambda e: F.array_repeat(e["movie_id"], e["n"].cast("int"))))
        rebuilt = grouped.select(F.col("user_id").alias("basket_id"), items.alias("items"))
        _record(rebuilt, baskets_table, basket_schema, ["basket_id"], batch_id)
        batch.unpersist()

    run_query(pairs, out, on_batch, "update", trigger_once)
    return sinks.read_latest(spark, baskets_table, basket_schema, ["basket_id"])


ABOVE = "user_id string, n_above bigint"


def stream_above_average_counts(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Each user's count of scores above their own line's positive mean, kept current."""
    out = output_dir(spark, "stream_above_average_counts", out_dir)
    rows = table_stream(spark, tables_dir, "score_rows", source, max_files_per_trigger)
    sums = rating_ops.with_above_mean_count(rows, out="_n").groupBy("user_id").agg(F.sum("_n").alias("n_above"))
    schema = _schema(ABOVE)
    run_query(sums, out, _upsert(f"{out}/above_average_counts", schema, ["user_id"]), "update", trigger_once)
    return sinks.read_latest(spark, f"{out}/above_average_counts", schema, ["user_id"])


CURRENT = "user_id string, movie_id bigint, rating double, ts bigint"


def stream_current_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Current-ratings table upserted per batch: the latest ts per user and movie wins,
    ties to the larger rating; late rows never replace a later value."""
    out = output_dir(spark, "stream_current_ratings", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    latest = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("ts", "rating")).alias("_w"))
    )
    schema = _schema(CURRENT)
    table = f"{out}/current_ratings"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user_id", "movie_id", F.col("_w.rating").alias("rating"), F.col("_w.ts").alias("ts"))
        _record(rows, table, schema, ["user_id", "movie_id"], batch_id)

    run_query(latest, out, on_batch, "update", trigger_once)
    return sinks.read_latest(spark, f"{out}/current_ratings", schema, ["user_id", "movie_id"])


def stream_distinct_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Each distinct rating event passed through once, however late its copies arrive.

    The file sink's log makes the output exactly-once across restarts.
    """
    out = output_dir(spark, "stream_distinct_ratings", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    distinct = ratings.dropDuplicates(["user_id", "movie_id", "rating", "ts"])
    run_query(distinct, out, None, "append", trigger_once, sink_path=f"{out}/distinct_ratings")
    return spark.read.schema(tables.RATINGS).parquet(f"{out}/distinct_ratings")


DAILY = "genre string, day date, n_ratings bigint"


def stream_daily_genre_counts_watermark(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    delay: str = "2 days",
) -> DataFrame:
    """Ratings per genre and UTC day in event time.

    A day is finalized and written once the watermark (latest event time seen
    minus ``delay``) passes its end; rows arriving later for a finalized day
    are dropped. Days still open when the stream stops are not written.
    """
    out = output_dir(spark, "stream_daily_genre_counts_watermark", out_dir)
    ratings = table_stream(spark, tables_dir, "ratings", source, max_files_per_trigger)
    occ = broadcast_if_small(rating_ops.genre_occurrences(tables.movie_genres(spark, tables_dir)))
    timed = ratings.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    daily = (
        timed.join(occ, "movie_id")
        .groupBy(F.window("event_time", "1 day"), "genre")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(
            "genre",
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "n_ratings",
        )
    )
    run_query(daily, out, None, "append", trigger_once, sink_path=f"{out}/daily_counts")
    return spark.read.schema(_schema(DAILY)).parquet(f"{out}/daily_counts")


# --- baskets --------------------------------------------------------------------------

SUPPORTS = "item bigint, support bigint"


def stream_item_supports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    min_support: int | None = None,
) -> DataFrame:
    """Item occurrence counts kept current over appended baskets; items reaching ``min_support``.

    Without ``min_support`` it is 1% of the basket rows of the table, at least 2.
    """
    out = output_dir(spark, "stream_item_supports", out_dir)
    baskets = table_stream(spark, tables_dir, "baskets", source, max_files_per_trigger)
    counts = (
        baskets.select(F.explode(F.filter("items", lambda x: x.isNotNull())).alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    schema = _schema(SUPPORTS)
    run_query(counts, out, _upsert(f"{out}/item_supports", schema, ["item"]), "update", trigger_once)
    s = min_support or support_threshold(tables.baskets(spark, tables_dir).count(), 100)
    return sinks.read_latest(spark, f"{out}/item_supports", schema, ["item"]).where(F.col("support") >= s)


# --- ingest ---------------------------------------------------------------------------


def stream_rating_lines_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
) -> DataFrame:
    """Arriving raw rating lines parsed into a typed table and a quarantine, exactly once.

    Each batch writes its rows to its own ``batch=<id>`` folder of both
    outputs; a replayed batch replaces its folders.
    """
    out = output_dir(spark, "stream_rating_lines_ingest", out_dir)
    raw = table_stream(spark, tables_dir, "raw_lines", source, max_files_per_trigger)
    lines = raw.where(F.col("feed") == "ratings").select("line_id", "line")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parsers.parse_rating_lines(batch)
        parsed.valid.write.mode("overwrite").parquet(f"{out}/ratings/batch={batch_id}")
        parsed.rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")
        batch.unpersist()

    run_query(lines, out, on_batch, "append", trigger_once)
    schema = _schema("line_id bigint, user_id string, movie_id bigint, rating double, ts bigint")
    try:
        return spark.read.parquet(f"{out}/ratings").select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)
