"""Ingest jobs: raw headerless text lines into typed tables plus a quarantine.

The lines come from the ``raw_lines`` table (``line_id, feed, line``) or, with
:func:`reelmine.sources.lines.read_text_lines`, from text files. Each job
writes the typed rows and the rejected lines (with their line_id) as two
outputs and returns the typed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.common import output_dir, save, write_report
from reelmine.sources import lines as parsers
from reelmine.sources import tables


def feed_lines(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """``(line_id, line)`` of one feed; the feed filter is pushed into the Parquet scan."""
    return tables.raw_lines(spark, tables_dir, feed).select("line_id", "line")


def run_ingest(
    spark: SparkSession, lines: DataFrame, out: str, name: str, parser: Callable[[DataFrame], parsers.Parsed]
) -> DataFrame:
    """Parse ``lines``, write ``{out}/{name}`` and ``{out}/rejects``; return the typed rows."""
    parsed = parser(lines)
    rejects = save(parsed.rejects, f"{out}/rejects")
    valid = save(parsed.valid, f"{out}/{name}")
    write_report(spark, out, f"ingest_{name}", {"rejected_lines": rejects.count()})
    return valid


def _job(feed: str, name: str, parser):
    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        out = output_dir(spark, f"ingest_{name}", out_dir)
        return run_ingest(spark, feed_lines(spark, tables_dir, feed), out, name, parser)

    job.__name__ = f"ingest_{feed[:-1] if feed.endswith('s') else feed}_lines"
    job.__doc__ = f"Parse the {feed} feed into a typed {name} table and a quarantine of rejected lines."
    return job


ingest_rating_lines = _job("ratings", "ratings", parsers.parse_rating_lines)
ingest_genre_lines = _job("genres", "movie_genres", parsers.parse_genre_lines)
ingest_title_lines = _job("titles", "movie_titles", parsers.parse_title_lines)
ingest_score_lines = _job("scores", "score_rows", parsers.parse_score_lines)
ingest_basket_lines = _job("baskets", "baskets", parsers.parse_basket_lines)
ingest_point_lines = _job("points", "points", parsers.parse_point_lines)
ingest_edge_lines = _job("edges", "links", parsers.parse_edge_lines)


def raw_line_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of every raw line its feed's rule rejects; reports rejected lines per feed."""
    out = output_dir(spark, "raw_line_rejects", out_dir)
    rejects = save(parsers.rejected_lines(tables.read_table(spark, tables_dir, "raw_lines")), f"{out}/rejects")
    per_feed = {r.feed: r["count"] for r in rejects.groupBy("feed").count().collect()}
    write_report(spark, out, "raw_line_rejects", {"rejected_per_feed": per_feed})
    return rejects.select("line_id", "feed", F.col("line"))
