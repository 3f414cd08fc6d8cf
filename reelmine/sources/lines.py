"""Parsers for headerless text feeds, one per line format.

Each parser takes a DataFrame of ``(line_id, line)`` rows, where ``line_id``
orders the lines of a feed, and returns typed rows plus a quarantine of the
lines its format rule rejects. Every rule is a built-in column expression, so
a feed of any size is parsed in one distributed, code-generated pass; nothing
is split in Python.

Line formats:

* ratings ``user,movie,rating,epoch_seconds`` (extra tokens are ignored)
* genres  ``movie,g1,g2,...``
* titles  ``movie,title`` (the title keeps its commas)
* scores  ``user,s1,s2,...``
* baskets ``basket,item1,item2,...``
* points  ``x1,...,xd``
* edges   ``src dst`` separated by any run of white space
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import (
    all_decimals,
    all_integers,
    is_decimal_token,
    is_integer_token,
    parse_decimal,
    parse_integer,
    split_commas,
    split_edge_tokens,
)

FEEDS = ("ratings", "genres", "titles", "scores", "baskets", "points", "edges")


@dataclass
class Parsed:
    """Typed rows of a feed and the lines that its rule rejected."""

    valid: DataFrame
    rejects: DataFrame


def _tok(tokens: Column, i: int) -> Column:
    # get() yields NULL past the end instead of failing under ANSI mode.
    return F.get(tokens, i)


def _rest(tokens: Column) -> Column:
    """All tokens after the first one."""
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


# --- validity rules -------------------------------------------------------------


def rating_line_ok(line: Column) -> Column:
    t = split_commas(line)
    return (
        (F.size(t) >= 4)
        & (_tok(t, 0) != "")
        & is_integer_token(_tok(t, 1))
        & is_decimal_token(_tok(t, 2))
        & is_integer_token(_tok(t, 3))
    )


def genre_line_ok(line: Column) -> Column:
    t = split_commas(line)
    return (F.size(t) >= 2) & is_integer_token(_tok(t, 0))


def title_line_ok(line: Column) -> Column:
    head = F.substring_index(line, ",", 1)
    title = F.get(F.split(line, ",", 2), 1)
    return line.contains(",") & is_integer_token(head) & F.coalesce(title != "", F.lit(False))


def score_line_ok(line: Column) -> Column:
    t = split_commas(line)
    return (_tok(t, 0) != "") & all_decimals(_rest(t))


def basket_line_ok(line: Column) -> Column:
    t = split_commas(line)
    return (_tok(t, 0) != "") & all_integers(_rest(t))


def point_line_ok(line: Column) -> Column:
    t = split_commas(line)
    return (F.size(t) >= 1) & all_decimals(t)


def edge_line_ok(line: Column) -> Column:
    t = split_edge_tokens(line)
    return (F.size(t) >= 2) & is_integer_token(_tok(t, 0)) & is_integer_token(_tok(t, 1))


RULES: dict[str, Callable[[Column], Column]] = {
    "ratings": rating_line_ok,
    "genres": genre_line_ok,
    "titles": title_line_ok,
    "scores": score_line_ok,
    "baskets": basket_line_ok,
    "points": point_line_ok,
    "edges": edge_line_ok,
}


def _split_by_rule(lines: DataFrame, rule: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame]:
    flagged = lines.withColumn("_ok", F.coalesce(rule(F.col("line")), F.lit(False)))
    valid = flagged.where("_ok").drop("_ok")
    rejects = flagged.where(~F.col("_ok")).drop("_ok")
    return valid, rejects


def _reject_rows(rejects: DataFrame, feed: str) -> DataFrame:
    if "feed" not in rejects.columns:
        rejects = rejects.withColumn("feed", F.lit(feed))
    return rejects.select("line_id", "feed", "line")


# --- parsers --------------------------------------------------------------------


def parse_rating_lines(lines: DataFrame) -> Parsed:
    """``user,movie,rating,epoch_seconds`` lines into typed ratings.

    Columns: line_id, user_id (first token as written), movie_id, rating, ts.
    """
    ok, bad = _split_by_rule(lines, rating_line_ok)
    t = split_commas(F.col("line"))
    valid = ok.select(
        "line_id",
        _tok(t, 0).alias("user_id"),
        parse_integer(_tok(t, 1)).alias("movie_id"),
        parse_decimal(_tok(t, 2)).alias("rating"),
        parse_integer(_tok(t, 3)).alias("ts"),
    )
    return Parsed(valid, _reject_rows(bad, "ratings"))


def _latest_per_movie(valid_lines: DataFrame, value: str) -> DataFrame:
    """Keep, per movie, the value of the line with the largest line_id."""
    return (
        valid_lines.groupBy("movie_id")
        .agg(F.max_by(F.struct(value, "line_id"), "line_id").alias("_w"))
        .select("movie_id", F.col(f"_w.{value}").alias(value), F.col("_w.line_id").alias("line_id"))
    )


def parse_genre_lines(lines: DataFrame) -> Parsed:
    """``movie,g1,g2,...`` lines into one genre list per movie; the latest line wins.

    Genre tokens are kept exactly as written; trimming belongs to the jobs that
    use them.
    """
    ok, bad = _split_by_rule(lines, genre_line_ok)
    t = split_commas(F.col("line"))
    typed = ok.select("line_id", parse_integer(_tok(t, 0)).alias("movie_id"), _rest(t).alias("genres"))
    return Parsed(_latest_per_movie(typed, "genres"), _reject_rows(bad, "genres"))


def parse_title_lines(lines: DataFrame) -> Parsed:
    """``movie,title`` lines into one title per movie; the latest line wins."""
    ok, bad = _split_by_rule(lines, title_line_ok)
    typed = ok.select(
        "line_id",
        parse_integer(F.substring_index(F.col("line"), ",", 1)).alias("movie_id"),
        F.get(F.split(F.col("line"), ",", 2), 1).alias("title"),
    )
    return Parsed(_latest_per_movie(typed, "title"), _reject_rows(bad, "titles"))


def parse_score_lines(lines: DataFrame) -> Parsed:
    """``user,s1,s2,...`` lines into typed score rows (``-0.0`` stays negative zero)."""
    ok, bad = _split_by_rule(lines, score_line_ok)
    t = split_commas(F.col("line"))
    valid = ok.select(
        "line_id",
        _tok(t, 0).alias("user_id"),
        F.transform(_rest(t), parse_decimal).alias("scores"),
    )
    return Parsed(valid, _reject_rows(bad, "scores"))


def parse_basket_lines(lines: DataFrame) -> Parsed:
    """``basket,item1,item2,...`` lines into typed baskets, repeats kept in line order."""
    ok, bad = _split_by_rule(lines, basket_line_ok)
    t = split_commas(F.col("line"))
    valid = ok.select(
        "line_id",
        _tok(t, 0).alias("basket_id"),
        F.transform(_rest(t), parse_integer).alias("items"),
    )
    return Parsed(valid, _reject_rows(bad, "baskets"))


def parse_point_lines(lines: DataFrame) -> Parsed:
    """``x1,...,xd`` lines into feature vectors; the dimension is checked later."""
    ok, bad = _split_by_rule(lines, point_line_ok)
    t = split_commas(F.col("line"))
    valid = ok.select("line_id", F.transform(t, parse_decimal).alias("features"))
    return Parsed(valid, _reject_rows(bad, "points"))


def parse_edge_lines(lines: DataFrame) -> Parsed:
    """``src dst`` lines split on white-space runs; tokens past the second are ignored."""
    ok, bad = _split_by_rule(lines, edge_line_ok)
    t = split_edge_tokens(F.col("line"))
    valid = ok.select(
        "line_id", parse_integer(_tok(t, 0)).alias("src"), parse_integer(_tok(t, 1)).alias("dst")
    )
    return Parsed(valid, _reject_rows(bad, "edges"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line that its feed's rule rejects, lines of unknown feeds included.

    One pass over ``raw``: the rule is chosen per row by its feed column.
    """
    accepted = F.lit(False)
    for feed, rule in reversed(list(RULES.items())):
        accepted = F.when(F.col("feed") == feed, F.coalesce(rule(F.col("line")), F.lit(False))).otherwise(
            accepted
        )
    return raw.where(~accepted).select("line_id", "feed", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless text files as ``(line_id, line)``.

    ``line_id`` orders lines by file name and then by position in the file, for
    the latest-line-wins rules of genres and titles. A line ends at a line feed
    only, so a carriage return stays in its line.
    """
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, lineSep="\n").select(place.alias("line_id"), F.col("value").alias("line"))


# --- saved outputs ---------------------------------------------------------------


def parse_itemset_lines(lines: DataFrame) -> DataFrame:
    """``i1,...,ik,support`` lines (as written by the itemset export) back into
    items, size, support."""
    t = split_commas(F.col("line"))
    n = F.size(t)
    return lines.where(all_integers(t) & (n >= 2)).select(
        F.transform(F.slice(t, 1, n - 1), parse_integer).alias("items"),
        (n - 1).cast("int").alias("size"),
        parse_integer(F.element_at(t, -1)).alias("support"),
    )


def parse_rule_lines(lines: DataFrame) -> DataFrame:
    """``a->b,confidence`` lines back into antecedent, consequent, confidence."""
    m = r"\A(-?[0-9]+)->(-?[0-9]+),(.+)\z"
    line = F.col("line")
    return lines.where(line.rlike(m)).select(
        F.regexp_extract(line, m, 1).cast("bigint").alias("antecedent"),
        F.regexp_extract(line, m, 2).cast("bigint").alias("consequent"),
        parse_decimal(F.regexp_extract(line, m, 3)).alias("confidence"),
    )


def parse_node_value_lines(lines: DataFrame, value: str = "rank", integer_value: bool = False) -> DataFrame:
    """``node,value`` lines (ranks or out-degrees) back into node and ``value``."""
    t = split_commas(F.col("line"))
    check = is_integer_token if integer_value else is_decimal_token
    parse = parse_integer if integer_value else parse_decimal
    return lines.where((F.size(t) == 2) & is_integer_token(_tok(t, 0)) & check(_tok(t, 1))).select(
        parse_integer(_tok(t, 0)).alias("node"), parse(_tok(t, 1)).alias(value)
    )
