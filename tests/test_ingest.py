import pytest
from pyspark.sql import functions as F

from reelmine.plans import ingest as jobs
from reelmine.sources import lines as parsers
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, package_sql

CASES = [
    "ingest_rating_lines",
    "ingest_genre_lines",
    "ingest_title_lines",
    "ingest_score_lines",
    "ingest_basket_lines",
    "ingest_point_lines",
    "ingest_edge_lines",
    "raw_line_rejects",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_ingest_matches_sql(spark, out_dir, name, scale):
    d = tables_dir(scale)
    result = getattr(jobs, name)(spark, d, out_dir)
    assert_same_rows(result, package_sql("reelmine.plans", name), d)


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_id long, line string")


def test_rating_rules_on_odd_lines(spark):
    rows = [
        "userId,movieId,rating,timestamp",  # header: rejected
        "7,10,4.5,946684800",
        "7,10,4.5,946684800,",  # trailing comma: fine
        "7,10,4.5,946684800,extra",  # extra token: fine
        "7,10,4.5,946684800\r",  # carriage return after the time: rejected
        "7, 10,4.5,946684800",  # ", " separator: rejected
        "7,10,n/a,946684800",  # non-numeric token: rejected
        "7,10,4",  # truncated: rejected
        "",  # empty: rejected
        " 8,11, 4 ,1",  # user kept as written, rating trimmed
        "9,99999999999999999999,1,1",  # id overflows 64 bits: rejected
    ]
    parsed = parsers.parse_rating_lines(_lines(spark, rows))
    valid = {r.line_id: (r.user_id, r.movie_id, r.rating, r.ts) for r in parsed.valid.collect()}
    assert valid == {
        2: ("7", 10, 4.5, 946684800),
        3: ("7", 10, 4.5, 946684800),
        4: ("7", 10, 4.5, 946684800),
        10: (" 8", 11, 4.0, 1),
    }
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [1, 5, 6, 7, 8, 9, 11]


def test_titles_keep_commas_and_latest_wins(spark):
    rows = ["movieId,title", "5,Harbor, The", "6,", "5,Harbor, The (1999)\r", "x,Title"]
    parsed = parsers.parse_title_lines(_lines(spark, rows))
    assert [(r.movie_id, r.title, r.line_id) for r in parsed.valid.collect()] == [(5, "Harbor, The (1999)\r", 4)]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [1, 3, 5]


def test_edges_split_on_any_white_space(spark):
    rows = ["# FromNodeId\tToNodeId", "1 2", "  3\t4", "5  6 7", "8", "9 x"]
    parsed = parsers.parse_edge_lines(_lines(spark, rows))
    assert sorted((r.src, r.dst) for r in parsed.valid.collect()) == [(1, 2), (3, 4), (5, 6)]


def test_scores_keep_negative_zero_and_user_only_lines(spark):
    rows = ["u1,-0.0,2", "u2", "u3,1,,2", ",1"]
    parsed = parsers.parse_score_lines(_lines(spark, rows))
    got = {r.user_id: r.scores for r in parsed.valid.collect()}
    assert set(got) == {"u1", "u2"}
    assert str(got["u1"][0]) == "-0.0" and got["u2"] == []


def test_every_line_is_valid_or_rejected_once(spark):
    d = tables_dir("odd")
    raw = spark.read.parquet(f"{d}/raw_lines.parquet")
    rejected = parsers.rejected_lines(raw).select("line_id")
    valid_ids = None
    for feed, rule in parsers.RULES.items():
        ok = raw.where((F.col("feed") == feed) & rule(F.col("line"))).select("line_id")
        valid_ids = ok if valid_ids is None else valid_ids.unionByName(ok)
    assert valid_ids.join(rejected, "line_id").count() == 0
    assert valid_ids.count() + rejected.count() == raw.count()
