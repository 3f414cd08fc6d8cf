import pytest
from pyspark.sql import functions as F

from reelmine.functions.text import (
    is_decimal_token,
    is_integer_token,
    plain_decimal,
    split_commas,
    split_edge_tokens,
    trim_control,
)
from reelmine.functions.time import period_start, utc_year
from reelmine.sources import sinks


def _one(spark, col, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first().r


@pytest.mark.parametrize(
    "ts,period", [(946684799, 1995), (946684800, 2000), (1104537599, 2000), (1104537600, 2005), (0, 1970), (-1, 1965)]
)
def test_period_is_utc_year_floored(spark, ts, period):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert _one(spark, period_start(F.col("v")), ts, "v long") == period
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize(
    "text,expected",
    [(" Drama ", "Drama"), ("\tDrama\r", "Drama"), ("Drama ", "Drama "), ("", ""), ("  ", ""), ("a b", "a b")],
)
def test_trim_control(spark, text, expected):
    assert _one(spark, trim_control(F.col("v")), text) == expected


@pytest.mark.parametrize(
    "line,tokens",
    [("a,b,,", ["a", "b"]), ("a,,b", ["a", "", "b"]), ("", [""]), (",,", [""]), ("a,b,\r", ["a", "b", "\r"])],
)
def test_split_commas_drops_trailing_empties(spark, line, tokens):
    assert _one(spark, split_commas(F.col("v")), line) == tokens


@pytest.mark.parametrize("line,tokens", [("1 2", ["1", "2"]), ("  1\t\t2 ", ["1", "2"]), ("", []), ("   ", [])])
def test_edge_tokens(spark, line, tokens):
    assert _one(spark, split_edge_tokens(F.col("v")), line) == tokens


@pytest.mark.parametrize(
    "tok,is_int,is_dec",
    [
        ("12", True, True),
        ("-0", True, True),
        ("+3", False, True),
        (" 3", False, True),
        ("3.5", False, True),
        ("1e5", False, True),
        ("3.", False, False),
        ("n/a", False, False),
        ("", False, False),
        ("9223372036854775808", False, True),
    ],
)
def test_token_rules(spark, tok, is_int, is_dec):
    assert _one(spark, is_integer_token(F.col("v")), tok) is is_int
    assert _one(spark, is_decimal_token(F.col("v")), tok) is is_dec


@pytest.mark.parametrize("x", [0.6, 1.0, 2 / 3, 1e-4, 1.2345e-7, 1.5e7, 123456789.125, -2.5e-5, 1e21])
def test_plain_decimal_round_trips(spark, x):
    text = _one(spark, plain_decimal(F.col("v")), x, "v double")
    assert "E" not in text and "." in text
    assert float(text) == x


def test_with_sequence_numbers_in_byte_order(spark):
    ids = ["9", "10", "1", "z", "Z", "é", "a"]
    df = spark.createDataFrame([(i,) for i in ids], "k string").repartition(3)
    rows = sinks.with_sequence(df, "k").collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.seq)] == sorted(ids, key=lambda s: s.encode())
    assert sorted(r.seq for r in rows) == list(range(1, len(ids) + 1))


def test_snapshot_upsert_is_idempotent(spark, out_dir):
    schema = sinks.T.StructType.fromDDL("k int, v string")
    table = f"{out_dir}/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    sinks.upsert_snapshot(spark, table, schema, first, ["k"], 1)
    change = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    sinks.upsert_snapshot(spark, table, schema, change, ["k"], 2)
    sinks.upsert_snapshot(spark, table, schema, change, ["k"], 2)
    got = sorted(tuple(r) for r in sinks.read_snapshot(spark, table, schema).collect())
    assert got == [(1, "a"), (2, "c"), (3, "d")]


def test_change_log_latest_row_per_key_with_compaction(spark, out_dir):
    schema = sinks.T.StructType.fromDDL("k int, v string")
    table = f"{out_dir}/log"
    def rows(data):
        return spark.createDataFrame(data, schema)

    sinks.append_changes(rows([(1, "a"), (2, "b")]), table, 0)
    sinks.append_changes(rows([(2, "c"), (3, "d")]), table, 1)
    sinks.append_changes(rows([(2, "c"), (3, "d")]), table, 1)  # a replayed batch
    assert sorted(map(tuple, sinks.read_latest(spark, table, schema, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    sinks.compact_changes(spark, table, schema, ["k"], 1)
    sinks.append_changes(rows([(1, "e")]), table, 2)
    got = sorted(map(tuple, sinks.read_latest(spark, table, schema, ["k"]).collect()))
    assert got == [(1, "e"), (2, "c"), (3, "d")]
    only = spark.createDataFrame([(3,)], "k int")
    assert [tuple(r) for r in sinks.read_latest(spark, table, schema, ["k"], only).collect()] == [(3, "d")]


def test_period_of_any_64_bit_time(spark):
    times = [0, -1, 951782400, 978307199, 13569465599, -62135596800, 1_420_070_400_000_000, 2**63 - 1, -(2**63)]
    rows = spark.createDataFrame([(t,) for t in times], "ts long").select("ts", utc_year(F.col("ts")).alias("y"), period_start(F.col("ts")).alias("p"))
    got = {r.ts: (r.y, r.p) for r in rows.collect()}
    assert [got[t][0] for t in times[:6]] == [1970, 1969, 2000, 2000, 2399, 1]
    year, period = got[1_420_070_400_000_000]  # microseconds taken for seconds
    assert year == 1970 + 1_420_070_400_000_000 // (146_097 * 86_400) * 400 + 1_420_070_400_000_000 % (146_097 * 86_400) // 31_556_952
    assert period == year - year % 5
    assert got[2**63 - 1][1] is None and got[-(2**63)][1] is None
