import random
from itertools import permutations

import pytest

from reelmine.operators import baskets
from reelmine.operators.sequences import first_times, frequent_sequences
from reelmine.plans.sequences import movie_sequences
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, package_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, out_dir, scale):
    d = tables_dir(scale)
    assert_same_rows(movie_sequences(spark, d, out_dir), package_sql("reelmine.plans", "movie_sequences"), d)


@pytest.mark.parametrize("block", [2, 512])
def test_sequences_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "PAIR_BLOCK", block)
    rng = random.Random(3)
    events = [(f"u{rng.randint(0, 15)}", rng.randint(1, 6), rng.randint(0, 12)) for _ in range(110)]
    events += events[:20] + [(None, 1, 1), ("u1", None, 1), ("u1", 1, None)]
    first = {}
    for user, item, at in events:
        if None not in (user, item, at):
            times = first.setdefault(user, {})
            times[item] = min(at, times.get(item, at))
    want = set()
    for n in range(2, 7):
        for items in permutations(range(1, 7), n):
            held = [[times[i] for i in items] for times in first.values() if set(items) <= set(times)]
            support = sum(all(a < b for a, b in zip(times, times[1:])) for times in held)
            if support >= 3:
                want.add((items, support, len(held)))
    assert max(len(items) for items, _, _ in want) >= 3
    history = first_times(spark.createDataFrame(events, "user string, movie long, time long"), "user", "movie", "time")
    got = frequent_sequences(history, 3).collect()
    assert {(tuple(r["items"]), r["support"], r["holders"]) for r in got} == want and len(got) == len(want)


def test_no_events_give_no_sequences(spark):
    empty = spark.createDataFrame([], "owner string, item long, at long")
    assert frequent_sequences(empty, 1).count() == 0
