import random

import pytest
from pyspark.sql import functions as F

from reelmine.operators import sketches
from reelmine.plans import baskets as basket_jobs
from reelmine.plans import ratings as rating_jobs
from tests.conftest import tables_dir


def test_heavy_hitters_error_bound_on_skewed_items(spark):
    # made-up item stream: one item holds a third of all rows, the rest are spread thin
    rng = random.Random(3)
    rows = [(rng.choice("ab"), 0 if rng.random() < 1 / 3 else rng.randrange(1, 5000)) for _ in range(30000)]
    df = spark.createDataFrame(rows, "g string, item long").repartition(4)
    est = {(r.g, r.item): r.estimate for r in sketches.heavy_hitters(df, ["g"], "item", 0.01).collect()}
    truth, totals = {}, {}
    for g, item in rows:
        truth[(g, item)] = truth.get((g, item), 0) + 1
        totals[g] = totals.get(g, 0) + 1
    for key, n in truth.items():
        e = est.get(key, 0)
        assert n - 0.01 * totals[key[0]] <= e <= n
    assert all(len([k for k in est if k[0] == g]) <= 4 * 100 for g in totals)


def test_approx_frequent_items_bounds(spark, out_dir):
    d = tables_dir("sf0.01")
    b = spark.read.parquet(f"{d}/baskets.parquet")
    occ = b.select(F.explode(F.filter("items", lambda x: x.isNotNull())).alias("item"))
    truth = {r.item: r["count"] for r in occ.groupBy("item").count().collect()}
    total = sum(truth.values())
    s = basket_jobs.default_support(b)
    got = {r.item: r.support for r in basket_jobs.approx_frequent_items(spark, d, out_dir).collect()}
    slack = 0.001 * total
    for item, n in truth.items():
        if n >= s:
            assert item in got
        if n < s - slack:
            assert item not in got
    for item, est in got.items():
        assert abs(est - truth[item]) <= slack


def test_approx_most_reviewed_within_one_percent(spark, out_dir):
    d = tables_dir("sf0.01")
    exact = rating_jobs.genre_period_movie_counts(spark, d)
    counts = {}
    totals = {}
    best = {}
    for r in exact.collect():
        counts[(r.period, r.genre, r.movie_id)] = r.review_count
        totals[(r.period, r.genre)] = totals.get((r.period, r.genre), 0) + r.review_count
        best[(r.period, r.genre)] = max(best.get((r.period, r.genre), 0), r.review_count)
    approx = rating_jobs.approx_most_reviewed_by_genre(spark, d, out_dir).collect()
    assert {(r.period, r.genre) for r in approx} == set(totals)
    for r in approx:
        g = (r.period, r.genre)
        true = counts[(r.period, r.genre, r.movie_id)]
        assert true >= best[g] - 0.01 * totals[g]
        assert abs(r.review_count - true) <= 0.01 * totals[g]


@pytest.mark.parametrize("distinct", [False, True])
def test_itemsets_equal_brute_force_on_small_baskets(spark, distinct):
    from itertools import combinations

    from reelmine.operators import baskets as ops

    # made-up baskets with repeats, nulls, empty and null lists
    data = [("1", [2, 9, 10]), ("2", [2, 9, 10]), ("3", [2, 9]), ("4", [2, 2, 7]), ("5", [5, 5]),
            ("5", [5, 5]), ("6", [None, 9, 2]), ("7", []), ("8", None)]
    df = spark.createDataFrame(data, "basket_id string, items array<bigint>")
    got = {tuple(r.items): r.support for r in ops.frequent_itemsets(df, 2, 3, distinct).collect()}
    want = {}
    for _, items in data:
        present = [x for x in (items or []) if x is not None]
        for x in (set(present) if distinct else present):
            want[(x,)] = want.get((x,), 0) + 1
        for size in (2, 3):
            for c in combinations(sorted(set(present)), size):
                want[c] = want.get(c, 0) + 1
    want = {k: v for k, v in want.items() if v >= 2}
    assert got == want


def test_long_baskets_split_into_blocks_give_all_pairs(spark):
    from itertools import combinations

    from reelmine.operators import baskets as ops

    # made-up prepared baskets: one long enough to be split into blocks, one short
    long_items = list(range(1, 24))
    prepared = spark.createDataFrame(
        [(1, long_items, 1), (2, [3, 7, 9], 3)], "row_id long, items array<bigint>, weight long"
    )
    got = sorted((r.row_id, r.a, r.b) for r in ops.basket_pairs(prepared, block=5).collect())
    want = sorted([(1, a, b) for a, b in combinations(long_items, 2)] + [(2, a, b) for a, b in combinations([3, 7, 9], 2)])
    assert got == want


def test_repeated_baskets_count_once_per_row(spark):
    from reelmine.operators import baskets as ops

    # made-up table where one basket is re-delivered many times
    data = [("7", [1, 2, 3])] * 40 + [("8", [1, 2]), ("9", [2, 3, 3]), ("10", [3, 1, 2, None])]
    df = spark.createDataFrame(data, "basket_id string, items array<bigint>")
    got = {tuple(r.items): r.support for r in ops.frequent_itemsets(df, 2, 3).collect()}
    assert got[(1, 2, 3)] == 41 and got[(1, 2)] == 42 and got[(2, 3)] == 42 and got[(3,)] == 43


@pytest.mark.parametrize("max_size", [3, 4])
def test_long_basket_path_matches_brute_force(spark, monkeypatch, max_size):
    import random
    from itertools import combinations

    from reelmine.operators import baskets as ops

    monkeypatch.setattr(ops, "PAIR_BLOCK", 4)
    rng = random.Random(5)
    # made-up baskets: a few long ones (split into blocks) among short ones, with repeats
    data = [(str(i), [rng.randrange(1, 9) for _ in range(rng.randrange(0, 12))]) for i in range(60)]
    data += [("x", list(range(1, 9)))] * 3
    df = spark.createDataFrame(data, "basket_id string, items array<bigint>")
    got = {tuple(r.items): r.support for r in ops.frequent_itemsets(df, 4, max_size).collect()}
    want = {}
    for _, items in data:
        for x in items:
            want[(x,)] = want.get((x,), 0) + 1
        for size in range(2, max_size + 1):
            for c in combinations(sorted(set(items)), size):
                want[c] = want.get(c, 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 4}


def test_ties_of_many_movies_keep_their_group(spark, out_dir):
    movies = range(150)
    spark.createDataFrame([("u", m, 3.0, 978307200) for m in movies], "user_id string, movie_id long, rating double, ts long").write.parquet(f"{out_dir}/t/ratings.parquet")
    spark.createDataFrame([(m, ["Drama"]) for m in movies], "movie_id long, genres array<string>").write.parquet(f"{out_dir}/t/movie_genres.parquet")
    spark.createDataFrame([(m, f"t{m}") for m in movies], "movie_id long, title string").write.parquet(f"{out_dir}/t/movie_titles.parquet")
    got = rating_jobs.approx_most_reviewed_by_genre(spark, f"{out_dir}/t", f"{out_dir}/out").collect()
    assert [(r.period, r.genre, r.review_count) for r in got] == [(2000, "Drama", 1)]
