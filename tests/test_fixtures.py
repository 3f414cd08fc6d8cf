"""Small hand-worked cases (rows made up for the test, answers derived by hand)."""

import pytest

from reelmine.operators import clustering as cluster_ops
from reelmine.operators import ratings as ops

RATINGS = [
    ("1", 10, 4.0, 946684799),
    ("2", 10, 2.0, 946684799),
    ("1", 20, 5.0, 946684800),
    ("2", 30, 3.0, 946684800),
    ("3", 20, 4.0, 1104537599),
    ("3", 30, 1.0, 1104537599),
    ("3", 10, 5.0, 1104537600),
]
GENRES = [(10, ["Action", " Comedy"]), (20, ["Comedy"]), (30, ["Comedy", "Drama"])]
TITLES = [(10, "Heat, The"), (20, "Zebra"), (30, "Apple")]


@pytest.fixture()
def frames(spark):
    r = spark.createDataFrame(RATINGS, "user_id string, movie_id long, rating double, ts long")
    g = spark.createDataFrame(GENRES, "movie_id long, genres array<string>")
    t = spark.createDataFrame(TITLES, "movie_id long, title string")
    return r, g, t


def test_genre_period_average_by_hand(frames):
    r, g, _ = frames
    got = {(x.genre, x.period): x.avg_rating for x in ops.genre_period_average(r, g).collect()}
    assert got == {
        ("Action", 1995): 3.0,
        ("Action", 2005): 5.0,
        ("Comedy", 1995): 3.0,
        ("Comedy", 2000): 3.25,
        ("Comedy", 2005): 5.0,
        ("Drama", 2000): 2.0,
    }


def test_most_reviewed_title_breaks_ties(frames):
    r, g, t = frames
    got = sorted(map(tuple, ops.most_reviewed_by_genre(r, g, t).collect()))
    assert got == [
        (1995, "Action", 2, 10, "Heat, The"),
        (1995, "Comedy", 2, 10, "Heat, The"),
        (2000, "Comedy", 2, 30, "Apple"),
        (2000, "Drama", 2, 30, "Apple"),
        (2005, "Action", 1, 10, "Heat, The"),
        (2005, "Comedy", 1, 10, "Heat, The"),
    ]


def test_baskets_by_hand(frames):
    r, _, _ = frames
    assert sorted((b.basket_id, b.items) for b in ops.build_baskets(r).collect()) == [
        ("1", [10, 20]),
        ("2", [10, 30]),
        ("3", [10, 20, 30]),
    ]


def test_above_average_per_line(spark):
    rows = [
        ("1", [5.0, 0.0, 3.0, 1.0]),
        ("2", [0.0, 0.0]),
        ("3", [4.0, 4.0]),
        ("4", [1.0, 2.0]),
        ("4", [4.0, 5.0]),
        ("5", [-1.0, 2.0, 4.0]),
        ("6", [1.0, 2.0]),
        ("6", [5.0, 5.0]),
        ("7", None),
        ("8", [None, 3.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "user_id string, scores array<double>")
    got = {x.user_id: x.n_above for x in ops.above_average_counts(df).collect()}
    assert got == {"1": 1, "2": 0, "3": 0, "4": 2, "5": 1, "6": 1, "7": 0, "8": 1}


@pytest.mark.parametrize(
    "norm,update,centroids,costs",
    [
        ("l2", "mean", [[5.0, 0.0], [2 / 3, 1.0]], [17.0, 32 / 3]),
        ("l1", "mean", [[5.0, 0.0], [2 / 3, 1.0]], [7.0, 26 / 3]),
        ("l1", "median", [[5.0, 0.0], [0.0, 0.0]], [7.0, 7.0]),
    ],
)
def test_kmeans_ties_and_vanishing_cluster(spark, norm, update, centroids, costs):
    # point (2,0) is tied between (4,0) and (0,0) and goes to (0,0), the smaller norm;
    # centroid (100,100) receives nothing and vanishes, so cluster 2 becomes cluster 1
    pts = spark.createDataFrame(
        [(i, p) for i, p in enumerate([[0.0, 0.0], [0.0, 3.0], [2.0, 0.0], [4.0, 0.0], [6.0, 0.0]])],
        "point_id long, features array<double>",
    )
    px = cluster_ops.prepare_points(pts, 2)
    rounds = list(cluster_ops.kmeans_rounds(px, [[4.0, 0.0], [100.0, 100.0], [0.0, 0.0]], 2, norm, update))
    for rnd in rounds:
        assert [v for c in rnd.centroids for v in c] == pytest.approx([v for c in centroids for v in c])
    assert [rnd.cost for rnd in rounds] == pytest.approx(costs)
