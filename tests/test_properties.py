"""Results do not depend on row order or partitioning (hypothesis-generated inputs)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelmine.operators import baskets as basket_ops
from reelmine.operators import ratings as rating_ops

ratings_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "10", "u"]),
        st.integers(1, 6),
        st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 4.0, 5.0])),
        st.integers(-10**9, 2 * 10**9),
    ),
    min_size=1,
    max_size=40,
)
genres_rows = [(1, [" Drama", "Comedy"]), (2, ["Drama", "Drama"]), (3, [None, ""]), (4, []), (5, None), (6, ["drama"])]
titles_rows = [(1, "B, The"), (2, "A"), (3, None), (5, "A")]


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratings_rows, parts=st.integers(1, 5))
def test_rating_results_ignore_partitioning(spark, rows, parts):
    r = spark.createDataFrame(rows, "user_id string, movie_id long, rating double, ts long")
    g = spark.createDataFrame(genres_rows, "movie_id long, genres array<string>")
    t = spark.createDataFrame(titles_rows, "movie_id long, title string")
    shuffled = r.repartition(parts)
    for op in (rating_ops.genre_period_average, rating_ops.genre_period_movie_counts):
        assert _sorted(op(r, g)) == _sorted(op(shuffled, g))
    assert _sorted(rating_ops.most_reviewed_by_genre(r, g, t)) == _sorted(rating_ops.most_reviewed_by_genre(shuffled, g, t))
    assert _sorted(rating_ops.build_baskets(r)) == _sorted(rating_ops.build_baskets(shuffled))
    assert _sorted(rating_ops.above_average_from_ratings(r)) == _sorted(rating_ops.above_average_from_ratings(shuffled))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    baskets=st.lists(st.lists(st.one_of(st.none(), st.integers(1, 7)), max_size=6), min_size=1, max_size=25),
    parts=st.integers(1, 4),
)
def test_rule_confidences_in_unit_interval(spark, baskets, parts):
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "basket_id string, items array<bigint>")
    rules = basket_ops.association_rules(df.repartition(parts), 2)
    for r in rules.collect():
        assert 0.0 < r.confidence <= 1.0
