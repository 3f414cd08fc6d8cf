"""Taste segments against a plain version with dense vectors."""

from collections import Counter, defaultdict

import pytest

from reelmine import session
from reelmine.plans import segments
from reelmine.plans.segments import segment_users_by_genre
from tests.conftest import tables_dir


def plain(ratings: list, genres: dict, k: int, rounds: int) -> tuple[dict, dict]:
    counts, totals = defaultdict(Counter), Counter()
    for r in ratings:
        for g in genres.get(r["movie_id"]) or ():
            if g is not None:
                g = g.strip("".join(map(chr, range(33))))
                counts[r["user_id"]][g] += 1
                totals[g] += 1
    names = sorted(totals, key=lambda g: (-totals[g], g.encode()))
    profiles = {u: [c[g] / sum(c.values()) for g in names] for u, c in counts.items()}
    of = {u: max(range(min(k, len(names))), key=lambda j: (p[j], -j)) for u, p in profiles.items()}
    for _ in range(rounds):
        members = defaultdict(list)
        for u, j in of.items():
            members[j].append(profiles[u])
        centres = [[sum(xs) / len(xs) for xs in zip(*members[j])] for j in sorted(members)]
        rank = lambda p, j: (sum((a - b) ** 2 for a, b in zip(p, centres[j])), sum(b * b for b in centres[j]), j)
        of = {u: min(range(len(centres)), key=lambda j: rank(p, j)) for u, p in profiles.items()}
    return of, {u: dict(zip(names, p)) for u, p in profiles.items()}


@pytest.mark.parametrize("scale,k,rounds", [("sf0.001", 8, 10), ("odd", 8, 10), ("sf0.001", 200, 2)])
def test_equals_dense_vectors(spark, out_dir, scale, k, rounds):
    d = tables_dir(scale)
    genres = {r["movie_id"]: r["genres"] for r in spark.read.parquet(f"{d}/movie_genres.parquet").collect()}
    want, profiles = plain(spark.read.parquet(f"{d}/ratings.parquet").collect(), genres, k, rounds)
    got = {r["user_id"]: r["segment"] for r in segment_users_by_genre(spark, d, out_dir, k, rounds).collect()}
    assert got == want
    for row in spark.read.parquet(f"{out_dir}/segments").collect():
        members = [profiles[u] for u, j in want.items() if j == row["segment"]]
        assert row["n_users"] == len(members)
        for share in row["profile"]:
            assert share["share"] == pytest.approx(sum(p[share["genre"]] for p in members) / len(members))
        assert sum(share["share"] for share in row["profile"]) == pytest.approx(1)


def test_larger_tables_are_counted_in_more_tasks(spark, monkeypatch):
    ratings = spark.range(5_000).selectExpr("CAST(id % 700 AS STRING) AS user_id", "id % 2 AS movie_id")
    genres = spark.createDataFrame([(0, ["a", "b"]), (1, ["b"])], "movie_id long, genres array<string>")
    tasks = []
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(segments, "cut_lineage", lambda df: tasks.append(df.rdd.getNumPartitions()) or df)
    profiles, _ = segments.genre_profiles(ratings, genres)
    assert tasks[0] == 50
    # even users rate movie 0 alone, odd ones movie 1
    assert {(int(r["user_id"]) % 2, *r["at"], *r["values"]) for r in profiles.collect()} == {(0, 0, 1, 0.5, 0.5), (1, 0, 1.0)}
