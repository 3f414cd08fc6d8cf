"""Helpers to compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb

TABLES = (
    "ratings",
    "movie_genres",
    "movie_titles",
    "score_rows",
    "baskets",
    "points",
    "initial_centroids",
    "links",
    "raw_lines",
)


def package_sql(module: str, name: str) -> str:
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _flat(v):
    if isinstance(v, (list, tuple)):
        return tuple(_flat(x) for x in v)
    return v


def _sort_key(row):
    exact = tuple(v for v in row if not isinstance(v, (float, list, tuple)))
    rough = tuple(repr(_round(v)) for v in row if isinstance(v, (float, list, tuple)))
    return (repr(exact), rough)


def _round(v):
    if isinstance(v, float):
        return float(f"{v:.6g}") if math.isfinite(v) else v
    if isinstance(v, tuple):
        return tuple(_round(x) for x in v)
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9):
    """Same rows in any order; doubles may differ by ``rel`` (summation order)."""
    cols, expected = duck_rows(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted((_flat(tuple(r)) for r in spark_df.collect()), key=_sort_key)
    want = sorted((_flat(tuple(r)) for r in expected), key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; first differences: {bad[:3]}")
