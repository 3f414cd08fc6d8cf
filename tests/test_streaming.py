import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from reelmine.plans import baskets as basket_jobs
from reelmine.plans import graph as graph_jobs
from reelmine.plans import ingest as ingest_jobs
from reelmine.plans import ratings as rating_jobs
from reelmine.streaming import jobs as stream_jobs
from tests.conftest import tables_dir
from tests.oracle import _close, _flat, _sort_key

SCALE = "sf0.001"


def _split_files(spark, table: str, parts: int) -> list[str]:
    """Write ``table`` as ``parts`` Parquet files; returns their paths."""
    src = os.path.join(tables_dir(SCALE), f"{table}.parquet")
    tmp = os.path.join(tempfile.mkdtemp(prefix="reelmine-split-"), table)
    spark.read.parquet(src).repartition(parts).write.parquet(tmp)
    return sorted(glob.glob(os.path.join(tmp, "*.parquet")))


def _stream_in_two_runs(spark, job, table, **kwargs):
    """Feed half of the files, stop, add the rest and restart on the same output folder."""
    files = _split_files(spark, table, 4)
    source = tempfile.mkdtemp(prefix="reelmine-src-")
    out = tempfile.mkdtemp(prefix="reelmine-stream-")
    for f in files[:2]:
        shutil.copy(f, source)
    job(spark, tables_dir(SCALE), out, source=source, **kwargs)
    for f in files[2:]:
        shutil.copy(f, source)
    return job(spark, tables_dir(SCALE), out, source=source, **kwargs)


def _same(a, b):
    got = sorted((_flat(tuple(r)) for r in a.collect()), key=_sort_key)
    want = sorted((_flat(tuple(r)) for r in b.collect()), key=_sort_key)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, 1e-9)]
    assert not bad, bad[:3]


CASES = [
    (stream_jobs.stream_out_degrees, graph_jobs.out_degrees, "links"),
    (stream_jobs.stream_genre_period_average, rating_jobs.genre_period_average, "ratings"),
    (stream_jobs.stream_most_reviewed_by_genre, rating_jobs.most_reviewed_by_genre, "ratings"),
    (stream_jobs.stream_build_baskets, rating_jobs.build_baskets, "ratings"),
    (stream_jobs.stream_above_average_counts, rating_jobs.above_average_counts, "score_rows"),
    (stream_jobs.stream_current_ratings, rating_jobs.current_ratings_merge, "ratings"),
    (stream_jobs.stream_item_supports, basket_jobs.frequent_items, "baskets"),
    (stream_jobs.stream_rating_lines_ingest, ingest_jobs.ingest_rating_lines, "raw_lines"),
]


@pytest.mark.parametrize("stream_job,batch_job,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_after_restart_equals_batch(spark, stream_job, batch_job, table):
    result = _stream_in_two_runs(spark, stream_job, table)
    _same(result, batch_job(spark, tables_dir(SCALE)))


def test_distinct_ratings_pass_each_event_once(spark):
    result = _stream_in_two_runs(spark, stream_jobs.stream_distinct_ratings, "ratings")
    expected = spark.read.parquet(os.path.join(tables_dir(SCALE), "ratings.parquet")).distinct()
    _same(result, expected)


def test_daily_counts_finalize_after_watermark(spark):
    result = _stream_in_two_runs(spark, stream_jobs.stream_daily_genre_counts_watermark, "ratings")
    assert result.count() > 0
    assert result.groupBy("genre", "day").count().where("count > 1").count() == 0
    assert result.agg(F.min("n_ratings")).first()[0] >= 1


def test_compaction_between_batches_keeps_the_result(spark, monkeypatch):
    monkeypatch.setattr(stream_jobs, "COMPACT_EVERY", 2)
    result = _stream_in_two_runs(spark, stream_jobs.stream_build_baskets, "ratings")
    _same(result, rating_jobs.build_baskets(spark, tables_dir(SCALE)))
