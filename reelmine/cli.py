"""Command-line runner: ``spark-submit reelmine/cli.py JOB --tables DIR [--out DIR] [key=value ...]``.

Runs one job of :mod:`reelmine.plans` or :mod:`reelmine.streaming` on the
tables in ``--tables`` and writes its outputs to ``--out`` (a fresh folder
under the session's checkpoint folder when omitted). Extra ``key=value``
arguments become keyword parameters of the job, for example
``k=8 iterations=10`` or ``min_support=400``.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from reelmine.plans import baskets, clustering, graph, ingest, ratings, text_jobs
    from reelmine.streaming import jobs as streaming

    found = {}
    for module in (ratings, baskets, clustering, graph, ingest, text_jobs, streaming):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:3] == ["spark", "tables_dir", "out_dir"]:
                found[name] = fn
    # the ingest jobs are built by a factory and live in the ingest module under their own names
    for name in ("ingest_rating_lines", "ingest_genre_lines", "ingest_title_lines", "ingest_score_lines",
                 "ingest_basket_lines", "ingest_point_lines", "ingest_edge_lines"):
        found[name] = getattr(ingest, name)
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="reelmine", description="Run one reelmine job on Spark.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding the input Parquet tables")
    parser.add_argument("--out", default=None, help="output folder (default: fresh folder in the checkpoint dir)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("params", nargs="*", help="job parameters as key=value")
    args = parser.parse_intermixed_args(argv)
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"reelmine-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables, args.out, **{k: _value(v) for k, v in kwargs.items()})
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
