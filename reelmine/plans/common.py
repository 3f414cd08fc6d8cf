"""Shared pieces of the end-to-end jobs: output folders and run reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.session import new_run_dir

log = logging.getLogger("reelmine")


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder for this run in the shared work folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_report(spark: SparkSession, out: str, job: str, facts: dict) -> dict:
    """Record a job's counts (rows skipped, lines rejected, ...) next to its outputs."""
    record = {"job": job, **facts}
    log.info("%s", json.dumps(record, sort_keys=True))
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out}/_report")
    return record


def start_run(spark: SparkSession, out: str, settings: dict, data: DataFrame, resume: bool, started: bool) -> None:
    """Record what an iterative run in ``out`` works on, or make sure that a resumed run works on the same.

    ``settings`` are its parameters; the rows of ``data`` go in as their number
    and a checksum. ``started`` tells whether the folder holds finished rounds.
    """
    digest = data.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*data.columns)).alias("x")).first()
    settings = {**settings, "rows": digest["n"], "checksum": digest["x"]}
    path = f"{out}/_run"
    if resume and started:
        before = json.loads(spark.read.text(path).first()[0])
        if before != json.loads(json.dumps(settings)):
            raise ValueError(f"{out} holds a run with other settings or data: {before}, not {settings}")
        return
    spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_report(spark: SparkSession, out: str) -> dict:
    return json.loads(spark.read.text(f"{out}/_report").first()[0])


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
