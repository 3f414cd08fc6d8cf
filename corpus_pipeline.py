"""From raw documents to sharded training data.

Each stage takes the documents that the one before kept and returns those that
go on, with the same columns; the last one returns the place of every document.
Stages are written as Parquet and read again, so a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.llm import decontaminate, jobs, mixing, near_duplicates, quality, sharding
from reelmine.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs, jobs.trusted_ids(spark, tables))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.remove_leaks(docs, jobs.read(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return mixing.mix_documents(docs, jobs.SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Spread the documents over shards, copies together."""
    return sharding.shard_documents(docs, jobs.N_SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = new_run_dir(spark, "pipeline")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
