"""Corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import decontaminate, divergence, mixing, near_duplicates, passages, pii, quality, sharding, suffixes, toxicity

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
N_SHARDS = 40
# Documents scored from here on count as toxic.
TOXIC_SCORE = 0.7


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Documents labelled good and not toxic."""
    return read(spark, tables, "labels").where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixing.mix_figures(read(spark, tables, "documents"), SOURCE_WEIGHTS)


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality.judge_documents(read(spark, tables, "documents"), trusted_ids(spark, tables))


def shard_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document, over 40 shards."""
    return sharding.shard_documents(read(spark, tables, "documents"), N_SHARDS)


def find_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and their edit distances."""
    return decontaminate.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def find_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Personal identifiers in every document."""
    return pii.find_identifiers(read(spark, tables, "documents"))


def strip_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur more than once."""
    kept = passages.strip_repeats(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.group_documents(read(spark, tables, "documents"))


def strip_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return suffixes.strip_strings(read(spark, tables, "documents"))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks the other third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read(spark, tables, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.score_documents(read(spark, tables, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def audit_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark them."""
    return divergence.audit_sources(read(spark, tables, "documents"))
