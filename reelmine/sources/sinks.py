"""Text and table sinks.

Text output is headerless, unquoted and comma-joined, the line formats the
parsers in :mod:`reelmine.sources.lines` read back. ``DataFrameWriter.csv``
would quote titles that hold commas, so lines are built with ``concat_ws``
and written with the text writer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelmine.functions.text import plain_decimal


def join_fields(*cols: Column) -> Column:
    """Comma-join values as plain text; a NULL field is written as ``null``."""
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def itemset_line(items: Column, support: Column) -> Column:
    """``i1,...,ik,support``."""
    return F.concat_ws(",", F.array_join(items.cast("array<string>"), ","), support.cast("string"))


def rule_line(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """``a->b,confidence`` with the confidence in shortest round-trip decimal form."""
    return F.concat(
        antecedent.cast("string"), F.lit("->"), consequent.cast("string"), F.lit(","), plain_decimal(confidence)
    )


def basket_line(basket_id: Column, items: Column) -> Column:
    """``basket,m1,m2,...``."""
    return F.concat_ws(",", basket_id, F.array_join(items.cast("array<string>"), ","))


def vector_line(values: Column) -> Column:
    """``x1,...,xd`` with every coordinate in plain decimal form."""
    return F.array_join(F.transform(values, plain_decimal), ",")


def write_lines(df: DataFrame, path: str, line: str = "line") -> None:
    """Write one text line per row into the folder ``path`` (replacing it)."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def write_sorted_lines(df: DataFrame, path: str, *order: str, line: str = "line") -> None:
    """Write lines in a global order: part files hold consecutive ranges, each sorted."""
    df.orderBy(*order).select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def with_sequence(df: DataFrame, *order: str, seq: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in the order of ``order`` without one-task windows.

    The rows are range-partitioned and sorted by Spark, the size of every
    partition is counted, and each partition then numbers its own rows from
    its offset. Only one count per partition reaches the driver.
    """
    ordered = df.orderBy(*order).persist()
    sizes = dict(
        ordered.groupBy(F.spark_partition_id().alias("p")).count().select("p", "count").collect()
    )
    offsets: dict[int, int] = {}
    running = 0
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    out_schema = T.StructType([T.StructField(seq, T.LongType(), False)] + list(ordered.schema.fields))

    def number(batches):
        from pyspark import TaskContext

        start = offsets.get(TaskContext.get().partitionId(), 0) + 1
        for pdf in batches:
            n = len(pdf)
            pdf.insert(0, seq, pd.Series(range(start, start + n), dtype="int64"))
            start += n
            yield pdf

    return ordered.mapInPandas(number, out_schema)


# --- snapshot tables ----------------------------------------------------------------
#
# A snapshot table is a folder of complete versions, ``v=<n>``, plus a commit
# log, ``_commits/version=<n>``. Writing a version twice replaces it, so a job
# that replays version n after a failure leaves the same table behind.


def committed_versions(spark, table: str) -> list[int]:
    try:
        rows = spark.read.parquet(f"{table}/_commits").select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r.version for r in rows)


def latest_version(spark, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def read_snapshot(spark, table: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The latest committed version (or ``version``); an empty table before the first commit."""
    if version is None:
        version = latest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={version}")


def commit_snapshot(df: DataFrame, table: str, version: int) -> None:
    """Write ``df`` as version ``version`` and then record the commit."""
    df.write.mode("overwrite").parquet(f"{table}/v={version}")
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version long").write.mode("overwrite").parquet(
        f"{table}/_commits/version={version}"
    )


def upsert_snapshot(
    spark, table: str, schema: T.StructType, changes: DataFrame, keys: list[str], version: int
) -> None:
    """Replace or add the rows of ``changes`` by ``keys`` and commit as ``version``.

    The base is the newest committed version below ``version``, so replaying a
    version after a failure reproduces it exactly.
    """
    below = [v for v in committed_versions(spark, table) if v < version]
    base = read_snapshot(spark, table, schema, below[-1]) if below else spark.createDataFrame([], schema)
    kept = base.join(changes.select(*keys), keys, "left_anti")
    commit_snapshot(kept.unionByName(changes.select(*schema.fieldNames())), table, version)


# --- change-log tables ------------------------------------------------------------------
#
# A change-log table keeps the rows a micro-batch changed under
# ``changes/batch=<id>`` and, after a compaction, the whole state as of batch
# ``u`` under ``base/upto=<u>``. Writing a batch's changes costs only those
# rows; a replayed batch overwrites its own folder, so each batch counts once.
# Readers take, per key, the row of the latest batch.


def append_changes(changes: DataFrame, table: str, batch_id: int) -> None:
    """Record the full new rows of the keys that micro-batch ``batch_id`` changed."""
    changes.write.mode("overwrite").parquet(f"{table}/changes/batch={batch_id}")


def _latest_base(spark, table: str) -> int | None:
    try:
        rows = spark.read.parquet(f"{table}/base").select("upto").distinct().collect()
    except AnalysisException:
        return None
    return max(r.upto for r in rows) if rows else None


def read_latest(
    spark, table: str, schema: T.StructType, keys: list[str], restrict: DataFrame | None = None
) -> DataFrame:
    """Current rows of a change-log table: per key, the row of the latest batch.

    ``restrict`` (a DataFrame of key columns) limits the read to those keys
    before the per-key pick.
    """
    upto = _latest_base(spark, table)
    parts = []
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{table}/base/upto={upto}")
        parts.append(base.withColumn("batch", F.lit(upto).cast("long")))
    try:
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
        changes = spark.read.schema(with_batch).parquet(f"{table}/changes")
        parts.append(changes.where(F.col("batch") > upto) if upto is not None else changes)
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if restrict is not None:
        rows = rows.join(restrict, restrict.columns, "left_semi")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def compact_changes(spark, table: str, schema: T.StructType, keys: list[str], upto: int) -> None:
    """Write the state as of batch ``upto`` as a base that later reads start from."""
    read_latest(spark, table, schema, keys).write.mode("overwrite").parquet(f"{table}/base/upto={upto}")
