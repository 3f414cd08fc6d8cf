"""Session-level helpers: the shared work folder, lineage cuts and guarded broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension side may hold before a join stops
# broadcasting it and falls back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000
# Rows that a task should get, at most, when it has to hold its groups in memory.
TASK_ROWS = 1_000_000


def _context(spark: SparkSession):
    """The SparkContext when the session has one (not under Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only when the session names no
    checkpoint folder at all does it fall back to a folder under the SQL
    warehouse, which is shared storage on a cluster, and registers it as the
    checkpoint folder.
    """
    sc = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = warehouse.rstrip("/") + "/_reelmine_work"
    if sc is not None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    Iterative jobs call this so that a lost executor recomputes from the
    written table instead of replaying every earlier step. The plan runs once
    (a reliable ``checkpoint()`` would run it a second time to write its
    files), and the table is compact, columnar Parquet.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/lineage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps ``df``'s output partitioning for later joins.

    ``df`` is cached first so the checkpoint files are written from the cache
    rather than by running the plan again.
    """
    work_dir(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def spread_by(df: DataFrame, *keys: str, task_rows: int | None = None, rows: int | None = None) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more tasks for more rows.

    Grouping the result by these keys, or by more columns, needs no further
    shuffle. A task gets about ``task_rows`` rows (``TASK_ROWS``) however large the table is, so
    its memory does not grow with the table; grouping the table as it lies would
    hold nearly every row of an input split in memory where few rows share a key.
    Rows for more than one task get an explicit number of partitions, which
    adaptive execution does not merge: it goes by compressed bytes, and a few of
    them may hold many rows. ``rows`` saves counting where a bound is known.
    """
    n = -(-(df.count() if rows is None else rows) // (task_rows or TASK_ROWS))
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n, usual), *keys) if n > 1 else df.repartition(*keys)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; above ``max_rows`` leave the join shuffled."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
