"""Bounded-memory frequency summaries (Misra-Gries heavy hitters).

A summary keeps at most ``k`` counters per group. Each task builds one summary
per group from its Arrow batches: a batch is counted exactly, added to the
running summary, and the summary is pruned back to ``k`` counters by
subtracting the (k+1)-th largest counter from all of them. Summaries of
different tasks are then added up by a Spark group-by.

Every counter underestimates its item's true count, by at most ``n / (k + 1)``
in total over all tasks, where ``n`` is the number of counted rows of the
group. Task memory stays at ``k`` counters per group plus one batch, whatever
the data size; nothing is collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(
    df: DataFrame, group_cols: list[str], item_col: str, error: float, weight_col: str | None = None
) -> DataFrame:
    """Estimated counts of frequent items per group, each within ``error`` x group rows.

    With ``weight_col`` each row stands for that many rows, so that counts which
    Spark has already added up can be summarized. A group in which more than
    ``ceil(1 / error)`` items tie may have no surviving item.

    Returns ``group_cols + [item_col, "estimate"]`` for the items that survive
    in some task's summary; :func:`group_totals` gives the rows per group.
    Null items are not counted.
    """
    k = max(1, math.ceil(1.0 / error))
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    src = df.select(*[F.col(c) for c in group_cols], F.col(item_col).alias("item"), weight.alias("n")).where(
        F.col("item").isNotNull()
    )
    key_fields = [src.schema[c] for c in group_cols]
    out_schema = T.StructType(
        key_fields + [T.StructField("item", src.schema["item"].dataType), T.StructField("n", T.LongType())]
    )
    keys = list(group_cols)
    gkeys = keys + ["item"]

    # The task function and its helpers are nested so that they travel to the
    # Python workers by value: workers need pandas, not this package.
    def summarize(batches):
        import pandas as pd

        def prune(summary):
            """Cut every group back to at most k positive counters."""
            if not keys:
                if len(summary) <= k:
                    return summary
                ordered = summary.sort_values("n", ascending=False, kind="stable")
                cut = int(ordered["n"].iloc[k])
                ordered = ordered.assign(n=ordered["n"] - cut)
                return ordered.loc[ordered["n"] > 0]
            ordered = summary.sort_values(keys + ["n"], ascending=[True] * len(keys) + [False], kind="stable")
            rank = ordered.groupby(keys, sort=False, dropna=False).cumcount()
            kth = ordered.loc[rank == k, keys + ["n"]].rename(columns={"n": "_cut"})
            if kth.empty:
                return ordered
            merged = ordered.merge(kth, on=keys, how="left")
            merged["n"] = merged["n"] - merged["_cut"].fillna(0).astype("int64")
            return merged.loc[merged["n"] > 0, gkeys + ["n"]]

        summary = None
        for pdf in batches:
            if pdf.empty:
                continue
            counted = pdf.groupby(gkeys, sort=False, dropna=False)["n"].sum().reset_index()
            if summary is not None:
                counted = (
                    pd.concat([summary, counted], ignore_index=True)
                    .groupby(gkeys, sort=False, dropna=False)["n"]
                    .sum()
                    .reset_index()
                )
            summary = prune(counted)
        if summary is not None and not summary.empty:
            yield summary[gkeys + ["n"]].astype({"n": "int64"})

    partial = src.mapInPandas(summarize, out_schema)
    return (
        partial.groupBy(*gkeys)
        .agg(F.sum("n").alias("estimate"))
        .withColumnRenamed("item", item_col)
    )


def group_totals(df: DataFrame, group_cols: list[str], item_col: str) -> DataFrame:
    """Rows with a non-null item per group (a partially aggregated count)."""
    return df.where(F.col(item_col).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_rows"))
