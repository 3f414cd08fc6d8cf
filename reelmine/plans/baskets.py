"""End-to-end basket-mining jobs over the baskets table or per-user baskets from ratings.

When no minimum support is given, the jobs use 1% of the basket rows (0.5% of
the users for baskets built from ratings), and at least 2.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators import baskets as ops
from reelmine.operators import closed_itemsets as closed
from reelmine.operators import ratings as rating_ops
from reelmine.operators import sketches
from reelmine.plans.common import output_dir, save, write_report
from reelmine.sources import sinks, tables


def default_support(baskets: DataFrame) -> int:
    """1% of the basket rows, at least 2."""
    return ops.support_threshold(baskets.count(), 100)


def _write_levels(baskets: DataFrame, out: str, s: int, k: int, distinct_items: bool) -> DataFrame:
    """Write every itemset size to ``{out}/size=<n>`` and return all sizes together."""
    written = []
    for size, level in ops.frequent_itemsets_by_level(baskets, s, k, distinct_items):
        level.write.mode("overwrite").parquet(f"{out}/size={size}")
        written.append(size)
    spark = baskets.sparkSession
    return spark.read.parquet(*[f"{out}/size={n}" for n in written]).select("items", "size", "support")


def frequent_items(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Items whose occurrence count over all baskets reaches the minimum support."""
    out = output_dir(spark, "frequent_items", out_dir)
    b = tables.baskets(spark, tables_dir)
    s = min_support or default_support(b)
    return save(ops.frequent_items(b, s), f"{out}/frequent_items")


def frequent_itemsets(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    max_size: int = 3,
    distinct_items: bool = False,
) -> DataFrame:
    """Frequent itemsets of size 1 to ``max_size``, each size written as its own output."""
    out = output_dir(spark, "frequent_itemsets", out_dir)
    b = tables.baskets(spark, tables_dir)
    s = min_support or default_support(b)
    return _write_levels(b, f"{out}/itemsets", s, max_size, distinct_items)


def frequent_itemsets_distinct(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    max_size: int = 3,
) -> DataFrame:
    """Frequent itemsets where single items, too, count the basket rows holding them."""
    return frequent_itemsets(spark, tables_dir, out_dir, min_support, max_size, distinct_items=True)


def closed_itemsets(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Movies watched together at their full size: itemsets that no further movie joins without losing baskets.

    Without ``min_support`` it is 0.2% of the basket rows, at least 5.
    """
    out = output_dir(spark, "closed_itemsets", out_dir)
    b = tables.baskets(spark, tables_dir)
    s = min_support or max(5, ops.support_threshold(b.count(), 500))
    return save(closed.closed_itemsets(b, s), f"{out}/closed_itemsets")


def _rules_job(baskets: DataFrame, out: str, s: int) -> DataFrame:
    f1 = save(ops.frequent_items(baskets, s), f"{out}/item_supports")
    pairs = ops.frequent_pairs(baskets, s, f1)
    return save(ops.association_rules_from(pairs, f1), f"{out}/rules")


def association_rules(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Pairwise rules a->b and b->a with confidence; item supports go to a side output."""
    out = output_dir(spark, "association_rules", out_dir)
    b = tables.baskets(spark, tables_dir)
    return _rules_job(b, out, min_support or default_support(b))


def _user_baskets(ratings: DataFrame, out: str) -> tuple[DataFrame, int]:
    baskets = save(rating_ops.build_baskets(ratings), f"{out}/baskets")
    return baskets, ops.support_threshold(baskets.count(), 200)


def rules_of_users(ratings: DataFrame, out: str, min_support: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-user baskets of these ratings and the pairwise rules over them, both written under ``out``."""
    baskets, s = _user_baskets(ratings, out)
    return baskets, _rules_job(baskets, out, min_support or s)


def itemsets_from_ratings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    max_size: int = 3,
) -> DataFrame:
    """Frequent itemsets over per-user baskets built from ratings (baskets written first)."""
    out = output_dir(spark, "itemsets_from_ratings", out_dir)
    baskets, s = _user_baskets(tables.ratings(spark, tables_dir), out)
    return _write_levels(baskets, f"{out}/itemsets", min_support or s, max_size, False)


def rules_from_ratings(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Pairwise association rules over per-user baskets built from ratings."""
    out = output_dir(spark, "rules_from_ratings", out_dir)
    return rules_of_users(tables.ratings(spark, tables_dir), out, min_support)[1]


def approx_frequent_items(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    error: float = 0.001,
) -> DataFrame:
    """Frequent items from one pass of bounded-memory summaries.

    With T item occurrences, every item of true support >= s is reported, no
    item below s - error*T is, and each reported support is within error*T.
    """
    out = output_dir(spark, "approx_frequent_items", out_dir)
    b = tables.baskets(spark, tables_dir)
    s = min_support or default_support(b)
    occurrences = b.select(F.explode(F.filter("items", lambda x: x.isNotNull())).alias("item"))
    estimates = sketches.heavy_hitters(occurrences, [], "item", error).persist(StorageLevel.MEMORY_AND_DISK)
    total = occurrences.count()
    slack = total / (int(-(-1 // error)) + 1)
    reported = estimates.where(F.col("estimate") >= F.lit(s - slack)).select(
        "item", F.col("estimate").alias("support")
    )
    result = save(reported, f"{out}/approx_frequent_items")
    write_report(spark, out, "approx_frequent_items", {"occurrences": total, "min_support": s, "error": error})
    return result


def export_itemset_lines(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    min_support: int | None = None,
    max_size: int = 3,
) -> DataFrame:
    """Frequent itemsets as ``i1,...,ik,support`` lines, one text folder per size."""
    out = output_dir(spark, "export_itemset_lines", out_dir)
    itemsets = frequent_itemsets(spark, tables_dir, f"{out}/table", min_support, max_size)
    lines = itemsets.select("size", sinks.itemset_line(F.col("items"), F.col("support")).alias("line"))
    lines.write.mode("overwrite").partitionBy("size").text(f"{out}/lines")
    return spark.read.text(f"{out}/lines").select(F.col("size").cast("int"), F.col("value").alias("line"))


def export_rule_lines(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, min_support: int | None = None
) -> DataFrame:
    """Rules as ``a->b,confidence`` lines and item supports as ``item,support`` lines."""
    out = output_dir(spark, "export_rule_lines", out_dir)
    rules = association_rules(spark, tables_dir, f"{out}/table", min_support)
    supports = spark.read.parquet(f"{out}/table/item_supports")
    sinks.write_lines(
        supports.select(sinks.join_fields(F.col("item"), F.col("support")).alias("line")), f"{out}/item_supports"
    )
    sinks.write_lines(
        rules.select(
            sinks.rule_line(F.col("antecedent"), F.col("consequent"), F.col("confidence")).alias("line")
        ),
        f"{out}/rules",
    )
    return spark.read.text(f"{out}/rules").select(F.col("value").alias("line"))
