"""Mix sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight, but
never more than ``max_epochs`` passes over its own text; what a capped source
cannot take is shared out again among the others until no source is above its
cap. Whole passes repeat every document; the remaining fraction of a pass takes
documents in a seeded random order until their sizes fill it.

Only per-source figures and one cut value per source are gathered. Documents
are never sorted as a whole, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.text import word_count
from reelmine.session import cut_lineage

# Rows that one slice of a source's random order holds on average.
SLICE_ROWS = 4096


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Weights dealt to the distinct ``source`` values in code point order, null last, starting anew at the end."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sources.select("source").distinct().select(
        "source", F.get(F.array(*[F.lit(float(w)) for w in weights]), position).alias("weight")
    )


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size, weight).

    The targets sum to ``share`` of all sizes, or to all caps where these hold
    less. Sources fill up in the order of cap over weight: a source is capped
    when the level that the sources from it onwards would share reaches its
    cap. That is where clamping and sharing out again comes to rest. A source
    of weight 0 (or null, or below) gets nothing.
    """
    weight = F.greatest(F.coalesce(F.col("weight"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(F.col("w") > 0, F.col("source_size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sources.withColumn("w", weight)
        .withColumn("cap", cap)
        .withColumn("fills_at", F.when(F.col("w") > 0, F.col("cap") / F.col("w")).otherwise(F.lit(0.0)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left", F.greatest(F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.lit(0.0)))
        .withColumn("level", F.when(F.col("w") > 0, F.col("left") / F.sum("w").over(onwards)).otherwise(F.lit(0.0)))
        .withColumn("full", F.col("level") >= F.col("fills_at"))
        # the first source that does not fill up sets the level of all later ones
        .withColumn("rest", F.min(F.when(~F.col("full"), F.struct("fills_at", "level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("rest.level") * F.col("w")))
        .select("source", "source_size", F.col("target").cast("double").alias("target"))
    )


def _draw(seed: int) -> Column:
    """A document's place in the random order; equal rows share theirs."""
    return F.xxhash64(F.lit(seed), "doc_id", "size", "source")


def measure(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, source, size, draw) of every document; the size is its number of words."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("draw", _draw(seed))


def plan_mix(sized: DataFrame, weights: DataFrame, *, share: float, max_epochs: float) -> DataFrame:
    """One row per source: source, source_size, target, whole passes, and the ``cut`` of the last, partial pass.

    ``sized`` comes from :func:`measure`. A partial pass takes the documents
    whose draw is at most the cut. The cut is found in two steps: sizes are
    summed by slice of the random order, then only the slice in which the pass
    ends is put in order.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
    sources = cut_lineage(water_fill(named.drop("named"), share, max_epochs))
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(passes + F.lit(1e-12)).cast("long")).withColumn(
        "wanted", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    )

    bits = max(1, (sized.count() // SLICE_ROWS).bit_length())
    slice_of = F.shiftright("draw", 64 - bits)
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sized.groupBy("source", slice_of.alias("slice"))
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.coalesce(F.sum("slice_size").over(by_slice), F.lit(0)))
    )
    wanted = sources.select(F.col("source").alias("s"), "wanted")
    ends = (
        slices.join(wanted, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("wanted")) & (F.col("before") + F.col("slice_size") >= F.col("wanted")))
        .select("s", F.col("slice").alias("end_slice"), "before", "wanted")
    )
    running = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        sized.withColumn("slice", slice_of)
        .join(ends, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("end_slice")))
        .select("source", "draw", "size", "before", "wanted")
        .withColumn("upto", F.col("before") + F.sum("size").over(running))
        # a document is in when at least half of it lies inside the wanted part
        .withColumn("in", F.col("upto") - F.col("size") / 2 <= F.col("wanted"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("in"), F.col("draw"))).alias("last_in"), F.min("draw").alias("first"))
        .select(F.col("source").alias("s"), F.coalesce("last_in", F.col("first") - 1).alias("cut"))
    )
    return cut_lineage(
        sources.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "whole", "cut"
        )
    )


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's source_size and target and the number of ``copies`` to rows that carry source, size and draw."""
    per_source = plan.select(F.col("source").alias("planned_source"), "source_size", "target", "whole", "cut")
    extra = F.coalesce((F.col("draw") <= F.col("cut")).cast("long"), F.lit(0))
    return (
        sized.join(per_source, F.col("source").eqNullSafe(F.col("planned_source")), "left")
        .withColumn("copies", F.col("whole") + extra)
        .drop("planned_source", "whole", "cut", "draw")
    )


def mix_figures(
    docs: DataFrame, weights: list[float], *, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken.

    ``weights`` go to the sources in turn, see :func:`cyclic_weights`. ``taken``
    counts words, repeats included. Null texts have size 0 and are taken with
    0 words; a null source is a source of its own; an empty table gives no
    rows. Documents that tie in the random order are taken or left together.
    """
    sized = cut_lineage(measure(docs, seed))
    plan = plan_mix(sized, cyclic_weights(sized, weights), share=share, max_epochs=max_epochs)
    return apply_mix(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix_documents(
    docs: DataFrame, weights: list[float], *, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    The same documents are taken as by :func:`mix_figures`. Documents without
    words weigh nothing and follow the same draw.
    """
    sized = cut_lineage(measure(docs, seed))
    plan = plan_mix(sized, cyclic_weights(sized, weights), share=share, max_epochs=max_epochs)
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = row.select(
        "row", F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), word_count(F.col("row.text")).alias("size")
    ).withColumn("draw", _draw(seed))
    copies = apply_mix(keyed, plan).where(F.col("copies") > 0)
    return copies.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
