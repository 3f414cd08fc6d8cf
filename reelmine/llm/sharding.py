"""Spread documents over shards of equal row counts, keeping linked documents together.

Documents that carry the same ``link`` (here: equal texts) are linked. Balanced
label propagation moves them: in each round, the members of a link that sit in
smaller groups ask to join its largest group that still has room. Moves from
one shard to another are granted as far as others move the opposite way or the
target has room, so no shard outgrows its quota. The documents without links
then fill every shard up to exactly its quota.

The rounds work on counts by (link, shard), never on single documents, so a
link that holds a third of all rows is as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

ROUNDS = 5
ROW_BYTES = 16
# Rows that are numbered together in one task, on average.
SLICE_ROWS = 4096


def number_rows(rows: DataFrame, group: str, order: str, n_rows: int, crowded: Column | None = None) -> DataFrame:
    """Add ``rank``, counted from 0 without gaps inside each ``group``, in the order of the 64-bit hash ``order``.

    The order is cut into slices that are counted first and numbered apart, so
    a large group is spread over many tasks. Rows that are ``crowded``, as very
    many share their place in the order, are cut once more by their ``draw``.
    """
    bits = max(1, (n_rows // SLICE_ROWS).bit_length())
    crowded = F.lit(False) if crowded is None else crowded
    apart = F.struct(F.when(crowded, F.col(order)).otherwise(0).alias("order"), F.when(crowded, F.shiftright("draw", 64 - bits)).otherwise(0).alias("draw"))
    sliced = rows.withColumn("slice", F.struct(F.shiftright(order, 64 - bits).alias("order"), apart.alias("apart")))
    earlier = Window.partitionBy("g").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(F.col(group).alias("g"), F.col("slice").alias("s"))
        .agg(F.count("*").alias("n"))
        .select("g", "s", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy(group, "slice").orderBy(order, "doc_id", "size", "text_crc32")
    return (
        sliced.withColumn("place", F.row_number().over(inside))
        .join(starts, (F.col(group) == F.col("g")) & (F.col("slice") == F.col("s")))
        .withColumn("rank", F.col("start") + F.col("place") - 1)
        .drop("g", "s", "start", "place", "slice")
    )


def propagate(cells: DataFrame, quota: Column) -> DataFrame:
    """One round over (link, shard, n): how many members of each link sit in each shard afterwards.

    ``quota`` is the number of rows that ``shard`` may hold.
    """
    loads = cells.groupBy("shard").agg(F.sum("n").alias("load")).select("shard", (quota - F.col("load")).alias("room"))
    tie = F.xxhash64("link", "shard")
    lead = F.max(F.struct("open", "n", "tie", F.col("shard").alias("to"), "room"))
    asked = (
        cells.join(F.broadcast(loads), "shard")
        .withColumns({"tie": tie, "open": F.col("room") > 0})
        .withColumn("lead", lead.over(Window.partitionBy("link")))
        .withColumn("asks", F.struct("n", "open", "tie") < F.struct("lead.n", "lead.open", "lead.tie"))
        .select("link", "shard", "n", F.when(F.col("asks"), F.col("lead.to")).alias("to"), F.col("lead.room").alias("room"))
    )
    asked = cut_lineage(asked)
    wanted = asked.where(F.col("to").isNotNull()).groupBy("shard", "to").agg(F.sum("n").alias("wanted"), F.max("room").alias("room"))
    back = wanted.select(F.col("to").alias("shard"), F.col("shard").alias("to"), F.col("wanted").alias("back"))
    earlier = Window.partitionBy("to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    granted = (
        wanted.join(back, ["shard", "to"], "left")
        .withColumn("swap", F.least("wanted", F.coalesce("back", zero)))
        .withColumn("rest", F.col("wanted") - F.col("swap"))
        .withColumn("free", F.col("room") - F.coalesce(F.sum("rest").over(earlier), zero))
        .select("shard", "to", (F.col("swap") + F.greatest(zero, F.least("rest", "free"))).alias("granted"))
    )
    queue = Window.partitionBy("shard", "to").orderBy(F.xxhash64("link"), "link").rowsBetween(Window.unboundedPreceding, -1)
    moves = (
        asked.where(F.col("to").isNotNull())
        .withColumn("before", F.coalesce(F.sum("n").over(queue), zero))
        .join(F.broadcast(granted), ["shard", "to"])
        .withColumn("moved", F.greatest(zero, F.least(F.col("n"), F.col("granted") - F.col("before"))))
        .where("moved > 0")
    )
    changes = moves.select("link", F.explode(F.array(
        F.struct(F.col("shard").alias("shard"), (-F.col("moved")).alias("n")),
        F.struct(F.col("to").alias("shard"), F.col("moved").alias("n")),
    )).alias("c")).select("link", "c.shard", "c.n")
    after = asked.select("link", "shard", "n").unionByName(changes).groupBy("link", "shard").agg(F.sum("n").alias("n"))
    return cut_lineage(after.where("n > 0"))


def _choose(rank: Column, bounds: list[int], values: list[int]) -> Column:
    """The value whose range holds ``rank``; ``bounds`` are the ends of the ranges."""
    out = F.when(rank < bounds[0], F.lit(values[0]))
    for bound, value in zip(bounds[1:], values[1:]):
        out = out.when(rank < bound, F.lit(value))
    return out


def shard_documents(docs: DataFrame, n_shards: int = 40, *, rounds: int = ROUNDS, seed: int = 5) -> DataFrame:
    """Place every document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Shards are numbered from 0 and their row counts differ by at most one (the
    law ``rows``); ``slot`` numbers the rows of a shard from 0. Documents with
    equal texts are linked; null texts are not. ``size`` is the text's length
    in UTF-8 bytes plus 16. Repeated rows are placed each on its own. Fewer
    documents than shards leave shards empty; an empty table gives no rows.
    ``grown_shard`` is null, as this law moves rows when shards are added.
    """
    text = F.col("text")
    nodes = cut_lineage(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            F.md5(text.cast("binary")).alias("link"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    )
    n_rows = nodes.count()
    quota = F.lit(n_rows // n_shards) + (F.col("shard") < n_rows % n_shards).cast("int")

    # Labels to begin with: dealt by hash. Only links of two or more rows take part.
    begin = nodes.where(F.col("link").isNotNull()).groupBy("link", F.pmod("draw", F.lit(n_shards)).cast("int").alias("shard"))
    dealt = begin.agg(F.count("*").alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy("link")))
    cells = cut_lineage(dealt.where(F.col("all") > 1).select("link", "shard", "n"))
    for _ in range(rounds):
        cells = propagate(cells, quota)

    # Members of a link that ended in several shards are counted off to them.
    link = Window.partitionBy("link")
    homes = (
        cells.select("link", "shard", F.sum("n").over(link.orderBy("shard")).alias("upto"), F.sum("n").over(link).alias("copies"))
        .groupBy("link", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("upto", "shard"))).alias("homes"))
    )
    placed = nodes.join(homes, "link", "left").withColumn("torn", F.size("homes") > 1)
    torn = number_rows(placed.where("torn"), "link", "draw", n_rows)
    home = F.get(F.filter("homes", lambda h: F.col("rank") < h["upto"]), F.lit(0))["shard"]
    whole = placed.where(~F.coalesce("torn", F.lit(False))).withColumn("shard", F.get("homes", F.lit(0))["shard"])
    wished = cut_lineage(torn.withColumn("shard", home).drop("rank", "homes").unionByName(whole.drop("homes")))
    # Equal texts stand side by side in the order, those of torn links at its end, so a full shard cuts few others.
    half = F.shiftrightunsigned(F.xxhash64("link"), 1)
    order = F.when(F.col("torn"), half).otherwise(F.lit(-(2**63)) + half)
    linked = number_rows(wished.where(F.col("shard").isNotNull()).withColumn("order", order), "shard", "order", n_rows, F.col("copies") > SLICE_ROWS)
    linked = cut_lineage(linked.withColumn("fits", F.col("rank") < quota))
    kept = {r["shard"]: r["n"] for r in linked.where("fits").groupBy("shard").agg(F.count("*").alias("n")).collect()}

    columns = ["doc_id", "size", "text_crc32", "draw"]
    loose = wished.where(F.col("shard").isNull()).select(*columns).unionByName(linked.where(~F.col("fits")).select(*columns))
    ranked = number_rows(loose.withColumn("pool", F.lit(0)), "pool", "draw", n_rows)
    bounds, starts, end = [], [], 0
    for shard in range(n_shards):
        free = n_rows // n_shards + (shard < n_rows % n_shards) - kept.get(shard, 0)
        starts.append(kept.get(shard, 0) - end)
        end += free
        bounds.append(end)
    filled = ranked.select(
        "doc_id", "size", "text_crc32",
        _choose(F.col("rank"), bounds, list(range(n_shards))).alias("shard"),
        (F.col("rank") + _choose(F.col("rank"), bounds, starts)).alias("slot"),
    )
    stayed = linked.where("fits").select("doc_id", "size", "text_crc32", "shard", F.col("rank").alias("slot"))
    return stayed.unionByName(filled).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
