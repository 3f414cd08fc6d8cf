"""Remove byte strings that a corpus holds more than once, by sorting suffixes.

Only suffixes at anchors are sorted. An anchor is a place whose next ``GRAM``
bytes have the smallest hash among its neighbours; every string of ``window``
bytes holds one, at the same place in each of its copies. Anchors whose bytes
occur once are dropped at once. Of the others, those with equal text on both
sides count as one. They meet by their own bytes and are put in suffix order
twice, reading away from the anchor to the right and to the left.

The order comes from a deep-shallow sort: whole machine words order most
suffixes within a shallow depth; those that still agree go into a blind trie,
which looks only at the bytes where they part. Long common prefixes then show,
for each anchor, how far a repeated string reaches.

Bytes with very many different surroundings would fill one task. They meet in
smaller groups, by more of the bytes around them, see :func:`split_crowds`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.hashing import BYTE_HASH, chunks, run_hashes
from reelmine.llm.repeats import bucket_count, repeated_mask, repeated_places
from reelmine.session import cut_lineage

WINDOW = 400
GRAM = 200
SHALLOW_WORDS = 4
# Surroundings of the same bytes that are sorted in one task, at most.
CROWD = 4_000

_ANCHORS = "key long, gram long, at int, until int, left binary, right binary"


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values, beginning at every place."""
    n = len(values)
    padded = np.full((n // width + 2) * width, fill, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).reshape(-1)
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places (inside their text) and gram hashes of all anchors, and the number of anchors by text."""
    width = window - GRAM + 1
    grams, counts = run_hashes(BYTE_HASH[data], np.diff(offsets), GRAM)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
    least = _slide(grams, width, np.minimum, 2**64 - 1)
    least[place + width > counts[owner]] = 0
    # a place is an anchor if it is the smallest in any stretch that covers it, which ties may share
    most = _slide(np.concatenate((np.zeros(width - 1, np.uint64), least)), width, np.maximum, 0)[: len(grams)]
    chosen = (grams == most) & (counts[owner] >= width)
    return place[chosen], grams[chosen], np.bincount(owner[chosen], minlength=len(counts))


def blind_order(strings: list[bytes]) -> list[int]:
    """Numbers of the strings in sorted order, by a trie that holds only the places where strings part."""
    root: list = [None, {}, [0]]  # depth at which the children part, children by byte, numbers of equal strings
    for number in range(1, len(strings)):
        new, node, path = strings[number], root, []
        while node[0] is not None:
            path.append(node)
            byte = new[node[0] : node[0] + 1]
            node = node[1].get(byte) or next(iter(node[1].values()))
        old = strings[node[2][0]]
        if old == new:
            node[2].append(number)
            continue
        low, high = 0, min(len(old), len(new))
        while low < high:
            half = (low + high + 1) // 2
            low, high = (half, high) if old[:half] == new[:half] else (low, half - 1)
        above = next((n for n in path if n[0] >= low), node)
        leaf = [None, {}, [number]]
        if above[0] == low:
            above[1][new[low : low + 1]] = leaf
        else:
            above[:] = [low, {old[low : low + 1]: above[:], new[low : low + 1]: leaf}, []]
    order, todo = [], [root]
    while todo:
        depth, children, numbers = todo.pop()
        order += numbers
        todo += [children[byte] for byte in sorted(children, reverse=True)]
    return order


def suffix_order(gram: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``text`` inside each gram, and the common prefix of each row with the one before it.

    The common prefix is -1 where another gram begins.
    """
    words = np.ascontiguousarray(text[:, : 8 * SHALLOW_WORDS]).view(">u8")
    order = np.lexsort((*words.T[::-1], gram))
    g, w = gram[order], words[order]
    tied = (g[1:] == g[:-1]) & (w[1:] == w[:-1]).all(axis=1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], tied, [0])).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2] + 1):
        group = order[start:end]
        order[start:end] = group[blind_order([row.tobytes() for row in text[group]])]
    sorted_text = text[order]
    differs = sorted_text[1:] != sorted_text[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), text.shape[1])
    return order, np.concatenate(([-1], np.where(g[1:] == g[:-1], common, -1)))


def reach(group: np.ndarray, left: list[bytes], right: list[bytes], low: np.ndarray, high: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach to the left and right of each anchor's gram; -1 where there is none.

    A string takes ``l`` bytes on the left, from ``low`` to ``high``, and
    ``side - l`` on the right. It is repeated if another anchor of the group
    agrees in both, which the suffix orders tell.
    """
    n = len(group)
    lengths = [np.array([len(s) for s in strings]) for strings in (left, right)]
    orders = []
    for strings in (left, right):
        text = np.frombuffer(b"".join(s.ljust(side, b"\0") for s in strings), np.uint8).reshape(n, side)
        orders.append(suffix_order(group, text))
    far_left, far_right = np.full(n, -1), np.full(n, -1)
    least, most = np.maximum(low, side - lengths[1]), np.minimum(high, lengths[0])
    names = np.empty((2, n), np.int64)
    for l in range(side + 1):
        for k, depth in enumerate((l, side - l)):
            order, common = orders[k]
            names[k, order] = np.cumsum(common < depth)
        fits = np.flatnonzero((least <= l) & (l <= most))
        both = names[0, fits] * (n + 1) + names[1, fits]
        by_name = np.argsort(both)
        same = both[by_name[1:]] == both[by_name[:-1]]
        found = np.union1d(fits[by_name[1:][same]], fits[by_name[:-1][same]])
        far_left[found] = l
        far_right[found] = np.maximum(far_right[found], side - l)
    return far_left, far_right


def split_crowds(contexts: DataFrame, side: int) -> tuple[DataFrame, list[DataFrame]]:
    """Groups of at most ``CROWD`` contexts that can repeat each other, and (context, left, right) for those that do already.

    A string takes ``l`` bytes on the left and ``side - l`` on the right. A
    group begins with all values of ``l``. A crowded one is halved by ``l``: the
    strings of either half share more bytes, so its contexts meet only where
    they agree in these. Contexts that agree in all bytes that a half can take
    repeat each other throughout it, and one stands for all from then on.
    """
    groups = contexts.select("context", "left", "right", F.lit(0).alias("low"), F.lit(side).alias("high"), F.col("context.gram").alias("group"))
    small, sure = [], []
    n_left, n_right = F.octet_length("left"), F.octet_length("right")
    cut = lambda text, n: F.substring(text, F.lit(1), n)
    while True:
        crowded = cut_lineage(groups.groupBy("group").count().where(F.col("count") > CROWD).select("group"))
        if crowded.isEmpty():
            small.append(groups)
            break
        small.append(groups.join(crowded, "group", "left_anti"))
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
        parts = (
            groups.join(crowded, "group", "left_semi")
            .select("context", "left", "right", F.explode(halves).alias("half"))
            .select("context", "left", "right", "half.low", "half.high")
            .withColumns({"least": F.greatest("low", F.lit(side) - n_right), "most": F.least("high", n_left)})
            .where("low <= high AND least <= most")
            .withColumn("group", F.xxhash64("context.gram", "low", "high", cut("left", F.col("low")), cut("right", side - F.col("high"))))
            .withColumn("whole", F.xxhash64("group", cut("left", F.col("high")), cut("right", side - F.col("low"))))
        )
        parts = cut_lineage(parts)
        agreed = parts.groupBy("group", "whole").count().where(F.col("count") > 1).drop("count")
        sure.append(parts.join(agreed, ["group", "whole"]).select("context", F.col("most").alias("far_left"), (side - F.col("least")).alias("far_right")))
        groups = cut_lineage(parts.dropDuplicates(["group", "whole"]).select(groups.columns))
    return reduce(DataFrame.unionByName, small), sure


def strip_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) after removing every byte inside a repeated string.

    A string of ``window`` bytes is repeated if it also starts anywhere else, in
    the same text or another. All copies go. Texts count as UTF-8, null as
    empty; shorter texts lose nothing; repeated rows count as equal texts.
    """
    side = window - GRAM
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("key"))
    n_buckets = bucket_count(keyed)

    def anchor_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return find_anchors(data, offsets, window)[1:]

    repeats = repeated_places(keyed.where(F.octet_length("text") >= window), anchor_grams, n_buckets)
    repeats = repeats.where((F.col("copies") > 1) | (F.size("places") > 0)).select("key", F.struct("copies", "buckets", "counts", "places").alias("found"))
    # equal texts are merged before they travel
    active = cut_lineage(keyed.groupBy("key").agg(F.first("text").alias("text")).join(repeats, "key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column("key"), batch.column("found")
            for first, data, offsets in chunks(batch.column("text")):
                at, grams, counts = find_anchors(data, offsets, window)
                ends = np.cumsum(counts)
                rows = []
                for i in range(len(counts)):
                    row, part = first + i, slice(ends[i] - counts[i], ends[i])
                    key, body = keys[row].as_py(), data[offsets[i] : offsets[i + 1]].tobytes()
                    found = repeated_mask(grams[part], places[row].as_py(), n_buckets)
                    latest: dict[tuple, list] = {}
                    for p, gram in zip(at[part][found].tolist(), grams[part][found].tolist()):
                        around = gram, body[max(0, p - side) : p][::-1], body[p + GRAM : p + window]
                        run = latest.get(around)
                        if run and p - run[3] <= GRAM:  # repetitive text: a run of overlapping anchors is one row
                            run[3] = p
                        else:
                            latest[around] = run = [key, gram - 2**63, p, p, *around[1:]]
                            rows.append(run)
                names = ["key", "gram", "at", "until", "left", "right"]
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def measure(table: pa.Table) -> pa.Table:
        group, low, high = (table.column(c).to_numpy() for c in ("group", "low", "high"))
        left, right = reach(group, table.column("left").to_pylist(), table.column("right").to_pylist(), low, high, side)
        found = pa.array(left >= 0)
        reached = {"far_left": pa.array(left, pa.int32()), "far_right": pa.array(right, pa.int32())}
        return pa.table({"context": table.column("context"), **reached}).filter(found)

    context = F.struct("gram", F.xxhash64("left", "right").alias("a"), F.xxhash64("right", F.lit(1), "left").alias("b"))
    anchors = cut_lineage(active.mapInArrow(find, _ANCHORS).withColumn("context", context))
    contexts = anchors.groupBy("context").agg(
        F.sum(F.when(F.col("until") > F.col("at"), 2).otherwise(1)).alias("n"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    contexts = cut_lineage(contexts)
    # a context that occurs twice repeats all its bytes, if they make a whole string
    twice = contexts.where((F.col("n") > 1) & (F.octet_length("left") + F.octet_length("right") >= side))
    twice = twice.select("context", F.octet_length("left").alias("far_left"), F.octet_length("right").alias("far_right"))
    groups, sure = split_crowds(contexts, side)
    measured = groups.withColumn("bucket", F.pmod("group", F.lit(n_buckets))).groupBy("bucket").applyInArrow(
        measure, "context struct<gram:long,a:long,b:long>, far_left int, far_right int"
    )
    reached = reduce(DataFrame.unionByName, [twice, measured, *sure]).groupBy("context")
    reached = reached.agg(F.max("far_left").alias("far_left"), F.max("far_right").alias("far_right"))
    start, end = F.col("at") - F.col("far_left"), F.col("until") + GRAM + F.col("far_right")
    found = anchors.select("key", "at", "until", "context").join(reached, "context").select("key", start.alias("start"), end.alias("end"))
    found = found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, copies, listed in zip(*(batch.column(c) for c in ("key", "text", "copies", "spans"))):
                body = body.as_py().encode()
                whole = copies.as_py() > 1
                kept, removed, n_spans, end = [], 0, 0, -1
                for span in [{"start": 0, "end": len(body)}] if whole else listed.as_py() or ():
                    if span["start"] > end:
                        kept.append(body[max(end, 0) : span["start"]])
                        n_spans += 1
                        end = span["start"]
                    removed += max(0, span["end"] - end)
                    end = max(end, span["end"])
                kept.append(body[max(end, 0) :])
                rows.append((key.as_py(), removed, n_spans, hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["cut", "removed", "n", "sha"])

    cuts = active.select("key", "text", "found.copies").join(found, "key", "left").mapInArrow(cut, "cut long, removed long, n long, sha string")
    whole = keyed.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("all"))
    return whole.join(cuts, F.col("key") == F.col("cut"), "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("sha", "all").alias("kept_sha256"),
    )
