"""Group documents whose sets of word shingles overlap by four fifths or more.

A join of signature trees finds the pairs. Each tree covers a group of
documents that might be linked; its nodes hold the OR of their documents'
shingle bitmaps and the range of their set sizes. Two trees' nodes are compared
from the top down, and a pair of nodes is given up as soon as the largest
overlap that it allows is too small. Sets are compared exactly at the leaves.
In large groups, sets are first linked inside the leaves, and a few of each
linked bunch meet in new leaves. Nodes whose sets are all connected by then
need no comparison.

Most documents never get that far. Hashes put shingles in a fixed order, and of
the first third of a set, almost half must occur in some other document, else no
set is similar enough. What remains is grouped by its rarest shared shingles.

Nothing is approximate except that shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.hashing import chunks, mix, run_hashes, word_hashes
from reelmine.llm.repeats import bucket_count, repeated_mask, repeated_places
from reelmine.operators.graph import components
from reelmine.session import cut_lineage

SHINGLE = 5
# Two sets are linked when PERCENT * union <= 100 * intersection.
PERCENT = 80
BITMAP_WORDS = 16
LEAF_BITMAP_WORDS = 64
LEAF_DOCS = 512
FAN_OUT = 8
# Sets that stand for a linked bunch when bunches of different leaves meet.
ENVOYS = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and their number by text.

    A text of fewer than five words has one shingle, all of it.
    """
    words, counts = word_hashes(data, offsets, lower=True)
    hashes, n = run_hashes(words, counts, SHINGLE)
    owner = np.repeat(np.arange(len(counts)), n)
    for length in range(1, SHINGLE):
        short = counts == length
        if short.any():
            runs, per_text = run_hashes(words[np.repeat(short, counts)], counts[short], length)
            hashes = np.concatenate((hashes, mix(runs + np.uint64(length))))
            owner = np.concatenate((owner, np.repeat(np.flatnonzero(short), per_text)))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def _spare(n: np.ndarray) -> np.ndarray:
    """How many shingles of a set of ``n`` may be missing from a linked set."""
    return n - (PERCENT * n + 99) // 100


def _shared(n: np.ndarray) -> np.ndarray:
    """How many common shingles the heads of two linked sets hold, if the smaller one has ``n``."""
    return np.maximum(1, n * 15 // 100)


def head_sizes(n: np.ndarray) -> np.ndarray:
    """Number of shingles at the head of a set, in hash order, that must meet those of any linked set."""
    return np.minimum(n, _spare(n) + _shared(n))


def _heads(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = shingle_sets(data, offsets)
    heads = head_sizes(counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashes[place < np.repeat(heads, counts)], heads


def needed(n: np.ndarray) -> np.ndarray:
    """Common head shingles that a set of ``n`` has with any linked set, however small that is."""
    return _shared((PERCENT * n + 99) // 100)


def linked_sets(texts: DataFrame) -> DataFrame:
    """(key, n, shingles, bits) of the distinct texts that may have a linked text, from rows of (key, text)."""
    n_buckets = bucket_count(texts)
    repeats = repeated_places(texts, _heads, n_buckets).where((F.col("copies") > 1) | (F.size("places") > 0))
    repeats = repeats.select(F.col("key").alias("of"), F.struct("copies", "buckets", "counts", "places").alias("found"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column("key"), batch.column("found")
            for first, data, offsets in chunks(batch.column("text")):
                hashes, counts = shingle_sets(data, offsets)
                ends = np.cumsum(counts)
                rows = []
                for i in np.flatnonzero(counts):
                    own = hashes[ends[i] - counts[i] : ends[i]]
                    head = own[: head_sizes(counts[i : i + 1])[0]]
                    found = repeated_mask(head, places[first + i].as_py(), n_buckets)
                    if found.sum() >= needed(counts[i : i + 1])[0]:
                        bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
                        bits[own % np.uint64(len(bits))] = 1
                        rows.append((keys[first + i].as_py(), len(own), own.view(np.int64), np.packbits(bits).view(np.int64)))
                columns = list(zip(*rows)) or [()] * 4
                kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "n", "shingles", "bits"])

    # equal texts are merged before they travel
    distinct = texts.groupBy("key").agg(F.first("text").alias("text")).join(repeats, F.col("key") == F.col("of"))
    return cut_lineage(distinct.mapInArrow(judge, "key long, n int, shingles array<long>, bits array<long>"))


def possible_groups(sets: DataFrame) -> DataFrame:
    """(key, group) such that linked sets are in one group, by the rarest shingles that their heads share."""
    n = F.col("n")
    spare = lambda x: x - F.ceil(x * PERCENT / 100)
    shared = lambda x: F.greatest(F.lit(1), F.floor(x * 15 / 100))
    head = F.least(n, spare(n) + shared(n)).cast("int")
    least_shared = shared(F.ceil(n * PERCENT / 100))
    probes = sets.select("key", (head - least_shared + 1).alias("probes"), head.alias("head"), F.explode(F.slice("shingles", 1, head)).alias("shingle"))
    seen = probes.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("key").alias("first")).where("docs > 1")
    found = (
        probes.join(seen, "shingle")
        .groupBy("key", "probes", "head")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle", "first"))).alias("found"))
        # shingles of one set only come first in the order of rarity and lead nowhere
        .withColumn("take", F.col("probes") - (F.col("head") - F.size("found")))
        .where("take > 0")
    )
    edges = found.select("key", F.explode(F.slice("found", 1, F.col("take").cast("int"))).alias("f")).select(F.col("key").alias("a"), F.col("f.first").alias("b"))
    return components(edges).select(F.col("node").alias("key"), F.col("label").alias("group"))


def _nodes(leaves: DataFrame, level: int) -> DataFrame:
    """The nodes of one level: combined bitmap, range of set sizes, and most shingles that share bits."""
    shift = (level * (FAN_OUT.bit_length() - 1))
    bits = [F.expr(f"bit_or(bits[{i}])").alias(f"w{i}") for i in range(BITMAP_WORDS)]
    nodes = leaves.groupBy("group", F.shiftright("leaf", shift).alias("node")).agg(
        *bits, F.min("n").alias("low"), F.max("n").alias("high"), F.max("hidden").alias("hidden"),
        F.min("label").alias("first"), F.max("label").alias("last"),
    )
    return nodes.select("group", "node", F.array(*[f"w{i}" for i in range(BITMAP_WORDS)]).alias("bits"), "low", "high", "hidden", "first", "last")


def _may_link(a: str, b: str) -> Column:
    """Whether two nodes can hold a link between sets not yet connected, by their labels, size ranges and largest possible overlap."""
    common = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseAND(F.col(f"{b}.bits")[i])) for i in range(BITMAP_WORDS)), F.lit(0))
    most = common + F.least(f"{a}.hidden", f"{b}.hidden")
    sizes = (F.col(f"{a}.low") * PERCENT <= F.col(f"{b}.high") * 100) & (F.col(f"{b}.low") * PERCENT <= F.col(f"{a}.high") * 100)
    apart = F.least(f"{a}.first", f"{b}.first") < F.greatest(f"{a}.last", f"{b}.last")
    return apart & sizes & (most * (100 + PERCENT) >= (F.col(f"{a}.low") + F.col(f"{b}.low")) * PERCENT)


def leaf_pairs(leaves: DataFrame) -> DataFrame:
    """(group, a, b) of the leaves that may hold linked sets, by walking each tree against itself from its root."""
    last = leaves.agg(F.max("leaf")).first()[0] or 0
    level = 0
    while last >> level * (FAN_OUT.bit_length() - 1):
        level += 1
    pairs = leaves.select("group", F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    while level:
        level -= 1
        nodes = cut_lineage(_nodes(leaves, level))
        left = nodes.select("group", F.expr(f"node DIV {FAN_OUT}").alias("a"), F.struct("node", "bits", "low", "high", "hidden", "first", "last").alias("x"))
        right = nodes.select("group", F.expr(f"node DIV {FAN_OUT}").alias("b"), F.struct("node", "bits", "low", "high", "hidden", "first", "last").alias("y"))
        pairs = (
            pairs.join(left, ["group", "a"]).join(right, ["group", "b"])
            .where((F.col("x.node") <= F.col("y.node")) & _may_link("x", "y"))
            .select("group", F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        )
    return pairs


def _links(sets: list[np.ndarray], side: np.ndarray, label: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Enough links to connect all linked sets, and the bunch that each set is in then.

    Sets with equal labels are connected already. With two sides, only links between them are looked for.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    _, first, kind = np.unique(label, return_index=True, return_inverse=True)
    top, found = first[kind].tolist(), []

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    across = side.min() != side.max()
    n = np.array([len(s) for s in sets])
    bits = np.zeros((len(sets), 64 * LEAF_BITMAP_WORDS), np.uint8)
    for i, s in enumerate(sets):
        bits[i, s % bits.shape[1]] = 1
    hidden = n - bits.sum(axis=1, dtype=np.int64)
    bits = np.packbits(bits, axis=1).view(np.uint64)
    for at, i in enumerate(order):
        later = order[at + 1 : np.searchsorted(n[order], n[i] * 100 // PERCENT, "right")]
        if across:
            later = later[side[later] != side[i]]
        most = np.bitwise_count(bits[i] & bits[later]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[i], hidden[later])
        for j in later[most * (100 + PERCENT) >= (n[i] + n[later]) * PERCENT]:
            if root(i) == root(j):
                continue
            a, b = sets[i], sets[j]
            common = len(np.intersect1d(a, b, assume_unique=True))
            if common * 100 >= PERCENT * (len(a) + len(b) - common):
                top[root(i)] = root(j)
                found.append((i, j))
    return found, np.array([root(i) for i in range(len(sets))])


def _into_leaves(sized: DataFrame, *order: str) -> DataFrame:
    """Add the leaf of each set, by the given order inside its group."""
    place = F.row_number().over(Window.partitionBy("group").orderBy(*order, "n", "smallest", "key"))
    return cut_lineage(sized.withColumn("leaf", F.floor((place - 1) / LEAF_DOCS).cast("int")))


def _compare(meeting: DataFrame) -> DataFrame:
    """Links (a, b) among the sets that meet in each (group, a, b); envoys of large bunches are linked to themselves."""
    n_envoys = ENVOYS

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("a", "ascending"), ("b", "ascending")])
        ids = np.stack([table.column(c).to_numpy() for c in ("group", "a", "b")])
        cuts = np.flatnonzero(np.concatenate(([True], (ids[:, 1:] != ids[:, :-1]).any(axis=0), [True])))
        keys, leaf, label = (table.column(c).to_numpy() for c in ("key", "leaf", "label"))
        lists = table.column("shingles").combine_chunks()
        found = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            sets = [lists[i].values.to_numpy(zero_copy_only=False) for i in range(start, end)]
            links, bunch = _links(sets, leaf[start:end], label[start:end])
            found += [(keys[start + i], keys[start + j]) for i, j in links]
            for top in np.flatnonzero(np.bincount(bunch) > 2 * n_envoys):
                found += [(keys[start + i],) * 2 for i in np.flatnonzero(bunch == top)[:n_envoys]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    dealt = meeting.withColumn("part", F.pmod(F.xxhash64("group", "a", "b"), F.lit(1 << 12)))
    return dealt.groupBy("part").applyInArrow(compare, "a long, b long")


def _early_links(sets: DataFrame, sized: DataFrame) -> DataFrame:
    """Links inside the leaves of large groups, then among the envoys of what they connect, until no large bunch is left."""
    large = sized.groupBy("group").count().where(F.col("count") > LEAF_DOCS).select("group")
    left = cut_lineage(sized.join(large, "group", "left_semi"))
    links = left.select(F.col("key").alias("a"), F.col("key").alias("b")).limit(0)
    while not left.isEmpty():
        placed = _into_leaves(left).select("key", "group", "leaf", F.col("leaf").alias("a"), F.col("leaf").alias("b"), F.col("key").alias("label"))
        found = cut_lineage(_compare(placed.join(sets.select("key", "shingles"), "key")))
        links = links.unionByName(found.where("a != b"))
        left = cut_lineage(left.join(found.where("a = b").select(F.col("a").alias("key")), "key", "left_semi"))
    return links


def find_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect all linked sets of each group."""
    hidden = F.col("n") - sum((F.bit_count(F.col("bits")[i]) for i in range(BITMAP_WORDS)), F.lit(0))
    sized = cut_lineage(sets.select("key", "n", F.col("shingles")[0].alias("smallest")).join(groups, "key"))
    early = _early_links(sets, sized)
    if not early.isEmpty():
        known = cut_lineage(components(early))
        large = known.groupBy(F.col("label").alias("bunch")).count().where(F.col("count") > LEAF_DOCS).select("bunch")
        known = known.join(F.broadcast(large), F.col("label") == F.col("bunch"), "left")
        sized = sized.join(known, F.col("key") == F.col("node"), "left").withColumn("label", F.coalesce("label", "key"))
    else:
        sized = sized.withColumns({"label": F.col("key"), "bunch": F.lit(0)})
    # Large bunches fill leaves of their own. Leaves of narrow size ranges rule each other out; of equal sizes, similar
    # sets often share their smallest shingle.
    placed = _into_leaves(sized, "bunch").select("key", "group", "leaf", "label")
    leaves = sets.join(placed, "key").withColumn("hidden", hidden)
    pairs = cut_lineage(leaf_pairs(leaves.select("group", "leaf", "n", "bits", "hidden", "label")))
    members = leaves.select("group", "leaf", "key", "label", "shingles")
    ends = pairs.select("group", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("leaf"))
    return early.unionByName(_compare(ends.join(members, ["group", "leaf"])))


def count_shingles(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_shingles) of every document; equal texts share their key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [shingle_sets(data, offsets)[1] for _, data, offsets in chunks(batch.column("text"))]
            n = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), n], names=["doc_id", "key", "n_shingles"])

    return docs.mapInArrow(run, "doc_id long, key long, n_shingles long")


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_shingles, class) of every document; documents with shingles are linked when their classes are equal."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("key"))
    sized = cut_lineage(count_shingles(keyed))
    sets = linked_sets(keyed.where("text IS NOT NULL").select("key", "text"))
    labels = cut_lineage(components(find_links(sets, possible_groups(sets)))).withColumnRenamed("node", "of")
    return sized.join(labels, F.col("key") == F.col("of"), "left").select("doc_id", "key", "n_shingles", F.coalesce("label", "key").alias("class"))


def group_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Words are separated by ASCII blanks; A to Z count as lower case. Documents
    are linked when their shingle sets have a Jaccard similarity of 0.8 or
    more; ``component_id`` is the smallest doc_id that links lead to. Null and
    blank texts have no shingles and stand alone. Repeated rows are linked.
    """
    placed = _classes(docs)
    firsts = placed.where("n_shingles > 0").groupBy(F.col("class").alias("c")).agg(F.min("doc_id").alias("first"))
    linked = (F.col("class") == F.col("c")) & (F.col("n_shingles") > 0)
    return placed.join(firsts, linked, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, and all that stand alone, with all their columns.

    The smallest doc_id of a group stays, a null one only if there is no other.
    Texts decide, not ids: different texts that share an id, or have none, all
    stay. Of rows that are equal in doc_id and text one stays, also where the
    text is null or blank.
    """
    placed = _classes(docs)
    # texts without shingles are linked with nothing, so each row stands for itself
    alone = placed.where("n_shingles = 0").select("doc_id", "key")
    firsts = placed.where("n_shingles > 0").groupBy("class").agg(F.min_by(F.struct("doc_id", "key"), F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    chosen = firsts.select("first.*").unionByName(alone).select(F.struct("doc_id", "key").alias("chosen")).distinct()
    place = F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64("row.text").alias("key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn("place", place)
    return rows.join(chosen, F.col("place") == F.col("chosen"), "left_semi").dropDuplicates(["place"]).select("row.*")
