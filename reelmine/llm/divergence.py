"""How far the sources of each language drift apart in the words they use.

Every source has a smoothed distribution over the terms of its language, and
two sources are compared by the sum of ``(p - q)^2 / q`` over all terms. Most
terms occur in few sources, so the sum starts from what two sources without
any terms would give, and corrections follow for the terms that do occur.

The corrections come from a frequent-pattern tree. A term is the list of its
counts by source, in the order of the sources; terms with equal lists are
inserted once, with their number. Lists that begin alike share their path, and
each node meets each of its ancestors once, for all terms below it.

All arithmetic is exact: shares are whole numbers of parts in ``SCALE``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

SCALE = 1_000_000_000
# A term counts if this many documents of its language hold it.
MIN_DOCS = 3
TOP_TERMS = 200
# Terms that a task counts before it sends them on.
MAX_HELD = 500_000
# ASCII characters other than letters separate terms, ASCII capitals turn small, and all other bytes stay.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))



def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, counts): per language the terms of at least ``MIN_DOCS`` documents, with (source, n) in the order of the sources."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), (uses, documents) in held.items():
                columns = [[lang] * len(uses), [source] * len(uses), list(uses), list(uses.values()), [documents[term] for term in uses]]
                kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "n", "docs"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                terms = text.as_py().translate(LETTERS).split()
                uses, documents = held[lang.as_py(), source.as_py()]
                uses.update(terms)
                documents.update(set(terms))
            if sum(len(uses) for uses, _ in held.values()) > MAX_HELD:
                yield from flush()
        yield from flush()

    uses = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    uses = uses.mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    by_source = uses.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        by_source.groupBy("lang", F.col("term").cast("string").alias("term"))
        .agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= MIN_DOCS)
        .drop("docs")
    )


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, as a whole number of parts."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + n_terms).cast("decimal(20,0)"))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def plant(paths: list[tuple[list[tuple[int, int]], int]]) -> tuple[np.ndarray, ...]:
    """The tree of (items, multiplicity) rows: per node its parent (-1: none), its item's two numbers, and the rows that pass it."""
    children: dict[tuple, int] = {}
    parents, firsts, seconds, weights = [], [], [], []
    for items, times in paths:
        node = -1
        for item in items:
            child = children.setdefault((node, item), len(parents))
            if child == len(parents):
                parents.append(node)
                firsts.append(item[0])
                seconds.append(item[1])
                weights.append(0)
            weights[child] += times
            node = child
    return tuple(np.array(values, np.int64) for values in (parents, firsts, seconds, weights))


def corrections(tree: tuple[np.ndarray, ...], zero: np.ndarray) -> np.ndarray:
    """What the tree's terms add to the gaps between sources without terms, by source and other source.

    Items are (source, share); ``zero`` holds the share of a missing term by source.
    """
    parent, source, share_of, weight = tree
    out = np.zeros((len(zero), len(zero)), np.int64)
    # one source has the term and the other one is taken to lack it
    kinds, of = np.unique(np.stack([source, share_of]), axis=1, return_inverse=True)
    times = np.zeros(kinds.shape[1], np.int64)
    np.add.at(times, of.reshape(-1), weight)
    s, p, missing = kinds[0], kinds[1][:, None], zero[None, :]
    np.add.at(out, s, times[:, None] * (_gaps(p, missing) - _gaps(zero[s][:, None], missing)))
    np.add.at(out.T, s, times[:, None] * (_gaps(missing, p) - _gaps(missing, zero[s][:, None])))
    # both have it: each node with each of its ancestors
    node, above = np.arange(len(parent)), parent
    while len(node := node[above >= 0]):
        above = above[above >= 0]
        for a, b in ((node, above), (above, node)):
            p, q, p0, q0 = share_of[a], share_of[b], zero[source[a]], zero[source[b]]
            np.add.at(out, (source[a], source[b]), weight[node] * (_gaps(p, q) - _gaps(p, q0) - _gaps(p0, q) + _gaps(p0, q0)))
        above = parent[above]
    return out


def pair_corrections(terms: DataFrame, groups: dict[str, tuple[list[str], list[int], int]]) -> DataFrame:
    """(lang, source, item, more) from the trees over all terms; ``groups`` has sources, their totals and the number of terms by language.

    Neighbouring lists of counts meet in one task. Each batch of lists grows its own tree, as sums over trees add up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {source: i for i, source in enumerate(sources)} for lang, (sources, _, _) in groups.items()}
        sums = {}
        for batch in batches:
            paths = defaultdict(list)
            for row in batch.to_pylist():
                sources, totals, n_terms = groups[row["lang"]]
                items = []
                for count in row["counts"]:
                    at = places[row["lang"]][count["source"]]
                    items.append((at, 1 + SCALE * (count["n"] + 1) // (totals[at] + n_terms)))
                paths[row["lang"]].append((items, row["times"]))
            for lang, rows in paths.items():
                _, totals, n_terms = groups[lang]
                zero = np.array([1 + SCALE // (total + n_terms) for total in totals], np.int64)
                sums[lang] = sums.get(lang, 0) + corrections(plant(rows), zero)
        for lang, table in sums.items():
            names = pa.array(groups[lang][0], pa.string())
            n = len(names)
            of, item = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (n * n), pa.string()), names.take(pa.array(of)), names.take(pa.array(item)), pa.array(table.reshape(-1))],
                names=["lang", "source", "item", "more"],
            )

    paths = terms.groupBy("lang", "counts").agg(F.count("*").alias("times"))
    paths = paths.repartitionByRange("lang", "counts").sortWithinPartitions("lang", "counts")
    return paths.mapInArrow(run, "lang string, source string, item string, more long").groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))


def audit_sources(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) over all documents.

    Part ``pair`` compares a source with each other source of its language.
    Part ``term`` names the up to ``TOP_TERMS`` terms that a source uses most
    above the language's average. Values fall with the rank, ties go to the
    smaller item. Null texts, languages and sources count as empty; repeated
    rows count separately. A source without terms is compared too; the values
    are 0 where a language has no terms to compare. The names and totals of all
    sources go to every task; the result has a row for each pair of them.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = cut_lineage(count_terms(docs))
    uses = terms.select("lang", "term", F.explode("counts").alias("use")).select("lang", "term", "use.source", "use.n")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    n_terms = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left").na.fill(0)
    groups = cut_lineage(groups)
    by_lang = {}
    for row in groups.where("n_terms > 0").orderBy("lang", "source").toLocalIterator():
        sources, sizes, _ = by_lang.setdefault(row["lang"], ([], [], row["n_terms"]))
        sources.append(row["source"])
        sizes.append(row["total"])

    shares = groups.withColumn("zero", F.when(F.col("n_terms") > 0, share(F.lit(0), F.col("total"), F.col("n_terms"))))
    others = shares.select("lang", F.col("source").alias("item"), F.col("zero").alias("other"))
    base = F.coalesce(F.col("n_terms") * gap(F.col("zero"), F.col("other")), F.lit(0))
    pairs = (
        shares.join(others, "lang")
        .where("source != item")
        .join(pair_corrections(terms, by_lang), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", (base + F.coalesce("more", F.lit(0))).alias("value"))
    )

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all"))
    in_lang = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda n, use: n + use["n"]).alias("n_all"), F.explode("counts").alias("use"))
    p, q = share(F.col("use.n"), F.col("total"), F.col("n_terms")), share(F.col("n_all"), F.col("all"), F.col("n_terms"))
    marked = (
        in_lang.withColumn("source", F.col("use.source"))
        .join(groups.join(whole, "lang"), ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .select("lang", "source", "part", "item", gap(F.col("p"), F.col("q")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(marked.select("*", rank).where(F.col("rank") <= TOP_TERMS))
