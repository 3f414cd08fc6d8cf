"""Find documents that hold benchmark items, word for word or with a few edits.

An item of m words may differ in a fifth of them. It is cut into one more piece
than that budget of edits, so at least one piece of any match is unchanged
(the pigeonhole principle). One automaton finds the pieces of all items in a
text; around each hit, Myers' bit-parallel algorithm computes the exact edit
distance in words.

Items travel to the tasks in blocks of bounded size, and documents stay where
they are, so neither the corpus nor a frequent item is ever gathered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.session import cut_lineage

EDIT_SHARE = 0.2
# Documents are dropped only for items of this many words; shorter ones stand in many texts by chance.
MIN_DROP_WORDS = 5
# Characters of items that one scan of the documents looks for, at most about.
BLOCK_CHARS = 20_000_000

_SIGNS = re.compile(r"\W+")
# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]")


def normal(text: str | None) -> str:
    """Lower-case words between single spaces, one space at either end. Characters of unspaced scripts are words."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return f" {_SIGNS.sub(' ', text).strip()} "


def edit_distance(item: list[str], words: list[str], budget: int) -> int | None:
    """Least number of word edits that turn ``item`` into any stretch of ``words``; None above ``budget``."""
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for word in words:
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        best = min(best, score)
        right_up = right_up << 1 & full
        up = (right_down << 1 | ~(equal | down | right_up)) & full
        down = right_up & (equal | down)
    return best if best <= budget else None


def matcher(items: list[tuple[int, str]], min_words: int = 1, edit_share: float = EDIT_SHARE) -> Callable[[str | None], dict[int, int]]:
    """A function from a text to the items of at least ``min_words`` in it, each with its edit distance."""
    import ahocorasick

    wanted, pieces = {}, defaultdict(list)
    for key, text in items:
        words = normal(text).split()
        if len(words) < min_words:
            continue
        budget = int(len(words) * edit_share)
        wanted[key] = (words, budget)
        for i in range(budget + 1):
            start, end = i * len(words) // (budget + 1), (i + 1) * len(words) // (budget + 1)
            pieces[f" {' '.join(words[start:end])} "].append((key, start))
    automaton = ahocorasick.Automaton()
    for piece, owners in pieces.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()

    def find(text: str | None) -> dict[int, int]:
        found: dict[int, int] = {}
        tried = set()
        flat, words, at, index = normal(text), None, 0, 0
        for end, (length, owners) in automaton.iter(flat) if pieces else ():
            begin = end - length + 1
            words = words or flat.split()
            # number of words before the hit; hits of different length may step back a little
            index += flat.count(" ", at, begin) if begin >= at else -flat.count(" ", begin, at)
            at = begin
            for key, offset in owners:
                item, budget = wanted[key]
                start = index - offset
                if (key, start) in tried or found.get(key) == 0:
                    continue
                tried.add((key, start))
                near = words[max(0, start - budget) : start + len(item) + budget]
                distance = edit_distance(item, near, budget)
                if distance is not None:
                    found[key] = min(distance, found.get(key, distance))
        return found

    return find


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks of about ``BLOCK_CHARS``."""
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        yield [(r["item_id"], r["text"]) for r in rows.collect()]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that a document holds.

    Case, punctuation and spacing don't count. Items of fewer than five words
    must occur unchanged. Null and empty texts hold nothing, and items without
    words are nowhere. Repeated documents give repeated rows, items
    that share an id count as one, and empty tables give no rows.
    """

    def scan(block: list[tuple[int, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = matcher(block)
            for batch in batches:
                rows = [
                    (doc.as_py(), item, edits)
                    for doc, text in zip(batch.column("doc_id"), batch.column("text"))
                    for item, edits in sorted(find(text.as_py()).items())
                ]
                ids, keys, edits = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "edits"],
                )

        return run

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for block in _blocks(items):
        if out is not None:
            out = cut_lineage(out)  # the plan lets go of the block before
        found = texts.mapInArrow(scan(block), "doc_id long, item_id long, edits int")
        out = found if out is None else out.unionByName(found)
    return out


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item of ``MIN_DROP_WORDS`` or more, with all their columns; see :func:`find_leaks`."""

    def scan(block: list[tuple[int, str]], column: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = matcher(block, MIN_DROP_WORDS)
            for batch in batches:
                yield batch.filter(pa.array([not find(text.as_py()) for text in batch.column(column)], pa.bool_()))

        return run

    for number, block in enumerate(_blocks(items)):
        docs = (cut_lineage(docs) if number else docs).mapInArrow(scan(block, docs.columns.index("text")), docs.schema)
    return docs
