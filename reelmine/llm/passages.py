"""Remove long passages that a corpus holds more than once.

The words of a text form a path in a de Bruijn graph whose edges are runs of
``window`` words. Edges that occur once lead nowhere else and are dropped. The
remaining ones compact, document by document, into unbranched paths: an edge
and its successor in the text merge into one span. Spans keep their source
coordinates, from which the words to remove are read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.hashing import chunks, run_hashes, word_hashes
from reelmine.llm.repeats import bucket_count, repeated_mask, repeated_places

WINDOW = 35


def compact(edges: np.ndarray, window: int) -> np.ndarray:
    """Marks the words on the paths that repeated edges form; ``edges`` marks the first words of such edges."""
    change = np.zeros(len(edges) + window, np.int64)
    change[:-window] += edges
    change[window:] -= edges
    return np.cumsum(change[:-1]) > 0


def strip_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) after removing every word inside a repeated run of ``window`` words.

    Repeats count inside one document and between documents, and are judged on
    the input: all copies go, none is spared. Words are separated by ASCII
    blanks and joined again by single spaces. Null, empty and short texts lose
    nothing; repeated rows are copies of each other like any equal texts.
    """

    def edges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return run_hashes(*word_hashes(data, offsets), window)

    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_buckets = bucket_count(keyed)
    repeats = repeated_places(keyed, edges, n_buckets).select(F.col("key").alias("of"), F.struct("copies", "buckets", "counts", "places").alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("found")
            n_words, n_removed, kept = [], [], []
            for first, data, offsets in chunks(batch.column("text")):
                hashes, counts = edges(data, offsets)
                ends = np.cumsum(counts)
                for i in range(len(counts)):
                    words = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    n_words.append(len(words))
                    found = repeated_mask(hashes[ends[i] - counts[i] : ends[i]], places[first + i].as_py(), n_buckets)
                    if found.any():
                        gone = compact(found, window)
                        n_removed.append(int(gone.sum()))
                        words = list(compress(words, ~gone))
                    else:
                        n_removed.append(0)
                    kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return keyed.join(repeats, F.col("key") == F.col("of"), "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )
