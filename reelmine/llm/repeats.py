"""Which of the hashed places of a corpus occur more than once anywhere.

Each document offers a list of 64-bit hashes. They are dealt by hash range to
buckets as packed arrays, eight bytes for each hash, and every bucket is judged
by one task. What comes back is only the places that do repeat.

A hash that many documents share is thinned out before it travels: of the
occurrences inside one batch of documents, two are enough to prove a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.hashing import chunks

# Bytes of text whose hashes meet in one bucket, on average.
BUCKET_BYTES = 32_000_000
# A function from the bytes and offsets of some texts to their hashes and the number of hashes by text.
Hasher = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_SENT = "bucket int, keys array<long>, counts array<int>, values array<long>"
_JUDGED = "part int, bucket int, keys array<long>, counts array<int>, places array<int>"
_FOUND = "key long, copies int, buckets array<int>, counts array<int>, places array<int>"


def bucket_count(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return size // BUCKET_BYTES + 1


def _bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def _later(hashes: np.ndarray) -> np.ndarray:
    """Marks the third and all later occurrences of each hash."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    out = np.zeros(len(hashes), bool)
    out[order[2:]] = ordered[2:] == ordered[:-2]
    return out


def _twice(hashes: np.ndarray) -> np.ndarray:
    """Marks the hashes that occur at least twice."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeated_places(docs: DataFrame, hasher: Hasher, n_buckets: int) -> DataFrame:
    """Where the hashes of (key, text) rows repeat: one row per key, to be read with :func:`repeated_mask`.

    ``copies`` counts the rows of a key. Rows with equal keys must have equal texts.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, data, offsets in chunks(batch.column("text")):
                hashes, counts = hasher(data, offsets)
                keys = all_keys[first : first + len(counts)]
                owner = np.repeat(np.arange(len(counts)), counts)
                sure = _later(hashes)
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
                # every text has its row here, so that equal rows can be counted
                rows = [(n_buckets + int(keys[0]) % n_buckets, keys, np.bincount(owner[sure], minlength=len(keys)), place[sure])]
                hashes, owner = hashes[~sure], owner[~sure]
                bucket = _bucket_of(hashes, n_buckets)
                for b, part in _split(bucket):
                    n = np.bincount(owner[part], minlength=len(keys))
                    rows.append((b, keys[n > 0], n[n > 0], hashes[part].view(np.int64)))
                bucket, *lists = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), *map(_lists, lists, (pa.int64(), pa.int32(), pa.int64()))],
                    names=["bucket", "keys", "counts", "values"],
                )

    def judge(table: pa.Table) -> pa.Table:
        """The repeated places of one bucket, dealt to parts by key."""
        bucket = table.column("bucket")[0].as_py()
        keys, counts, values = (_flat(table, c) for c in ("keys", "counts", "values"))
        if bucket >= n_buckets:
            bucket, places = -1, values
        else:
            starts = np.cumsum(counts) - counts
            found = np.flatnonzero(_twice(values))
            owner = np.searchsorted(starts, found, "right") - 1
            counts = np.bincount(owner, minlength=len(keys))
            places = found - starts[owner]
            keys, counts = keys[counts > 0], counts[counts > 0]
        rows = [(part, keys[chosen], counts[chosen], _pick(places, counts, chosen)) for part, chosen in _split(keys % n_buckets)]
        part, *lists = zip(*rows) if rows else ((), (), (), ())
        columns = [pa.array(part, pa.int32()), pa.array([bucket] * len(rows), pa.int32())]
        columns += map(_lists, lists, (pa.int64(), pa.int32(), pa.int32()))
        return pa.Table.from_arrays(columns, names=["part", "bucket", "keys", "counts", "places"])

    def gather(table: pa.Table) -> pa.Table:
        """All places of the keys of one part, by key."""
        keys, counts, places = (_flat(table, c) for c in ("keys", "counts", "places"))
        lengths = np.diff(table.column("keys").combine_chunks().offsets.to_numpy())
        buckets = np.repeat(table.column("bucket").to_numpy(), lengths)
        order = np.argsort(keys, kind="stable")
        keys, buckets, places, counts = keys[order], buckets[order], _pick(places, counts, order), counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        ends = np.append(first, len(keys))
        by_key = lambda values, at: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int32()))
        place_ends = np.concatenate(([0], np.cumsum(counts)))[ends]
        copies = np.add.reduceat((buckets < 0).astype(np.int32), first)
        return pa.Table.from_arrays(
            [pa.array(keys[first]), pa.array(copies, pa.int32()), by_key(buckets, ends), by_key(counts, ends), by_key(places, place_ends)],
            names=["key", "copies", "buckets", "counts", "places"],
        )

    sent = docs.select("key", "text").mapInArrow(send, _SENT)
    return sent.groupBy("bucket").applyInArrow(judge, _JUDGED).groupBy("part").applyInArrow(gather, _FOUND)


def _split(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct label with the places where it stands."""
    order = np.argsort(labels, kind="stable")
    ordered = labels[order]
    cuts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(labels[part[0]]), part


def _pick(values: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The values of the chosen groups, where ``counts`` tells how many values each group has."""
    starts, n = (np.cumsum(counts) - counts)[chosen], counts[chosen]
    return values[np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _lists(arrays: tuple, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], kind))


def repeated_mask(hashes: np.ndarray, found: dict | None, n_buckets: int) -> np.ndarray:
    """Marks the hashes of one text that occur elsewhere, from its row of :func:`repeated_places` (None: nowhere)."""
    if found and found["copies"] > 1:
        return np.ones(len(hashes), bool)
    out = np.zeros(len(hashes), bool)
    if not found or not found["places"]:
        return out
    parts = dict(zip(found["buckets"], np.split(np.array(found["places"]), np.cumsum(found["counts"])[:-1])))
    out[parts.pop(-1, [])] = True
    rest = np.flatnonzero(~out)
    bucket = _bucket_of(hashes[rest], n_buckets)
    order = np.argsort(bucket, kind="stable")
    starts = np.searchsorted(bucket[order], list(parts))
    for start, at in zip(starts, parts.values()):
        out[rest[order[start + at]]] = True
    return out
