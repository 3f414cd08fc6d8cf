"""Vectorised 64-bit hashes of words, of runs of words and of byte strings.

All sums are taken modulo 2**64. Equal inputs give equal hashes; different ones
collide about as rarely as random 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
# Bytes of text that are hashed at once; a longer text is handled alone.
CHUNK_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out) if n else out


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of an Arrow column in chunks: number of the first text, all bytes, and the byte offset of each text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text. Only the six ASCII blanks separate words."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    solid = ~BLANK[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = BYTE_HASH[data[starts[0] :]] * powers(BASE, int(lengths.max()))[place]
    values[~solid[starts[0] :]] = 0
    sums = np.add.reduceat(values, starts - starts[0])
    return mix(sums), np.diff(np.searchsorted(starts, offsets))


def run_hashes(items: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive items that lie inside one text, and their number by text."""
    n_runs = np.maximum(counts - length + 1, 0)
    total = int(n_runs.sum())
    if not total:
        return np.zeros(0, np.uint64), n_runs
    sums = np.concatenate(([np.uint64(0)], np.cumsum(items * powers(BASE, len(items)), dtype=np.uint64)))
    first = np.repeat(np.cumsum(counts) - counts - (np.cumsum(n_runs) - n_runs), n_runs) + np.arange(total)
    return mix((sums[first + length] - sums[first]) * powers(INVERSE, len(items))[first]), n_runs
