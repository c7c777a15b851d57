"""Words of whole Arrow batches as numpy arrays: where each word lies and a 64-bit hash of it.

Words are runs of bytes other than the six ASCII white-space bytes. Memory is about 60
bytes per byte of text in a slice; :func:`text_slices` bounds a slice by its text, so only a
single text longer than the bound needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]


class Words(NamedTuple):
    """One entry per word: its text's row, byte offsets within that text, hash and last byte."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    last: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding at most ``limit`` bytes of text, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text (null: none); ``lower`` hashes A-Z as a-z."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64), none.astype(np.uint8))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return words_of(pa.array([], pa.string()))
    kept = np.flatnonzero(inside)
    lengths = np.diff(np.append(np.searchsorted(kept, starts), len(kept)))
    within = np.arange(len(kept)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP, np.uint64))
    values = (LOWER_VALUE if lower else BYTE_VALUE)[data[kept]] * powers[within]
    hashes = mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths))
    row = np.searchsorted(offsets, starts, side="right") - 1
    return Words(row, starts - offsets[row], starts - offsets[row] + lengths, hashes, data[starts + lengths - 1])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, by doubling."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count, done, out, part, width = len(hashes) - size + 1, 0, None, hashes, 1
    while True:
        if size & width:
            out = part[:count] if out is None else mixed(out * STEP + part[done : done + count])
            done += width
        if width * 2 > size:
            return out
        part = mixed(part[:-width] * STEP + part[width:])
        width *= 2
