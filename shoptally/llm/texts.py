"""Words of whole texts as arrays of 64-bit hashes, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return); A-Z count as a-z.  The functions work on parts of an Arrow batch of
about a megabyte, so a task's memory follows its longest text and not the
batch.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20
_SPANS = 200_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finishing step of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(steps + np.uint64(seed)) | np.uint64(1)


class Part(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: all their bytes, and where each row begins (and the last ends)."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[Part]:
    """Cut a string column between rows into parts of about ``part_bytes``; a longer text is a part of its own."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + part_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Part(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values within rows, and the index of each row's first run."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _LOWER) -> np.ndarray:
    """A 64-bit hash of each span of bytes, each byte taken as ``values[byte]``; spans don't overlap and aren't empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(starts) > _SPANS:  # a few at a time, as the arrays below take many times the bytes
        return np.concatenate([span_hashes(data, starts[i:i + _SPANS], ends[i:i + _SPANS], values)
                               for i in range(0, len(starts), _SPANS)])
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = values[data[place + np.repeat(starts, lengths)]]
    letters *= keys(int(lengths.max()))[place]
    return mixed(np.add.reduceat(letters, first) + lengths.astype(np.uint64))


class Words(NamedTuple):
    """Hashes and byte spans of a part's words; row ``i`` has words ``firsts[i]`` to ``firsts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def words(part: Part) -> Words:
    starts, ends, firsts = runs(~SPACE[part.data], part.bounds)
    return Words(span_hashes(part.data, starts, ends), starts, ends, firsts)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; fewer values make one run, none make none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    total = np.full(n, np.uint64(size))
    for i, key in enumerate(keys(size, seed=7)):
        total += hashes[i:i + n] * key
    return mixed(total)
