"""Passages that several documents share, found by content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a text is cut, so the
cuts inside a passage are the same wherever it stands and whatever was inserted
before it.  Windows, the shortest runs of chunks that span a passage's least
length, are compared by digest, and each belongs to the smallest document that
has it.  Windows that overlap in both documents make up a repeated passage, so
the other document holds all of it and keeps it whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import Part, keys, mixed, parts, span_hashes

_WINDOW = 16
_LEAST_GAP = 8
_GEAR = (keys(256, seed=3) >> np.uint64(32)).astype(np.uint32)
_BYTES = np.arange(1, 257, dtype=np.uint64)
_STEP = keys(1, seed=5)[0]
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def chunk_starts(part: Part, spacing: int = 16) -> np.ndarray:
    """Where the chunks of a part's rows begin; rows begin chunks, others begin every ``spacing`` bytes or more on average."""
    gear = _GEAR[part.data]
    for width in (1, 2, 4, 8):  # sums over the last 2, 4, 8 and 16 bytes, each shifted by its distance
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
    cuts = np.flatnonzero((gear >> np.uint32(16)) % np.uint32(spacing) == 0) + 1
    row = np.searchsorted(part.bounds, cuts, side="right") - 1
    inside = (cuts - part.bounds[row] > _WINDOW) & (row < len(part.bounds) - 1)
    cuts, row = cuts[inside], row[inside]
    near = np.zeros(len(cuts), bool)
    near[1:] = (np.diff(cuts) < _LEAST_GAP) & (np.diff(row) == 0)
    return np.union1d(cuts[~near], part.bounds[:-1][part.bounds[1:] > part.bounds[:-1]])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    found = np.full(n, base)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def _run_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each run of digests from ``first`` to ``last``, the same wherever the run stands."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digests * _powers(_STEP, len(digests)), dtype=np.uint64)))
    return mixed((sums[last + 1] - sums[first]) * _powers(_BACK, len(digests))[first] + (last - first).astype(np.uint64))


def _windows(batches, spacing: int, least_bytes: int):
    """For every text, the shortest runs of chunks of ``least_bytes`` or more from each chunk on and up to each chunk."""
    for batch in batches:
        for part in parts(batch.column(1)):
            starts = chunk_starts(part, spacing)
            ends = np.append(starts[1:], len(part.data))[:len(starts)]
            firsts = np.searchsorted(starts, part.bounds)
            row, at = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), np.arange(len(starts))
            onward = np.searchsorted(ends, starts + least_bytes)
            back = np.searchsorted(starts, ends - least_bytes, side="right") - 1
            on, up = onward < firsts[row + 1], back >= firsts[row]
            first, last = np.divmod(np.unique(np.append(at[on] << 32 | onward[on], back[up] << 32 | at[up])), 1 << 32)
            origin = part.bounds[row[first]]
            windows = pa.StructArray.from_arrays(
                [pa.array(_run_digests(span_hashes(part.data, starts, ends, _BYTES), first, last).view(np.int64)),
                 pa.array(starts[first] - origin), pa.array(ends[last] - origin)], ["digest", "start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.last - part.first),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(first, firsts).astype(np.int32)), windows)],
                ["doc_id", "windows"])


def repeated_passages(docs: DataFrame, least_bytes: int = 100, spacing: int = 16) -> DataFrame:
    """Passages of whole texts that other documents have as well.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Null and empty texts and rows without ``doc_id`` have no passages, and
    repeats within one document don't count.  Returns one row per passage:
    ``doc_id``, ``start`` and ``length`` in UTF-8 bytes, ``first_id``, the
    document that keeps it, and ``kept``, true where this is that document.
    Another document holds each passage from end to end: ``first_id``, or for a
    kept one any other.  ``first_id`` is the smallest that has ``least_bytes``
    or more of the text at that place, so a passage of which smaller documents
    hold long parts is reported in parts.  What a document keeps is never in a
    passage that it doesn't keep: without those, every passage is still whole in
    its ``first_id``.

    Reported are chunks in a row that span at least ``least_bytes``.  The chunks
    at a shared passage's edges reach beyond it, so about 70 bytes of it stay
    out on average: passages from 50 words on are found but for a few in a
    thousand, lines of 25 words seldom.
    """
    scratch = Scratch(docs.sparkSession, "repeated_passages")
    ship_package(docs.sparkSession)
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                    F.col("text").cast("string").alias("text"))
    # Worked out twice rather than stored, as windows take as much room as the texts.
    windows = docs.mapInArrow(lambda x: _windows(x, spacing, least_bytes),
                              "doc_id long, windows array<struct<digest: long, start: long, stop: long>>")
    shared = (windows.select("doc_id", F.explode("windows.digest").alias("digest")).groupBy("digest")
              .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id != last_id"))
    found = scratch.store("found", windows.select("doc_id", F.inline("windows")).join(shared, "digest"))
    # Where the first and the last document have the window.
    places = found.filter("doc_id IN (first_id, last_id)").groupBy("digest").agg(
        F.min(F.when(F.col("doc_id") == F.col("first_id"), F.col("start"))).alias("first_start"),
        F.min(F.when(F.col("doc_id") == F.col("last_id"), F.col("start"))).alias("last_start"))
    kept = F.col("doc_id") == F.col("first_id")
    matches = found.join(places, "digest").select("doc_id", F.struct(
        "start", "stop", "first_id", F.when(kept, F.col("last_id")).otherwise(F.col("first_id")).alias("other_id"),
        (F.col("start") - F.when(kept, F.col("last_start")).otherwise(F.col("first_start"))).alias("shift")).alias("match"))
    return matches.groupBy("doc_id").agg(F.collect_list("match").alias("found")).mapInArrow(
        lambda x: _joined(x, least_bytes), "doc_id long, start long, length long, first_id long, kept boolean")


def _runs(order: list[np.ndarray], start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that overlap or touch and agree in ``order``, as one: an index of a window of each, its start and its stop."""
    at = np.lexsort((stop, start, *order))
    start, stop = start[at], stop[at]
    begins = np.ones(len(at), bool)
    begins[1:] = start[1:] > stop[:-1]
    for x in order:
        begins[1:] |= np.diff(x[at]) != 0
    heads = np.flatnonzero(begins)
    return at[heads], start[heads], np.maximum.reduceat(stop, heads) if len(heads) else stop


def _joined(batches, least_bytes: int):
    """Windows as passages, each without what its document keeps of it."""
    for batch in batches:
        found = batch.column("found")
        if not len(found):
            continue
        rows = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
        start, stop, first, other, shift = (x.to_numpy() for x in found.flatten().flatten())
        ids = batch.column("doc_id").to_numpy()
        at, begin, end = _runs([shift, other, rows], start, stop)
        row, first = rows[at], first[at]
        kept = first == ids[row]

        # Kept stretches of all texts on one line, on which each text has its own part.
        own = np.flatnonzero(kept)
        width = int(stop.max()) + 1
        at, low, high = _runs([row[own]], begin[own], end[own])
        low, high = low + row[own][at] * width, high + row[own][at] * width
        if len(low):
            left, right = begin + row * width, end + row * width
            before, after = np.searchsorted(low, left, side="right") - 1, np.searchsorted(high, right)
            cut_left = np.where(before >= 0, np.maximum(left, high[before]), left)
            cut_right = np.where(after < len(low), np.minimum(right, low[np.minimum(after, len(low) - 1)]), right)
            begin = np.where(kept, begin, cut_left - row * width)
            end = np.where(kept, end, cut_right - row * width)
        long = end - begin >= least_bytes
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[long]) for x in (ids[row], begin, end - begin, first, kept)],
            ["doc_id", "start", "length", "first_id", "kept"])
