"""Packing of token pieces into training sequences of one length, with as few sequences as possible.

What fits together depends on lengths alone.  So the plan is made from the
number of pieces of each length, a table no longer than a sequence: for each
length, from the longest down, it looks up which single length, pair or triple
exactly fills the rest, and takes as many such combinations as there are
pieces.  What has no exact complement goes where it leaves the least room.
Pieces then find their place by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import parts
from shoptally.llm.tokens import piece_encoder

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PART_BYTES = 4 << 20


def _pieces(batches, definition: str, end_id: int, capacity: int, keep_ids: bool):
    """Each document's ids and the end id, cut into pieces of ``capacity`` of which the first may be shorter."""
    encoder = piece_encoder(definition)
    for batch in batches:
        for part in parts(batch.column(1), _PART_BYTES):
            ids, bounds = encoder.encode(part)
            bounds = bounds + np.arange(len(bounds))  # room for the end ids
            out = np.full(bounds[-1], end_id, "<u4")
            inside = np.ones(len(out), bool)
            inside[bounds[1:] - 1] = False
            out[inside] = ids
            lengths = np.diff(bounds)
            n = -(-lengths // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            stop = lengths[row] - (n[row] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            edges = np.append(bounds[row] + start, bounds[-1])
            data = out.tobytes()
            columns = [batch.column(0).take(pa.array(row + part.first)), pa.array(piece.astype(np.int32)), pa.array(start),
                       pa.array(stop - start),
                       pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())],
                                pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(data)]))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Token ids of every whole text followed by ``end_id``, cut where longer than ``capacity``.

    ``docs`` has an integer ``doc_id`` and ``text`` (null: empty, so the end id
    alone); other columns are ignored.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` and, with ``keep_ids``, ``ids`` (unsigned 32-bit little-endian).
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(lambda x: _pieces(x, tokenizer, end_id, capacity, keep_ids),
                           _PIECES + ", ids binary" * keep_ids)


def _filling(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """Up to ``most`` (1 to 3) lengths that are left and add up to ``gap``, the longest first."""
    if left[gap]:
        return (gap,)
    lengths = np.flatnonzero(left[:gap])[::-1]
    for first in ((), (0,), (0, *lengths.tolist()))[most - 1]:
        rest = gap - first
        others = lengths[(2 * lengths >= rest) & (lengths < rest)]
        if first:
            others = others[others <= first]
        for a in others[left[rest - others] > 0].tolist():
            found = tuple(x for x in (first, a, rest - a) if x)
            if all(left[x] >= n for x, n in Counter(found).items()):
                return found
    return None


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan that puts each length, from the longest down, where it leaves the least room."""
    room = defaultdict(list)  # free tokens -> [combination, sequences]
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            free = min((r for r in room if r >= length), default=capacity)
            group, sequences = room[free].pop() if room[free] else ((), n)
            if not room[free]:
                del room[free]
            each = min(free // length, n)
            used = min(sequences, n // each)
            n -= used * each
            room[free - each * length].append((group + (length,) * each, used))
            if group and sequences > used:
                room[free].append((group, sequences - used))
    return [x for groups in room.values() for x in groups]


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, and how many sequences get each; uses ``counts[length]`` pieces of every length.

    Single complements are taken for all lengths before pairs, and pairs before
    triples, so that short pieces stay for the gaps that need them.  After each
    of these steps the residual is packed by best fit, and the plan with the
    fewest sequences is returned.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    exact = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    plans = []
    for most in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            while left[length]:
                left[length] -= 1
                found = _filling(left, capacity - length, most)
                left[length] += 1
                if found is None:
                    break
                combination = Counter((length, *found))
                n = min(int(left[x]) // k for x, k in combination.items())
                for x, k in combination.items():
                    left[x] -= n * k
                exact.append(((length, *found), n))
        plans.append(exact + _best_fit(left, capacity))
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def _slots(plan, capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of ranks within a length: length and first rank as one sorted key, first sequence, offset."""
    rows, sequence, rank = [], 0, Counter()
    for group, n in plan:
        offset = 0
        for length in group:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += n
            offset += length
        sequence += n
    rows = np.array(sorted(rows) or [(0, 0, 0, 0)], np.int64)
    return (rows[:, 0] << 48) + rows[:, 1], rows[:, 1], rows[:, 2], rows[:, 3]


def _placed(batches: Iterator[pa.RecordBatch], slots):
    keys, ranks, sequences, offsets = slots
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
        table = batch.drop_columns(["rank"])
        yield pa.RecordBatch.from_arrays(
            [*table.columns, pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
            [*table.schema.names, "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024, group_rows: int = 200_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Reads ``pieces`` more than
    once, so they should be stored; ranks are taken in groups of about
    ``group_rows`` rows, which keeps every task small however common a length is.
    An empty table gives an empty table.
    """
    columns = [c for c in pieces.columns if c not in ("rank", "sequence_id", "offset")]
    ship_package(pieces.sparkSession)
    groups = 1 + pieces.count() // group_rows
    pieces = pieces.select(*columns).withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = _slots(packing_plan(totals, capacity), capacity)
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")
    ranked = (pieces.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy("doc_id", "piece")))
        .join(counts.withColumn("_before", before), ["length", "_group"])
        .select(*columns, (F.col("_rank") - 1 + F.col("_before")).cast("long").alias("rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    return ranked.mapInArrow(lambda x: _placed(x, slots), f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024,
                     keep_ids: bool = True) -> DataFrame:
    """``token_pieces`` of ``docs`` with their places in sequences; ``tokenizer`` as there."""
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = token_pieces(docs, tokenizer, end_id, capacity, keep_ids)
    if not keep_ids:
        return pack(scratch.store("pieces", pieces), capacity)
    # Ids take kilobytes a row, so only the other columns are sorted and ranked, and the places are joined to them.
    pieces = scratch.store("pieces", pieces.withColumn("_row", F.monotonically_increasing_id()))
    places = scratch.store("places", pack(pieces.drop("ids"), capacity).select("_row", "sequence_id", "offset"))
    return pieces.join(places.hint("shuffle_hash"), "_row").drop("_row")
