"""Scores of texts under a bigram model whose counts are held by a log-frequency Bloom filter.

A pair of words seen c times enters the filter once for each of the levels that
c reaches: one for 1, then two per doubling from 2 on.  A probe goes up the levels until one is
missing and so recovers the count to within a factor of 1.4, from a few bits a pair.  Word counts
are exact.  They find their way to the texts by way of distinct words: documents
are stored in blocks of some megabytes, each asks once for each word it has.

The filter is made in segments, by hash of the pair.  Their number grows with
the corpus; one pass over the texts takes as many segments as a broadcast may
hold and scores the pairs that belong to them, so a larger model takes more
passes and no more memory.  Each pass stores its scores and releases its part of
the filter before the next begins.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import mixed, parts, words

_BLOCK_BYTES = 4 << 20
_AT_ONCE = 1 << 18
_SEGMENT_TOKENS = 4 << 20  # of the corpus for each segment
_BITS, _PROBES = 10, 4  # bits of the filter for each entry, and probes for each
_END = np.uint64(0x5DEECE66D)
_PAIR = np.uint64(0xD1342543DE82EF95)

_BLOCKS = "block string, doc_ids array<long>, trained array<boolean>, lengths array<long>, words binary, tokens binary"
_COUNTS = "segment long, block string, keys binary, counts binary"


def _u64(column, i) -> np.ndarray:
    return np.frombuffer(column[i].as_buffer(), np.uint64)


def _blocks(batches):
    """Texts as numbers of distinct words: one row for some megabytes of text, rows of (doc_id, text, trained)."""
    for batch in batches:
        for part in parts(batch.column(1), _BLOCK_BYTES):
            found = words(part)
            ends = found.firsts[1:] + np.arange(len(found.firsts) - 1)
            hashes = np.full(len(found.hashes) + len(ends), _END)
            inside = np.ones(len(hashes), bool)
            inside[ends] = False
            hashes[inside] = found.hashes
            distinct, tokens = np.unique(hashes, return_inverse=True)
            rows = slice(part.first, part.last)
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "doc_ids": [batch.column(0)[rows].to_pylist()],
                "trained": [batch.column(2)[rows].to_pylist()], "lengths": [(np.diff(found.firsts) + 1).tolist()],
                "words": [distinct.tobytes()], "tokens": [tokens.astype(np.uint32).tobytes()]},
                schema=pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("trained", pa.list_(pa.bool_())),
                                  ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("tokens", pa.binary())]))


def _before(tokens: np.ndarray) -> np.ndarray:
    """The word before each token; the end of the text before it for the first, whichever text that is."""
    return np.concatenate((tokens[-1:], tokens[:-1]))


def _pairs(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(hashes[_before(tokens)] * _PAIR + hashes[tokens])


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)


def _by_segment(block: str, keys: np.ndarray, counts: np.ndarray, segments: int, kept) -> pa.RecordBatch:
    """Rows of ``_COUNTS`` from sorted keys, of which the type ``kept`` is kept."""
    cuts = np.searchsorted(_segment(keys, segments), np.arange(segments + 1))
    rows = [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    keys, counts = keys.astype(kept), counts.astype(np.uint32)
    return pa.RecordBatch.from_arrays(
        [pa.array([s for s, _, _ in rows], pa.int64()), pa.array([block] * len(rows), pa.string()),
         pa.array([keys[a:b].tobytes() for _, a, b in rows], pa.binary()),
         pa.array([counts[a:b].tobytes() for _, a, b in rows], pa.binary())], ["segment", "block", "keys", "counts"])


def _counted(batches, segments: int, pairs: bool):
    """For each segment, a block's distinct words, or pairs of words, with their counts in training texts.

    Pairs are told apart by the segment and 32 bits, which mixes up fewer than the filter does.
    """
    for batch in batches:
        for i in range(len(batch)):
            block, hashes = batch.column("block")[i].as_py(), _u64(batch.column("words"), i)
            tokens = np.frombuffer(batch.column("tokens")[i].as_buffer(), np.uint32)
            trained = np.repeat(np.array(batch.column("trained")[i].as_py(), bool), batch.column("lengths")[i].as_py())
            if pairs:
                keys, counts = np.unique(_pairs(hashes, tokens)[trained], return_counts=True)
                yield _by_segment(block, keys, counts, segments, np.uint32)
            else:
                yield _by_segment(block, hashes, np.bincount(tokens[trained], minlength=len(hashes)), segments, np.uint64)


def _answers(table: pa.Table) -> pa.Table:
    """The total count of every word that a block asked for; the first row also has the segment's distinct and all words."""
    keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]])
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["counts"]])
    _, place = np.unique(keys, return_inverse=True)
    total = np.bincount(place, weights=counts).astype(np.int64)
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["keys"]])
    rest = [0] * (len(ends) - 1)
    return pa.table({"block": table["block"], "segment": table["segment"],
                     "counts": pa.array([x.tobytes() for x in np.split(total[place], ends[:-1])], pa.binary()),
                     "n_distinct": pa.array([int(np.count_nonzero(total)), *rest], pa.int64()),
                     "n_tokens": pa.array([int(total.sum()), *rest], pa.int64())})


def _places(keys: np.ndarray, level: np.ndarray, sizes) -> np.ndarray:
    """The filter's bits for a key at a level, one row for each probe."""
    first = mixed(keys.astype(np.uint32) + level.astype(np.uint64) * _PAIR)
    step = mixed(first) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * step) % sizes for i in range(_PROBES)])


def _levels(counts: np.ndarray) -> np.ndarray:
    """The number of levels that each count reaches."""
    return np.where(counts > 1, np.floor(2 * np.log2(np.maximum(counts, 2) / 2) + 1e-9) + 2, counts).astype(np.uint8)


def _filter_segment(table: pa.Table) -> pa.Table:
    """The segment's part of the filter, which holds every pair seen in training, and how many were seen once.

    Keys and counts are sorted as one number each, and levels worked out in slices, to need little memory.
    """
    found = np.concatenate([np.frombuffer(k.as_buffer(), np.uint32).astype(np.uint64) << np.uint64(32)
                            | np.frombuffer(c.as_buffer(), np.uint32) for k, c in zip(table["keys"], table["counts"])])
    found.sort()
    keys = (found >> np.uint64(32)).astype(np.uint32)
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    found &= np.uint64(0xFFFFFFFF)
    keys, total = keys[firsts], np.add.reduceat(found, firsts)
    del found, firsts
    slices = [slice(i, i + _AT_ONCE) for i in range(0, len(keys), _AT_ONCE)]
    level = np.concatenate([_levels(total[x]) for x in slices])
    size = 8 * (int(level.sum(dtype=np.int64)) * _BITS // 8 + 8)
    bits = np.zeros(size, bool)
    for x in slices:
        n = level[x].astype(np.int64)
        levels = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        bits[_places(np.repeat(keys[x], n), levels, np.uint64(size)).ravel()] = True
    return pa.table({"segment": table["segment"][:1], "n_single": pa.array([int(np.count_nonzero(total == 1))], pa.int64()),
                     "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


class LogFrequencyFilter:
    """Segments of the filter; recovers the quantised counts of pairs that belong to them."""

    def __init__(self, segments: int, found: dict[int, bytes]):
        self.segments = segments
        self.sizes, self.offsets = np.zeros(segments, np.uint64), np.zeros(segments, np.uint64)
        offset = 0
        for segment, bits in found.items():
            self.sizes[segment], self.offsets[segment] = 8 * len(bits), offset
            offset += 8 * len(bits)
        self.bits = np.frombuffer(b"".join(found.values()), np.uint8)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The least count of each pair's highest level, 0 for a pair never seen, -1 for other segments' pairs."""
        return np.concatenate([self._counts(pairs[i:i + _AT_ONCE]) for i in range(0, max(len(pairs), 1), _AT_ONCE)])

    def _counts(self, pairs: np.ndarray) -> np.ndarray:
        segment = _segment(pairs, self.segments)
        out = np.where(self.sizes[segment] > 0, 0.0, -1.0)
        left, level = np.flatnonzero(out == 0), 0
        while len(left):
            owner = segment[left]
            places = _places(pairs[left], np.array([level]), self.sizes[owner]) + self.offsets[owner]
            there = np.ones(len(left), bool)
            for place in places:
                there &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[there]
            out[left] = 2 * 2 ** ((level - 1) / 2) if level else 1
            level += 1
        return out


def _scorer(held, total: int, distinct: int, weight: float):
    """The function that scores a block, for a broadcast filter."""
    return lambda table, answers: _scored(table, answers, held.value, total, distinct, weight)


def _scored(table: pa.Table, answers: pa.Table, held: LogFrequencyFilter, total: int, distinct: int,
            weight: float) -> pa.Table:
    """Scores of a block's documents; ``answers`` are the counts of its words, by segment and so in the words' order."""
    out = []
    counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in answers.sort_by("segment")["counts"]])
    for i in range(table.num_rows):
        hashes = np.frombuffer(table["words"][i].as_buffer(), np.uint64)
        tokens = np.frombuffer(table["tokens"][i].as_buffer(), np.uint32)
        single = (counts + 0.1) / (total + 0.1 * (distinct + 1))
        pair = held.counts(_pairs(hashes, tokens))
        mine = pair >= 0
        before = counts[_before(tokens)]
        pair = np.minimum(np.minimum(pair, before), counts[tokens])  # a pair is no more frequent than its words
        share = np.where(before > 0, weight, 0)
        probability = share * np.maximum(pair, 0) / np.maximum(before, 1) + (1 - share) * single[tokens]
        firsts = np.concatenate(([0], np.cumsum(table["lengths"][i].as_py())[:-1]))
        out.append(pa.table({
            "doc_id": pa.array(table["doc_ids"][i].as_py(), pa.int64()),
            "trained": pa.array(table["trained"][i].as_py(), pa.bool_()),
            "row": pa.array([f"{table['block'][i]}:{k}" for k in range(len(firsts))]),
            "n_tokens": pa.array(table["lengths"][i].as_py(), pa.int64()),
            "n_known": np.add.reduceat((counts[tokens] > 0).astype(np.int64), firsts),
            "base_score": np.add.reduceat(np.log10(single)[tokens], firsts),
            "score": np.add.reduceat(np.where(mine, np.log10(probability), 0.0), firsts)}))
    return pa.concat_tables(out)


def language_model_scores(docs: DataFrame, trained, broadcast_bytes: int = 128 << 20) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``trained`` holds.

    ``docs`` has an integer ``doc_id`` and ``text`` (null: empty); ``trained`` is
    a condition on its columns, null counting as false.  A text's tokens are its
    words, A-Z as a-z, and one end.  A word w after v has probability
    x * c(v w) / c(v) + (1 - x) * p(w), c(v w) from the filter and p(w) the base
    model: (c(w) + 0.1) / (N + 0.1 * (V + 1)) for N training tokens, V of them
    distinct.  x comes from the training counts: the share of all pairs that were
    seen more than once, which is how often the next pair is a known one (Good and
    Turing).  After a word that training lacks, the base model decides alone.  The
    driver holds at most about ``broadcast_bytes`` of the filter at a time.
    Rows without ``doc_id`` and repeated rows are texts like all others.

    Returns, per row of ``docs``: ``doc_id``, ``held_out`` (not trained on),
    ``n_tokens``, ``n_known`` (tokens with a count), ``train_tokens`` (N),
    ``base_score`` and ``score``, sums over the text's tokens.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language_model")
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(trained, F.lit(False)).alias("trained"))
    blocks = scratch.store("blocks", docs.mapInArrow(_blocks, _BLOCKS))
    tokens = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    segments = 1 + int(tokens) // _SEGMENT_TOKENS
    columns = blocks.select("block", "trained", "lengths", "words", "tokens")
    answers = scratch.store("answers", columns.mapInArrow(lambda x: _counted(x, segments, False), _COUNTS)
                            .groupBy("segment").applyInArrow(
        _answers, "block string, segment long, counts binary, n_distinct long, n_tokens long"))
    filters = scratch.store("filters", columns.mapInArrow(lambda x: _counted(x, segments, True), _COUNTS)
                            .groupBy("segment").applyInArrow(_filter_segment, "segment long, n_single long, bits binary"))
    distinct, total = (x or 0 for x in answers.agg(F.sum("n_distinct"), F.sum("n_tokens")).first())
    single = filters.agg(F.sum("n_single")).first()[0] or 0
    weight = 1 - (single + 1) / (total + 2)  # below 1, so that no text is impossible

    # Passes, each over as many segments as fit into one broadcast.
    sizes = filters.select("segment", F.octet_length("bits").alias("n")).orderBy("segment").collect()
    passes, filled = [[]], 0
    for segment, n in sizes:
        if passes[-1] and filled + n > broadcast_bytes:
            passes, filled = [*passes, []], 0
        passes[-1].append(segment)
        filled += n
    scores = None
    for i, chosen in enumerate(passes):
        found = {r.segment: bytes(r.bits) for r in filters.filter(F.col("segment").isin(chosen)).collect()} if chosen else {}
        held = spark.sparkContext.broadcast(LogFrequencyFilter(segments, found))
        del found
        part = scratch.store(f"scores{i}", blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            _scorer(held, total, distinct, weight),
            "doc_id long, trained boolean, row string, n_tokens long, n_known long, base_score double, score double"))
        held.destroy()
        scores = part if scores is None else scores.union(part)
    if len(passes) > 1:
        same = ("doc_id", "trained", "n_tokens", "n_known", "base_score")
        scores = scores.groupBy("row").agg(*(F.first(c).alias(c) for c in same), F.sum("score").alias("score"))
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
