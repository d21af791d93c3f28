"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes.

Every token ends at a byte offset of its text.  Where both tokenizers end a
token, the text can be cut into groups that both cover whole.  The shorter of
the two lists of ends is looked up in the longer one by galloping: steps that
double, then a binary search in the last step.  Equal ends cut the groups, and
the ranks found for a token's two ends tell which tokens of the other list
overlap it.

Both tokenizers always end a token before a space that follows a character.  So
each search starts at its word, many go on at once, and a task aligns each
distinct word only once.
"""

from __future__ import annotations

import functools
import hashlib
import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import SPACE, Part, parts, span_hashes

_BYTES = np.arange(1, 257, dtype=np.uint64)
_MOST_WORDS = 300_000  # distinct words whose alignment a task remembers
_SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def gallop(ends: np.ndarray, targets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each target, the index of the first of the ascending ``ends`` that is at least as great.

    Each search starts at its own place in ``firsts``; no end before it is as great, and the last end is."""
    low, high, step = firsts.copy(), firsts.copy(), 1
    going = np.flatnonzero(ends[high] < targets)
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        step *= 2
        going = going[ends[high[going]] < targets[going]]
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        less = ends[middle] < targets[going]
        low[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[low[going] < high[going]]
    return low


class Side(NamedTuple):
    """One tokenizer's ids, the byte offsets where their tokens end, and the index of each word's first token."""

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


class Alignment(NamedTuple):
    """Indexes of the tokens that overlap, in order, and for each group its last token of either side."""

    links: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]


def align(a: Side, b: Side) -> Alignment:
    """Align two tokenizations of the same words."""
    if len(b.ids) < len(a.ids):
        links, groups = align(b, a)
        return Alignment(links[::-1], groups[::-1])
    counts = np.diff(np.append(a.firsts, len(a.ids)))
    last = gallop(b.ends, a.ends, np.repeat(b.firsts, counts))
    common = b.ends[last] == a.ends
    first = np.concatenate(([0], (last + common)[:-1]))
    many = last + 1 - first
    before = np.cumsum(many) - many
    links = np.repeat(np.arange(len(a.ids)), many), np.arange(many.sum()) + np.repeat(first - before, many)
    return Alignment(links, (np.flatnonzero(common), last[common]))


_DIGITS = [str(i).encode() + b"," for i in range(1 << 16)]
_DIGIT_ENDS = np.cumsum([0, *map(len, _DIGITS)])
_DIGITS = np.frombuffer(b"".join(_DIGITS), np.uint8)


def groups_text(a: Side, b: Side, groups: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;``, one after another, and where each ends in the text."""
    group = [np.repeat(np.arange(len(x)), np.diff(x, prepend=-1)) for x in groups]
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    ids = np.concatenate([a.ids, b.ids])[order]
    lengths = _DIGIT_ENDS[ids + 1] - _DIGIT_ENDS[ids]
    ends = np.cumsum(lengths)
    text = _DIGITS[np.arange(ends[-1]) + np.repeat(_DIGIT_ENDS[ids] - ends + lengths, lengths)]
    a_ends, b_ends = (ends[groups[0] + np.concatenate(([0], groups[1][:-1] + 1))], ends[groups[0] + groups[1] + 1])
    text[a_ends - 1], text[b_ends - 1] = ord("|"), ord(";")
    return text.tobytes(), b_ends


class _Tokens:
    """Ids of words, each read with a space before it."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a_lengths = np.zeros(self.a.get_vocab_size(), np.int64)
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_lengths[i] = len(token)  # a character for each byte
        self.b = SentencePieceProcessor(model_proto=model)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.b_lengths = np.array([len(x) for x in self.b_bytes])

    def in_a(self, words: list[str], ends: np.ndarray) -> Side:
        """A reads many words at once, as a text: only white space at a word's end could join the next word's."""
        texts, some = [], []
        for word in words:
            some.append(word)
            if not word or word[-1].isspace() or len(some) == 64:
                texts.append(" " + " ".join(some))
                some = []
        if some:
            texts.append(" " + " ".join(some))
        found = self.a.encode_batch_fast(texts, add_special_tokens=False)
        return self._side(np.fromiter(chain.from_iterable(x.ids for x in found), np.int64), self.a_lengths, ends)

    def in_b(self, words: list[str]) -> list[list[int]]:
        return [x or [self.b.piece_to_id("▁")] for x in self.b.encode(words, num_threads=1)]

    @staticmethod
    def _side(ids: np.ndarray, lengths: np.ndarray, word_ends: np.ndarray) -> Side:
        ends = np.cumsum(lengths[ids])
        return Side(ids, ends, np.concatenate(([0], np.searchsorted(ends, word_ends[:-1]) + 1)))

    def read(self, words: list[str]) -> tuple[np.ndarray, Side, Side]:
        """Which words B leaves as they are, and both sides of these."""
        raw, in_b = [b" " + x.encode() for x in words], self.in_b(words)
        same = np.ones(len(words), bool)
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(in_b))) != b"".join(raw):
            same = np.array([b"".join(map(self.b_bytes.__getitem__, x)) == y for x, y in zip(in_b, raw)])
            words, raw, in_b = ([x for x, ok in zip(xs, same) if ok] for xs in (words, raw, in_b))
        if not words:
            nothing = Side(*[np.zeros(0, np.int64)] * 3)
            return same, nothing, nothing
        ends = np.cumsum([len(x) for x in raw])
        return same, self.in_a(words, ends), self._side(np.fromiter(chain.from_iterable(in_b), np.int64), self.b_lengths, ends)


def _spaces(part: Part) -> np.ndarray:
    """Where spaces follow a character of their row that surely isn't white."""
    data = part.data
    cut = data == 32
    cut[1:] &= ~SPACE[data[:-1]] & (data[:-1] > 32)
    cut[2:] &= data[:-2] != 0xC2  # white space beyond ASCII has two bytes from C2, or three from E1 to E3
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    cut[part.bounds[:-1][part.bounds[1:] > part.bounds[:-1]]] = False
    return np.flatnonzero(cut)


class Counts(NamedTuple):
    """Pairs of ids in ascending order, how often each overlaps, and whether no pair with the same second id does so more often."""

    pairs: np.ndarray
    count: np.ndarray
    best: np.ndarray


class Aligner:
    """Aligns the texts of a part, each distinct word once; slot ``i`` holds what is known of the ``i``-th word met."""

    def __init__(self, definition: str, model: bytes):
        self.tokens = _Tokens(definition, model)
        self.forget()

    def forget(self, counts: Counts | None = None) -> None:
        """Drop all words; from now on the links of new ones are looked up in ``counts``, or kept if there are none."""
        self.counts = counts
        self.slots: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.links: list[tuple[np.ndarray, np.ndarray]] = []  # pairs of ids, and their words' slots
        self.sums = np.zeros((1024, len(_SUMS)), np.int64)
        self.known = np.zeros(1024, bool)

    def _add(self, keys: list[int], words: list[str]) -> None:
        first = len(self.slots)
        self.slots.update(zip(keys, range(first, first + len(keys))))
        while len(self.slots) > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        same, a, b = self.tokens.read(words)
        self.known[first:len(self.slots)] = same
        slots = first + np.flatnonzero(same)
        if not len(slots):
            self.groups += [b""] * len(words)
            return
        links, groups = align(a, b)
        pairs = a.ids[links[0]] << 32 | b.ids[links[1]]
        n_a = np.diff(a.firsts, append=len(a.ids))
        if self.counts is None:
            self.links.append((pairs, np.repeat(slots, n_a)[links[0]]))
            return
        at = np.minimum(np.searchsorted(self.counts.pairs, pairs), len(self.counts.pairs) - 1)
        here = self.counts.pairs[at] == pairs
        first_links = np.searchsorted(links[0], a.firsts)
        first_groups = np.searchsorted(groups[0], a.firsts)
        self.sums[slots] = np.stack([
            n_a, np.diff(b.firsts, append=len(b.ids)), np.diff(first_groups, append=len(groups[0])),
            np.diff(first_links, append=len(pairs)), np.add.reduceat(here & self.counts.best[at], first_links, dtype=np.int64),
            np.add.reduceat(here * self.counts.count[at], first_links)], axis=1)
        text, ends = groups_text(a, b, groups)
        ends = np.append(ends[first_groups[1:] - 1], len(text)).tolist()
        found = iter([text[i:j] for i, j in zip([0, *ends], ends)])
        self.groups += [next(found) if ok else b"" for ok in same.tolist()]

    def read(self, part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slot of each word, where each row's words begin (and the last's end), and which rows have tokens."""
        filled = part.bounds[1:] > part.bounds[:-1]
        spaces, heads = _spaces(part), part.bounds[:-1][filled]
        # A word begins after its space, and a row's first word at the row's head: the space before it is implied.
        places = np.concatenate([heads, spaces])
        order = np.argsort(places, kind="stable")
        places = places[order]
        starts = places + (order >= len(heads))
        ends = np.append(places[1:], len(part.data))
        hashes = np.zeros(len(places), np.uint64)
        some = ends > starts
        hashes[some] = span_hashes(part.data, starts[some], ends[some], _BYTES)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.slots]
        for i in range(0, len(new), 16384):
            some = new[i:i + 16384]
            self._add([keys[x] for x in some], [part.data[starts[at[x]]:ends[at[x]]].tobytes().decode("utf-8", "replace")
                                                for x in some])
        slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[inverse]
        firsts = np.searchsorted(places, part.bounds)
        unknown = np.concatenate(([0], np.cumsum(~self.known[slots])))[firsts]
        return slots, firsts, filled & (unknown[1:] == unknown[:-1])


@functools.lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _linked(batches, definition: str, model: bytes):
    """How often each pair of ids overlaps in a task's texts."""
    aligner = _aligner(definition, model)
    aligner.forget()
    used = np.zeros(0, np.int64)  # how often each word occurs

    def summed():
        if not aligner.links:
            return
        pairs, slots = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*aligner.links, strict=True))
        order = np.argsort(pairs)
        pairs, firsts = np.unique(pairs[order], return_index=True)
        counts = np.add.reduceat(used[slots[order]], firsts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "count"])

    for batch in batches:
        for part in parts(batch.column(0)):
            slots, firsts, valid = aligner.read(part)
            before, used = used, np.bincount(slots[np.repeat(valid, np.diff(firsts))], minlength=len(aligner.slots))
            used[:len(before)] += before
            if len(used) > _MOST_WORDS:
                yield from summed()
                aligner.forget()
                used = np.zeros(0, np.int64)
    yield from summed()


def _aligned(batches, definition: str, model: bytes, counts):
    """The sums of each text; the last two are added to those that came with it."""
    aligner = _aligner(definition, model)
    aligner.forget(Counts(*counts.value))
    for batch in batches:
        for part in parts(batch.column(1)):
            if len(aligner.slots) > _MOST_WORDS:
                aligner.forget(Counts(*counts.value))
            slots, firsts, valid = aligner.read(part)
            total = np.concatenate([np.zeros((1, len(_SUMS)), np.int64), np.cumsum(aligner.sums[slots], axis=0)])
            sums = np.where(valid[:, None], total[firsts[1:]] - total[firsts[:-1]], 0)
            slots = slots.tolist()
            digests = [hashlib.sha256(b"".join([aligner.groups[x] for x in slots[a:b]])[:-1]).hexdigest() if ok
                       else "" for a, b, ok in zip(firsts[:-1].tolist(), firsts[1:].tolist(), valid.tolist())]
            rows = batch.slice(part.first, part.last - part.first)
            sums[:, -2] += rows.column(2).to_numpy()
            sums[:, -1] += rows.column(3).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *(pa.array(x) for x in sums.T.copy()), pa.array(digests, pa.string())],
                [*batch.schema.names[:2], *_SUMS, "groups_sha256"])


def link_counts(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How often each pair of ids overlaps in all texts: ``a_id``, ``b_id``, ``count``, and ``best``, whether no
    other ``a_id`` overlaps this ``b_id`` more often."""
    ship_package(docs.sparkSession)
    links = docs.select(F.col("text").cast("string")).mapInArrow(
        lambda x: _linked(x, definition, model), "pair long, count long")
    highest = F.max("count").over(Window.partitionBy("b_id"))
    return (links.groupBy("pair").agg(F.sum("count").alias("count"))
            .select(F.shiftright("pair", 32).cast("int").alias("a_id"),
                    F.col("pair").bitwiseAND((1 << 32) - 1).cast("int").alias("b_id"), "count")
            .withColumn("best", F.col("count") == highest))


def aligned_tokens(docs: DataFrame, definition: str, model: bytes, most_pairs: int = 4_000_000) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows and null ids stay.  ``definition`` is the content of a byte-level
    tokenizer's file (A), ``model`` that of a sentencepiece model whose pieces
    hold spaces only at their start (B).  Both read a text with a space before
    it.  Null and empty texts have no tokens, nor have texts whose bytes B
    changes; their sums are 0 and their digest is empty.

    Returns per row ``doc_id``, the numbers ``n_a`` and ``n_b`` of tokens,
    ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_best``
    (links of ids that are linked most often for their B id), ``count_sum`` (how
    often the ids of all links are linked in the corpus) and ``groups_sha256``,
    the digest of the groups' ids written as ``a1,a2|b1;a3|b2,b3``.

    The counts of pairs are sent to the tasks ``most_pairs`` at a time (80 MB).
    There are as many as the vocabularies allow, mostly under one such slice;
    each further slice takes another pass over the texts.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token_alignment")
    counts = scratch.store("links", link_counts(docs, definition, model))
    slices = max(1, -(-counts.count() // most_pairs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, {', '.join(f'{x} long' for x in _SUMS)}, groups_sha256 string"
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for i in range(slices):
        if i:
            rows = scratch.store(f"slice{i}", rows).select("doc_id", "text", "n_best", "count_sum")
        some = counts.filter(F.pmod("b_id", F.lit(slices)) == i).toArrow()
        pairs = some["a_id"].to_numpy().astype(np.int64) << 32 | some["b_id"].to_numpy()
        order = np.argsort(pairs)
        shared = spark.sparkContext.broadcast(
            tuple(Counts(pairs[order], some["count"].to_numpy()[order], some["best"].to_numpy()[order])))
        rows = rows.mapInArrow(functools.partial(_aligned, definition=definition, model=model, counts=shared), schema)
    return rows.drop("text")
