"""Benchmark items in documents, copied or paraphrased, found by latent semantic retrieval.

Benchmark items are cut into passages of a few dozen words.  A randomised
singular value decomposition of their TF-IDF vectors, whose products Spark sums
over the passages, gives a space of few dimensions.  Every passage of every
document is compared there with the items' by cosine.  Documents near an item
are then held to its words: the longest common subsequence must cover a good
part of the item, and most of its rarest words, which carry the answer, must
be there.

Items of a few words are too short for that.  They are looked for word by word,
where they stand by themselves: as a sentence, a line or a whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import Part, Words, parts, shingles, words

_BUCKETS = 1 << 18
_STEP, _STEPS = 8, 3  # a document's passages are _STEPS runs of _STEP words, one beginning with every run
_PASSAGE = _STEP * _STEPS
_AT_ONCE = 2048


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _frequencies(batches):
    """In how many texts of each part the buckets of words occur."""
    for batch in batches:
        for part in parts(batch.column(0), 8 << 20):
            found = words(part)
            row = np.repeat(np.arange(len(found.firsts) - 1), np.diff(found.firsts))
            seen = np.bincount(np.unique(row * _BUCKETS + _bucket(found.hashes)) % _BUCKETS, minlength=_BUCKETS)
            there = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], ["bucket", "n"])


def _rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each bucket of words, from all documents."""
    seen = docs.select("text").mapInArrow(_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = np.zeros(_BUCKETS), max(docs.count(), 1)
    seen = seen.toArrow()  # a row for each bucket at most
    found[seen["bucket"].to_numpy()] = seen["n"].to_numpy()
    return np.log((total + 1) / (found + 1)).astype(np.float32)


def _passages(n: int) -> list[tuple[int, int]]:
    """Runs of ``_PASSAGE`` words that cover an item of ``n`` words, each half of the next."""
    last = max(n - _PASSAGE, 0)
    return [(i, min(i + _PASSAGE, n)) for i in [*range(0, last, _PASSAGE // 2), last]]


def _vectors(hashes: np.ndarray, columns: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors of an item's passages over ``columns``, the buckets of all items."""
    bucket = _bucket(hashes)
    place, weight = np.searchsorted(columns, bucket), rarity[bucket]
    out = np.stack([np.bincount(place[a:b], weights=weight[a:b], minlength=len(columns)) for a, b in _passages(len(hashes))])
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _products(batches, columns, rarity, basis, squared: bool):
    """Sums over passages x: of x (x basis), or with ``squared`` of (x basis) (x basis), as rows of a matrix."""
    total = 0
    for batch in batches:
        for hashes in batch.column(0):
            x = _vectors(np.array(hashes.as_py(), np.int64).view(np.uint64), columns, rarity)
            near = x @ basis
            total = total + (near if squared else x).T @ near
    if not np.isscalar(total):
        there = np.flatnonzero(total.any(axis=1))  # words of other tasks' items have no part in it
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(list(total[there].astype(float)))], ["i", "row"])


def latent_basis(items: DataFrame, columns: np.ndarray, rarity: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, one column each (randomised SVD).

    ``items`` has ``hashes``, an item's words.  The matrix stays distributed; only
    products of the size of the result reach the driver.
    """
    def summed(basis, squared):
        rows = (items.select("hashes").mapInArrow(lambda x: _products(x, columns, rarity, basis, squared), "i long, row array<double>")
                .select("i", F.posexplode("row")).groupBy("i", "pos").agg(F.sum("col").alias("total")).toArrow())
        out = np.zeros((basis.shape[1] if squared else len(columns), basis.shape[1]))
        out[rows["i"].to_numpy(), rows["pos"].to_numpy()] = rows["total"].to_numpy()
        return out

    width = min(rank + 8, len(columns))
    basis = np.random.default_rng(11).standard_normal((len(columns), width)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(summed(basis, False))[0].astype(np.float32)
    sizes, turn = np.linalg.eigh(summed(basis, True))
    return (basis @ turn[:, np.argsort(-sizes)[:rank]]).astype(np.float32)


class Index(NamedTuple):
    """What the search of one group of items needs: a few hundred numbers for each word of theirs."""

    rarity: np.ndarray
    column: np.ndarray  # of a bucket, -1 if no item has it
    basis: np.ndarray
    queries: np.ndarray  # passages in the latent space, normalised
    owner: np.ndarray  # the item of each query
    item_ids: list
    items: list[np.ndarray]


def _index(items: DataFrame, rarity: np.ndarray, rank: int) -> Index:
    found = sorted(((r.item_id, np.array(r.hashes, np.int64).view(np.uint64)) for r in items.collect()), key=lambda x: repr(x[0]))
    columns = np.unique(np.concatenate([_bucket(x) for _, x in found]))
    basis = latent_basis(items, columns, rarity, rank)
    queries = [_vectors(x, columns, rarity) @ basis for _, x in found]
    column = np.full(_BUCKETS, -1, np.int32)
    column[columns] = np.arange(len(columns))
    owner = np.repeat(np.arange(len(found)), [len(x) for x in queries])
    queries = np.concatenate(queries)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    return Index(rarity, column, basis, queries, owner, [i for i, _ in found], [x for _, x in found])


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, a bit for each element of ``b``."""
    places: dict = {}
    for i, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << i
    every = (1 << len(b)) - 1
    free = every
    for x in a:
        match = free & places.get(x, 0)
        free = (free + match | free - match) & every
    return len(b) - free.bit_count()


def _near(found, index: Index, cosine: float):
    """Pairs (first word of a passage, item) whose latent vectors are near, with the passage's row."""
    length = np.diff(found.firsts)
    steps = -(-length // _STEP)
    row = np.repeat(np.arange(len(length)), steps)
    begin = found.firsts[row] + (np.arange(len(row)) - np.repeat(np.cumsum(steps) - steps, steps)) * _STEP
    end = np.minimum(begin + _PASSAGE, found.firsts[row + 1])
    bucket = _bucket(found.hashes)
    weight, column = index.rarity[bucket], index.column[bucket]
    energy = np.concatenate(([0.0], np.cumsum(weight.astype(float) ** 2)))
    shared = np.concatenate(([0.0], np.cumsum(np.where(column >= 0, weight, 0).astype(float) ** 2)))
    # A vector's cosine with an item is no more than the part of it that lies on words of items.
    able = np.flatnonzero(shared[end] - shared[begin] >= cosine ** 2 * np.maximum(energy[end] - energy[begin], 1e-9))
    for chunk in np.split(able, range(_AT_ONCE, len(able), _AT_ONCE)):
        if not len(chunk):
            continue
        n = end[chunk] - begin[chunk]
        first = np.cumsum(n) - n
        at = np.arange(n.sum()) - np.repeat(first - begin[chunk], n)
        near = np.add.reduceat(index.basis[column[at]] * np.where(column[at] >= 0, weight[at], 0)[:, None], first)
        near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-9)
        passage, query = np.nonzero(near @ index.queries.T >= cosine)
        pairs = np.unique(np.stack([chunk[passage], index.owner[query]]), axis=1)
        yield from zip(row[pairs[0]].tolist(), begin[pairs[0]].tolist(), pairs[1].tolist())


def _matches(batches, index: Index, cosine: float, common: float, answers: int):
    for batch in batches:
        out = []
        for part in parts(batch.column(1)):
            found, best, seen = words(part), {}, set()
            for row, begin, item in _near(found, index, cosine):
                text = index.items[item]
                first, last = found.firsts[row], found.firsts[row + 1]
                place = (row, item, (begin - first) // max(len(text) // 2, 1))
                if place in seen:
                    continue
                seen.add(place)
                begin = max(begin - len(text), first)
                region = found.hashes[begin:min(begin + 2 * len(text) + _PASSAGE, last)].tolist()
                share = common_subsequence(region, text.tolist()) / len(text)
                rarest = np.unique(text[np.argsort(-index.rarity[_bucket(text)], kind="stable")[:answers]]).tolist()
                if share >= common and 2 * len(set(rarest) & set(region)) > len(rarest):
                    best[row, item] = max(best.get((row, item), (0,)), (share, int(first - begin)))
            out += [(batch.column(0)[part.first + row].as_py(), item, share, -start) for (row, item), (share, start) in best.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in out], pa.int64()), pa.array([str(index.item_ids[x[1]]) for x in out], pa.string()),
             pa.array([x[2] for x in out], pa.float64()), pa.array([x[3] for x in out], pa.int64())],
            ["doc_id", "item_id", "common", "near_word"])


_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?:;", np.uint8))


def _alone(part: Part, found: Words, place: int, n: int, first: int, last: int) -> bool:
    """Whether ``n`` words from ``place`` on, in a row with words ``first`` to ``last``, are a sentence or line of their own."""
    def parted(i: int) -> bool:
        """Whether a sentence or line ends before word ``i``."""
        return (i in (first, last) or bool(_STOPS[part.data[found.ends[i - 1] - 1]])
                or 10 in part.data[found.ends[i - 1]:found.starts[i]])
    return parted(place) and parted(place + n)


def _short_matches(batches, items: dict[int, tuple[np.ndarray, list[str]]]):
    """``items`` has, by number of words, the ascending hashes of items and their ids."""
    for batch in batches:
        best: dict[tuple[int, str], int] = {}
        for part in parts(batch.column(1)):
            found = words(part)
            for n, (hashes, ids) in items.items():
                if len(found.hashes) < n:
                    continue
                runs = shingles(found.hashes, n)
                at = np.minimum(np.searchsorted(hashes, runs), len(hashes) - 1)
                for place in np.flatnonzero(hashes[at] == runs).tolist():
                    row = int(np.searchsorted(found.firsts, place, side="right")) - 1
                    first, last = int(found.firsts[row]), int(found.firsts[row + 1])
                    if place + n <= last and _alone(part, found, place, n, first, last):
                        for i in range(at[place], int(np.searchsorted(hashes, runs[place], side="right"))):
                            best.setdefault((part.first + row, ids[i]), place - first)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array([row for row, _ in best], pa.int64())), pa.array([i for _, i in best], pa.string()),
             pa.array([1.0] * len(best)), pa.array(list(best.values()), pa.int64())], ["doc_id", "item_id", "common", "near_word"])


def _short_index(items: DataFrame) -> dict[int, tuple[np.ndarray, list[str]]]:
    out: dict[int, list] = {}
    for r in items.collect():
        hashes = np.array(r.hashes, np.int64).view(np.uint64)
        out.setdefault(len(hashes), []).append((int(shingles(hashes, len(hashes))[0]), r.item_id))
    for found in out.values():
        found.sort(key=lambda x: x[0])
    return {n: (np.array([x for x, _ in found], np.uint64), [i for _, i in found]) for n, found in out.items()}


def _hashed(batches):
    for batch in batches:
        for part in parts(batch.column(1)):
            found = words(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.first:part.last],
                 pa.ListArray.from_arrays(pa.array(found.firsts.astype(np.int32)), pa.array(found.hashes.view(np.int64)))],
                ["item_id", "hashes"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, common: float = 0.5, answers: int = 5,
                      rank: int = 128, least_words: int = 8, group_words: int = 50_000) -> DataFrame:
    """Documents that hold an item of ``benchmark``, whole or reworded.

    ``docs`` has an integer ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored, null texts hold nothing and items
    without words are nowhere.  Returns one row for each row of ``docs`` and item
    in it: ``doc_id``, ``item_id`` (as its text), ``common``, the share of the
    item's words that occur in order, at least the parameter of that name, and
    ``near_word``, where to look.  More than half of the item's ``answers`` rarest
    words are there too.

    Items of fewer than ``least_words`` words, which running text has by chance,
    count only where all their words are a sentence, a line or a text of their own.

    Items are searched in groups of about ``group_words`` words, with a pass over
    the documents for each, which bounds what is sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.lower(F.col("text").cast("string")).alias("text")  # beyond A-Z, too: some copies are in capitals
    docs = docs.select(F.col("doc_id").cast("long"), text)
    items = (benchmark.select(F.col("item_id").cast("string"), text)
             .mapInArrow(_hashed, "item_id string, hashes array<long>").filter(F.size("hashes") > 0)
             .dropDuplicates())
    items = Scratch(spark, "benchmark_matches").store("items", items)
    schema = "doc_id long, item_id string, common double, near_word long"
    short, items = items.filter(F.size("hashes") < least_words), items.filter(F.size("hashes") >= least_words)
    out = spark.createDataFrame([], schema)
    for chosen in _groups(short, group_words):
        held = spark.sparkContext.broadcast(_short_index(chosen))
        out = out.union(docs.mapInArrow(_short_matcher(held), schema))
    if items.isEmpty():
        return out
    rarity = _rarity(docs)
    for chosen in _groups(items, group_words):
        # Few tasks for a group, as each returns a matrix with a row for every word that it has seen.
        held = spark.sparkContext.broadcast(_index(chosen.coalesce(4), rarity, rank))
        out = out.union(docs.mapInArrow(_matcher(held, cosine, common, answers), schema))
    return out


def _groups(items: DataFrame, group_words: int) -> Iterator[DataFrame]:
    """The items in groups of about ``group_words`` words; none is empty."""
    groups = -(-(items.agg(F.sum(F.size("hashes"))).first()[0] or 0) // group_words)
    for group in range(groups):
        chosen = items.filter(F.pmod(F.xxhash64("hashes"), F.lit(groups)) == group)
        if groups == 1 or not chosen.isEmpty():
            yield chosen


def _short_matcher(held):
    """The search for short items with a broadcast index."""
    return lambda batches: _short_matches(batches, held.value)


def _matcher(held, cosine, common, answers):
    """The search with a broadcast index."""
    return lambda batches: _matches(batches, held.value, cosine, common, answers)
