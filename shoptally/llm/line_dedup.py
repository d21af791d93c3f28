"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

A batch of documents leaves a run: for each of its lines' keys, in order of
their hashes, the number of documents that have it and the largest of their
ids.  Some runs of one level are merged into one of the next, so a corpus of any
number of batches has few runs.  A batch's lines are then joined with the runs:
those without a match, or in the document that keeps the line, stay.
Everything is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoptally.llm.scratch import Scratch

_WHITE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["hash_a", "hash_b"]
_SALTS = 16


def _keyed(line: Column, least_chars: int) -> Column:
    """The line's two hashes, without outer white space and with A-Z as a-z; null for a short line."""
    bare = F.trim(line, F.lit(_WHITE))
    key = F.translate(bare, _UPPER, _UPPER.lower())
    return F.when(F.length(bare) >= least_chars,
                  F.struct(F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")))


class LineRuns:
    """Levels of sorted runs of (hash_a, hash_b, n_docs, last_id)."""

    def __init__(self, scratch: Scratch, fanout: int = 4):
        self.scratch, self.fanout = scratch, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.names: list[list[str]] = [[]]
        self.merges = 0

    def add(self, run: DataFrame) -> None:
        """Add a batch's run, and merge levels that are full."""
        self._put(0, run)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged, old = self._merged(self.levels[level]), self.names[level]
                self.levels[level], self.names[level] = [], []
                self._put(level + 1, merged)
                self.scratch.drop(*old)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
            self.names.append([])
        self.merges += 1
        name = f"run{self.merges}"
        self.levels[level].append(self.scratch.store(name, run.sortWithinPartitions(*_HASH)))
        self.names[level].append(name)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.union, runs).groupBy(*_HASH)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id")))

    def shared(self, least_docs: int) -> DataFrame:
        """Keys of lines in at least ``least_docs`` documents, and the document that keeps each."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("n_docs") >= least_docs).select(*_HASH, "last_id")


def drop_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batch_docs: int = 5_000_000) -> DataFrame:
    """Take lines that many documents share out of all but one of them.

    A line's key is the line without white space at its ends, A-Z as a-z.  A key
    of at least ``least_chars`` code points that at least ``least_docs`` documents
    have loses all its lines except in the document with the largest ``doc_id``.

    ``docs`` has an integer ``doc_id`` and ``text``; null counts as empty, which is
    one empty line.  Returns all columns of ``docs`` with the remaining lines as
    ``text``, and ``n_lines`` (before) and ``n_dropped``.  A row without ``doc_id``
    keeps its lines and counts for none; rows that share an id are one document.
    """
    scratch = Scratch(docs.sparkSession, "line_dedup")
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1)
    keys = (docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.transform(lines, lambda x: _keyed(x, least_chars))))
            .filter("col IS NOT NULL").select("doc_id", "pos", "col.*"))
    keys = scratch.store("keys", keys)

    # All batches' runs are counted in one pass; each is then added by itself.
    batches = 1 + docs.count() // batch_docs
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    counted = scratch.store("counted", keys.select(batch, "doc_id", *_HASH).distinct().groupBy("batch", *_HASH).agg(
        F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_id")))
    runs = LineRuns(scratch)
    for i in range(batches):
        runs.add(counted.filter(F.col("batch") == i).drop("batch"))

    # A line may be in a third of all documents, so each shared key is there once for each salt.
    shared = runs.shared(least_docs).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    dropped = (keys.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_SALTS))).join(shared, [*_HASH, "salt"])
               .filter("doc_id != last_id").groupBy("doc_id").agg(F.collect_set("pos").alias("gone")))
    found = (docs.select(F.struct(*others).alias("row"), "doc_id", lines.alias("lines"))
             .join(dropped, "doc_id", "left"))
    kept = F.filter("lines", lambda line, i: ~F.array_contains("gone", i))
    found = found.select(
        "row", F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"))
    return found.select(*(F.col("row").getField(c).alias(c) for c in others), "text", "n_lines", "n_dropped")
