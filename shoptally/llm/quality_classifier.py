"""Text quality learned from labelled documents: logistic regression on hashed word n-grams.

A text is a sparse vector: its runs of one and two words, and of one to three
word shapes, each hashed to one of ``BUCKETS`` places.  A shape is the word
with every letter replaced by ``a`` or ``A`` and every digit by ``0``, marked
if the word repeats the one before, so that what is learned of capitals,
symbols and repetition also holds for words never seen.  A place's value is
the logarithm of its count, and each text's vector has length 1.

Training follows the regularised leader, one example after another: the
weights always minimise the loss of all examples so far (with L1 and L2
penalties), and a weight's steps shrink as its own gradients add up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import SPACE, Part, keys, mixed, parts, runs, span_hashes

BUCKETS = 1 << 20
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SHAPE = np.arange(1, 257, dtype=np.uint64)
_SHAPE[97:123] = _SHAPE[97]
_SHAPE[65:91] = _SHAPE[65]
_SHAPE[48:58] = _SHAPE[48]
_SHAPE[128:] = _SHAPE[97]


def text_vectors(part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places and values of each row's vector, and where each row's begin (and the last's end).

    Place 0 has value 1 in every row, so a text without words has it alone.
    """
    starts, ends, firsts = runs(~SPACE[part.data], part.bounds)
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)).astype(np.uint64)
    word = span_hashes(part.data, starts, ends, _LOWER)
    shape = span_hashes(part.data, starts, ends, _SHAPE)
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (rows[1:] == rows[:-1])
    shape[again] ^= np.uint64(0x5555)

    found = [np.zeros(0, np.uint64)]
    for kind, (hashes, longest) in enumerate(((word, 2), (shape, 3))):
        total = np.full(len(hashes), np.uint64(kind))
        for i, key in enumerate(keys(longest, seed=11)[:len(hashes)]):
            n = len(hashes) - i
            total = total[:n] + hashes[i:] * key
            whole = rows[i:] == rows[:n]
            places = mixed(total + np.uint64(i))[whole] % np.uint64(BUCKETS - 1) + np.uint64(1)
            found.append(rows[:n][whole] * np.uint64(BUCKETS) + places)
    both, counts = np.unique(np.concatenate(found), return_counts=True)
    row, place = (both // np.uint64(BUCKETS)).astype(np.int64), (both % np.uint64(BUCKETS)).astype(np.int64)
    values = np.log1p(counts)
    n_rows = len(firsts) - 1
    values /= np.sqrt(np.bincount(row, values * values, n_rows))[row]
    # One more entry at the head of each row.
    bounds = np.searchsorted(row, np.arange(n_rows + 1))
    return np.insert(place, bounds[:-1], 0), np.insert(values, bounds[:-1], 1.0), bounds + np.arange(n_rows + 1)


class Leader:
    """Weights that follow the regularised leader, with a learning rate for each."""

    def __init__(self, rate: float = 0.5, l1: float = 0.0005, l2: float = 0.01):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[places]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(self.n[places])) / self.rate + self.l2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: float) -> None:
        """One example: ``places`` are distinct."""
        w = self.weights(places)
        gradient = (probability(w @ values) - label) * values
        n = self.n[places]
        self.n[places] = n + gradient * gradient
        self.z[places] += gradient - (np.sqrt(self.n[places]) - np.sqrt(n)) / self.rate * w


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _trained(batches):
    leader = Leader()
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for part in parts(batch.column(0)):
            places, values, bounds = text_vectors(part)
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                leader.learn(places[a:b], values[a:b], labels[part.first + i])
    yield pa.RecordBatch.from_arrays([pa.array([leader.weights().astype(np.float32).tobytes()])], ["weights"])


def _scored(batches, weights):
    for batch in batches:
        for part in parts(batch.column(1)):
            places, values, bounds = text_vectors(part)
            scores = probability(np.add.reduceat(weights.value[places] * values, bounds[:-1]))
            ids = batch.column(0).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64())], batch.schema.names[:1] + ["score"])


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 10_000, passes: int = 4) -> np.ndarray:
    """Learn the weights of all places from documents with a label.

    At most ``most_labels`` labelled documents are used, chosen by a hash of
    their ids, so that training takes the same time for any corpus; they are
    read in a fixed order ``passes`` times, by one task that holds a batch of
    texts at a time.  ``labels`` has ``doc_id`` and ``label`` (0 or 1); null
    labels don't count, and the lowest of several holds.  Of rows that share an
    id the least text counts.  Without labels all weights are 0, and all scores 0.5.
    """
    ship_package(docs.sparkSession)
    labels = (labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
              .groupBy("doc_id").agg(F.min("label").cast("double").alias("label")))
    order = F.xxhash64("doc_id")
    sample = (docs.select("doc_id").distinct().join(labels, "doc_id")
              .orderBy(order, "doc_id").limit(most_labels))
    texts = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(sample), "doc_id")  # of most_labels rows at most
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    examples = (texts.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
                .repartition(1).sortWithinPartitions("pass", order, "doc_id"))
    trained = examples.select("text", "label").mapInArrow(_trained, "weights binary").first()
    return np.frombuffer(trained.weights, np.float32) if trained else np.zeros(BUCKETS, np.float32)


def quality_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability that a text is of the kind labelled 1, for every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts have the score of a text without words.  Repeated rows and null
    ids stay as they are.  Returns ``doc_id`` and ``score``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda x: _scored(x, shared), f"doc_id {kind}, score double")
