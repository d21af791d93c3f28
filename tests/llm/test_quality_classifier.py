"""The quality classifier on held-out texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from shoptally.llm.quality_classifier import Leader, quality_scores, text_vectors, train
from shoptally.llm.texts import parts

WORDS = "the a of river stone light walks carries quiet green house under over morning small finds keeps".split()


def made_up_text(rng, good):
    words = rng.choices(WORDS, k=rng.randrange(20, 80))
    if good:
        return " ".join(words) + "."
    return " ".join(rng.choice([w.upper() + "!!", w + " |", f"{w}$$$ {w}$$$"]) for w in words)


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 3 > 0), 9.0) for i in range(900)]
    docs = spark.createDataFrame(rows + [(5000, None, 1.0), (5001, "", 1.0), (None, "the river", 1.0), (7, "again", 1.0)],
                                 "doc_id int, text string, score double").repartition(3)
    labels = [(i, int(i % 3 > 0)) for i in range(0, 900, 2)] + [(2, 1), (None, 1), (4, None), (99999, 0)]
    labels = spark.createDataFrame(labels, "doc_id int, label int")
    weights = train(docs, labels, most_labels=300)
    got = quality_scores(docs, weights).collect()
    assert len(got) == 904
    assert all(0 < r.score < 1 for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 2 and r.doc_id != 7]
    assert all((r.score > 0.7) == (r.doc_id % 3 > 0) for r in held)
    empty = {r.score for r in got if r.doc_id in (5000, 5001)}
    assert len(empty) == 1
    assert np.array_equal(weights, train(docs.repartition(5), labels, most_labels=300))  # partitions don't matter


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    weights = train(docs, labels)
    assert [r.score for r in quality_scores(docs, weights).collect()] == [0.5]
    assert quality_scores(docs.limit(0), weights).count() == 0


def test_vectors_do_not_depend_on_neighbours():
    rng = random.Random(1)
    texts = ["", "one", "a a a", None, " b\n"] + [made_up_text(rng, i % 2) for i in range(20)]

    def vectors(size):
        out = []
        for part in parts(pa.array(texts), size):
            places, values, bounds = text_vectors(part)
            out += [(places[a:b].tolist(), values[a:b].round(9).tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
        return out

    whole = vectors(1 << 20)
    assert whole == vectors(1)
    assert whole[0] == whole[3] == ([0], [1.0])
    assert all(len(set(places)) == len(places) for places, _ in whole)


def test_leader_learns_a_separating_place():
    leader = Leader()
    for _ in range(50):
        leader.learn(np.array([0, 5]), np.array([1.0, 1.0]), 1)
        leader.learn(np.array([0, 9]), np.array([1.0, 1.0]), 0)
    w = leader.weights()
    assert w[5] > 1 and w[9] < -1 and np.count_nonzero(w) <= 3
