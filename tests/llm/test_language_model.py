"""Language-model scores against counts made with a dictionary."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptally.llm import language_model
from shoptally.llm.language_model import language_model_scores


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def rows():
    rng = random.Random(4)
    follow = {f"v{i}": [f"v{rng.randrange(300)}" for _ in range(3)] for i in range(300)}
    found = [None, "", " \t\n", "One", "É é x", "v1 " * 3000]
    for _ in range(500):
        text = ["v0"]
        for _ in range(rng.randrange(200)):
            text.append(rng.choice(follow[text[-1]]).upper() if rng.random() < 0.1 else rng.choice(follow[text[-1].lower()]))
            text[-1] = text[-1].lower() if rng.random() < 0.5 else text[-1].capitalize()
            text[-1] = text[-1].lower()
        found.append(rng.choice(" \n").join(text))
    return list(enumerate(found))


@pytest.mark.parametrize("passes", [1, 2])
def test_scores(spark, monkeypatch, passes):
    data = rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in data], "doc_id int, text string, score string").repartition(3)
    monkeypatch.setattr(language_model, "_SEGMENT_TOKENS", 20_000)
    got = language_model_scores(docs, F.col("doc_id") % 5 != 0, broadcast_bytes=10**9 if passes == 1 else 1).collect()
    seen = Counter(t for i, text in data if i % 5 for t in tokens(text))
    total, base = sum(seen.values()), lambda t: (seen[t] + 0.1) / (sum(seen.values()) + 0.1 * (len(seen) + 1))
    assert len(got) == len(data)
    better = 0
    for r in got:
        text = tokens(data[r.doc_id][1])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(seen[t] > 0 for t in text), total)
        assert r.held_out == (r.doc_id % 5 == 0)
        assert math.isclose(r.base_score, sum(math.log10(base(t)) for t in text), rel_tol=1e-9)
        better += r.held_out and len(text) > 20 and r.score > r.base_score + 0.5 * len(text)
    assert better > 0.95 * sum(r.held_out and r.n_tokens > 20 for r in got)


def test_filter_recovers_counts():
    import pyarrow as pa
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 2**63, 20000).astype(np.uint64) * np.uint64(2))
    counts = rng.choice([1, 2, 3, 5, 100, 10**6], len(pairs)).astype(np.uint32)
    table = pa.table({"segment": [0] * 1, "keys": [pairs.astype(np.uint32).tobytes()], "counts": [counts.tobytes()]})
    held = language_model.LogFrequencyFilter(1, {0: language_model._filter_segment(table)["bits"][0].as_py()})
    got = held.counts(pairs)
    assert (got >= np.where(counts <= 2, counts, counts / 2 ** 0.5) - 1e-6).all()
    assert (got <= counts).mean() > 0.97 and (got[counts == 1] == 1).mean() > 0.95
    assert (held.counts(pairs + np.uint64(1)) == 0).mean() > 0.95


def test_a_passage_seen_once_is_known(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(20)]
    rows = list(enumerate([*texts, texts[0], " ".join(rng.sample(words, 200))]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score - r.base_score for r in language_model_scores(docs, F.col("doc_id") < 20).collect()}
    assert got[20] > got[21] + 30


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model_scores(docs, F.lit(True)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.held_out, r.n_known) for r in language_model_scores(docs, F.col("doc_id") > 0).collect()) == [
        (0, True, 1), (1, False, 1)]


def test_new_pairs_are_possible_where_all_known_ones_repeat(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a b"), (2, "a b"), (3, "b a")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model_scores(docs, F.col("doc_id") < 3).collect()}
    assert -20 < got[3] < got[1] < 0
