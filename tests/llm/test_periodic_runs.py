"""Runs against a search over all lags and starts of small texts."""

import random
import re

import numpy as np
import pytest

from shoptally.llm.periodic_runs import SHORTEST, part_runs, periodic_runs


def all_runs(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(SHORTEST, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda x: (x[0], x[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng):
    """Words of a small alphabet, with pieces repeated often."""
    words = []
    while len(words) < rng.choice([0, 5, 30, 80, 200]):
        piece = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randrange(1, 20))
        words += piece * rng.choice([1, 1, 2, 3, 9]) + piece[:rng.randrange(len(piece))]
    return words


@pytest.mark.parametrize("most_matches", [0, 2, 10 ** 9])
def test_runs_equal_all_lags(most_matches):
    rng = random.Random(most_matches)
    texts = [made_up_words(rng) for _ in range(400)]
    firsts = np.cumsum([0, *map(len, texts)])
    hashes = np.array([ord(w) * 7919 for words in texts for w in words], np.uint64)
    for words, found in zip(texts, part_runs(hashes, firsts, most_matches)):
        assert [tuple(x) for x in found.tolist()] == all_runs(words), words


def test_texts_keep_one_period(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "one", "é " * 12 + "end", " a  b\tc\n" * 5, "x" * 100_000, "- " * 30_000]
    texts += [rng.choice([" ", "\n", "  "]).join(made_up_words(rng)) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a a", "x"), (1, None, "x"), (1, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    want = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else all_runs(words)
        want.append((i, runs, collapsed(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
