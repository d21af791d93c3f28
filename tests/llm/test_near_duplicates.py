"""Near-duplicate groups against a comparison of all pairs."""

import itertools
import random
import re

from shoptally.llm.near_duplicates import near_duplicates


def brute_force(rows, size, percent):
    """(doc_id, n_shingles, component) by comparing every pair of texts."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def edited(rng, words, n):
    """A copy with ``n`` words replaced by words that occur nowhere else."""
    words = list(words)
    for i in rng.sample(range(len(words)), n):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"v{i}" for i in range(400)]
    rows = []
    for length in (3, 9, 40, 150, 400):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for copy in range(25):
            rows.append(edited(rng, base, min(length, rng.choice([0, 0, 1, 2, 3, 4, 8, 12]))))
    rows += ["a common line of words that many have\n" + " ".join(rng.choices(vocabulary, k=30)) for _ in range(40)]
    rows += [None, "", "  \t\n", "One", "one", "ONE ", "É one", "a b", "A\tB", "word " * 5000, "word " * 4000]
    rng.shuffle(rows)
    rows = [(i * 3 + 1, text) for i, text in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows],
                                 "doc_id long, text string, component_id string, value int").repartition(5)
    for size in (4, 5):
        got = sorted(tuple(r) for r in near_duplicates(docs, size=size).collect())
        assert got == brute_force(rows, size, 80)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    rows = [(None, "some text here"), (4, "some text here"), (4, "some text here"), (9, "some text here")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
