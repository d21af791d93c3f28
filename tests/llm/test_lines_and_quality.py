"""Line removal and quality counts against plain Python on small texts, and verdicts on made-up junk."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shoptally.llm.line_dedup import drop_shared_lines
from shoptally.llm.quality import quality_verdicts

WHITE = " \t\n\x0b\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("batch_docs", [10**6, 12])
def test_shared_lines(spark, batch_docs):
    rng = random.Random(9)
    lines = [("Line É %d " % i) * rng.randint(1, 9) for i in range(25)] + ["", " ", "short"]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([x, x.upper().replace("é", "É"), x]) for x in rng.choices(lines, k=rng.randrange(9))),
             "x", 7) for i in range(80)] + [(100, None, "x", 7)]
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(WHITE))].add(i)
    want = {}
    for i, text, *_ in rows:
        found = (text or "").split("\n")
        kept = [x for x in found if not (len(k := lower(x.strip(WHITE))) >= 40 and len(holders[k]) >= 5 and i != max(holders[k]))]
        want[i] = ("\n".join(kept), len(found), len(found) - len(kept), "x")
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, n_lines int").repartition(3)
    got = drop_shared_lines(docs, batch_docs=batch_docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.gone) for r in got.collect()} == want
    assert sum(x[2] for x in want.values()) > 50
    assert drop_shared_lines(docs.limit(0)).count() == 0


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if x.strip(WHITE)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n \n", "a", "a b", "a b c", "a a a a a", "a b c a b c\nx\nx\n x", "É*<> |&\n\n\nÉ*<> |&", "one two " * 4000]
    texts += [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(60)]
    common, rare = ["the", "of", "and", "to"], [f"w{i}" for i in range(4000)]
    good = [" ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(200)) for _ in range(300)]
    junk = [" ".join(rng.choice(common if rng.random() < 0.5 else rare) + rng.choice(["***", "&&&"]) for _ in range(200)) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts + good + junk)] + [(None, "a", 1), (3, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    first = len(texts)
    trusted = spark.createDataFrame([(i,) for i in range(first, first + 150)] * 2 + [(None,)], "doc_id long")
    got = quality_verdicts(docs, trusted).collect()
    assert Counter(r.doc_id for r in got)[3] in (1, 2) and {r.doc_id for r in got} == {i for i, _, _ in rows}
    for r in got:
        text = "a" if r.doc_id is None else rows[r.doc_id][1]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(text), text
        if r.doc_id is not None and r.doc_id >= first:
            assert r.kept == (r.doc_id < first + 300)
    assert all(r.score == 0 for r in quality_verdicts(docs.limit(5), trusted.limit(0)).collect())
    assert quality_verdicts(docs.limit(0), trusted).count() == 0


def test_few_trusted_texts_in_a_large_corpus(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    weights = [1 / (i + 10) for i in range(3000)]
    rows = [(i, " ".join(rng.choices(words, weights, k=200))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = quality_verdicts(docs, spark.createDataFrame([(i,) for i in range(10)], "doc_id long")).collect()
    assert sum(r.kept for r in got) > 0.99 * len(rows)
