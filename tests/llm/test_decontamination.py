"""Benchmark items planted in documents, whole and reworded."""

import random

import numpy as np

from shoptally.llm.decontamination import benchmark_matches, common_subsequence


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[-1, -1]


def test_planted_items(spark):
    rng = random.Random(2)
    common, rare = [f"c{i}" for i in range(30)], [f"r{i}" for i in range(3000)]

    def text(n):
        return [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]

    items = [text(rng.randint(17, 60)) for _ in range(60)]
    rows, planted = [], set()
    for i in range(500):
        body = text(rng.randrange(400))
        if i % 5 == 0:
            item = rng.randrange(60)
            passage = list(items[item])
            if i % 10 == 0:  # reworded: some words gone, some replaced
                passage = [x if rng.random() < 0.9 else rng.choice(common) for x in passage if rng.random() < 0.93]
            at = rng.randint(0, len(body))
            body[at:at] = passage
            planted.add((i, str(item)))
        rows.append((i, " ".join(body).upper(), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, "c1", "x"), (None, "c1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(x), 1) for i, x in enumerate(items)] + [(98, None, 1), (99, "c1", 1)] * 2,
                                      "item_id int, text string, doc_id int")
    for group_words in (50_000, 900):
        got = {(r.doc_id, r.item_id) for r in benchmark_matches(docs, benchmark, group_words=group_words).collect()}
        whole = {(902, "99"), (None, "99")}  # texts that are the item of one word
        assert whole <= got and got - whole <= planted and len(got - whole) >= 0.97 * len(planted)
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_short_items_stand_by_themselves(spark):
    item = "What is the capital of Old Norland?"
    texts = {1: item, 2: f"Some words first.\n{item}\nNord City", 3: f"Q: {item.upper()} A: Nord City", 4: f"x {item} y. {item}",
             5: f"He asked {item}", 6: "What is the capital of Old", 7: "what is the capital of old norland", 8: None, 9: "Yes.", 10: "Yes. No."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", item + " "), ("c", "No."), ("d", ""), ("e", "?")], "item_id string, text string")
    got = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.near_word for r in got} == {
        **{(i, x): n for i, n in ((1, 0), (2, 3), (3, 1), (4, 9)) for x in "ab"}, (10, "c"): 1}
    assert len(got) == 9
