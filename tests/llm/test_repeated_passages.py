"""Passages planted in documents of random words."""

import random

from shoptally.llm.repeated_passages import repeated_passages


def test_planted_passages(spark):
    rng = random.Random(8)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijklmnoé", k=rng.randint(1, 9))) for _ in range(n))

    passages = [text(rng.randint(51, 90)) for _ in range(40)]
    line = text(12)
    rows, holders = [], {}
    for i in range(400):
        body = [text(rng.randrange(200)), text(rng.randrange(200))]
        if i % 2:
            passage = rng.randrange(40)
            holders.setdefault(passage, []).append(i)
            body.insert(1, passages[passage])
        rows.append((i, "\n".join([line, *body]), "x"))
    rows += [(500, None, "x"), (501, "", "x"), (None, passages[0], "x"), (502, "a", "x"), (503, "same " * 999, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    got = repeated_passages(docs).collect()
    planted = {i for ids in holders.values() if len(ids) > 1 for i in ids}
    assert {r.doc_id for r in got} <= planted
    assert len({r.doc_id for r in got}) >= 0.97 * len(planted)
    for r in got:
        passage = next(k for k, ids in holders.items() if r.doc_id in ids)
        span = rows[r.doc_id][1].encode()[r.start:r.start + r.length]
        assert span in rows[r.first_id][1].encode() or len(span) > 0.8 * len(passages[passage].encode())
        assert r.kept == (r.doc_id == r.first_id) and r.first_id in holders[passage]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_document_that_holds_a_part_does_not_take_the_whole(spark):
    rng = random.Random(5)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(2, 9))) for _ in range(n))

    passage, other = text(90), text(90)
    rows = [(3, " ".join([text(60), passage[200:270], text(60)])), (5, " ".join([text(40), passage, text(40)])),
            (10, " ".join([text(70), passage, text(20)])),
            # Both halves of the text of 20 are elsewhere, in different documents.
            (20, passage[:300] + other[300:]), (30, text(30) + other)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {i: t.encode() for i, t in rows}
    assert {(r.doc_id, r.first_id, r.kept) for r in got} == {
        (5, 5, True), (10, 5, False), (20, 5, False), (20, 20, True), (30, 20, False)}
    for r in got:
        span = texts[r.doc_id][r.start:r.start + r.length]
        assert span in texts[r.first_id] and any(span in t for i, t in texts.items() if i != r.doc_id)
    assert max(r.length for r in got if r.doc_id == 10) > 0.8 * len(passage)


def test_what_is_not_kept_is_whole_elsewhere(spark):
    """Texts of overlapping pieces of a few passages, some of them repetitive."""
    rng = random.Random(6)
    sources = ["".join(rng.choices("abcdefgh ", k=1500)) for _ in range(3)] + ["same old " * 150]
    rows = []
    for i in range(60):
        cuts = [(rng.choice(sources), rng.randrange(1200), rng.randrange(50, 900)) for _ in range(3)]
        rows.append((i, "".join(s[a:a + n] for s, a, n in cuts)))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    left = {i: bytearray(t.encode()) for i, t in rows}
    for r in got:
        if not r.kept:
            left[r.doc_id][r.start:r.start + r.length] = b"\0" * r.length
    assert sum(not r.kept for r in got) > 50
    for r in got:
        assert rows[r.doc_id][1].encode()[r.start:r.start + r.length] in left[r.first_id]
