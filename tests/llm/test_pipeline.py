"""The corpus pipeline on a small corpus whose result is known."""

import random

import corpus_pipeline

COMMON = "the of and to in that was with for a river stone light house garden winter".split()
LINE = "This line stands in the footer of each and every page of that one site."


def test_planted_documents_leave(spark, tmp_path):
    rng = random.Random(6)
    rare = [f"word{i}" for i in range(5000)]

    def text(n=150):
        return " ".join(rng.choice(COMMON if rng.random() < 0.5 else rare) for _ in range(n))

    good = {i: text() for i in range(200)}
    for i in range(10, 20):
        good[i] += f"\n{LINE}"
    item = text(30)
    # Made-up junk, near copies and leaks.
    junk = {300 + i: " ".join(w + rng.choice(["***", "&&&"]) for w in text().split()) for i in range(20)}
    copies = {400 + i: good[i] + " " + rng.choice(rare) for i in range(5)}
    leaks = {500: f"{text()} {item} {text()}", 501: f"{text()}\nWho built the old stone house?\n{text()}"}
    others = {600: None, 601: "", 602: "too short"}
    rows = list({**good, **junk, **copies, **leaks, **others}.items()) + [(50, good[50]), (None, text())]
    docs = spark.createDataFrame([(i, t, "x", len(t or "")) for i, t in rows], "doc_id long, text string, n_words string, n_chars int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(100)] + [(i, 0) for i in range(300, 310)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Who built the old stone house?")], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, columns = docs, docs.columns
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        after[name] = {r.doc_id: r for r in kept.collect()}
    gone = [set(dict(rows)) - set(after["quality rules"])]
    for a, b in zip(list(after.values()), list(after.values())[1:]):
        gone.append(set(a) - set(b))
    assert gone == [{*junk, *others}, set(), set(copies), set(leaks)]
    assert [i for i, r in after["line dedup"].items() if LINE in r.text] == [19]
    assert all(r.n_chars == len(r.text) for r in after["line dedup"].values())
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(after["benchmark decontamination"])


def test_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int"),
                         ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
