"""Predicted languages of held-out texts made of each language's own syllables."""

import random

import pytest

from shoptally.llm.language_id import predict_languages

SYLLABLES = {"aa": "the ing and ion ent her", "bb": "sch und ein ich ung ße", "cc": "ción que los ñar ado ente"}


def sentence(rng, lang):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(rng.randint(4, 60)))


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang), lang, 0.5) for i, lang in enumerate(rng.choices(list(SYLLABLES), [8, 1, 1], k=900))]
    rows += [(1000, None, "aa", 0.5), (1001, "", "aa", 0.5), (1002, "123 !! \n", None, 0.5), (1003, "x", None, 0.5), (1003, "x", None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)
    got = predict_languages(docs, docs.filter("doc_id % 3 = 0"), per_language=100).collect()
    assert len(got) == len(rows)
    held = [r for r in got if r.doc_id % 3 and r.doc_id < 1000]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.99 * len(held)
    assert sum(r.rejected for r in held) < 0.1 * len(held) and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in got if 1000 <= r.doc_id < 1003} == {"und"}
    assert all(r.lang_pred in SYLLABLES for r in got if r.doc_id == 1003)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string, lang string")
    assert [r.lang_pred for r in predict_languages(docs, nothing).collect()] == ["und"]
    labelled = spark.createDataFrame([("", "xx"), ("word", "yy"), (None, "zz")], "text string, lang string")
    assert [r.lang_pred for r in predict_languages(docs, labelled).collect()] == ["yy"]
    assert predict_languages(docs.limit(0), labelled).count() == 0
