"""Quality rules: plain counts, and the likelihood of a text among trusted texts against the raw corpus.

Words and pairs of words are hashed into buckets.  Their shares in trusted texts
and in the whole corpus are two multinomials; a text's score is the mean over
its words and pairs of the logarithm of one share to the other.  Texts of
symbols, of capitals or of links use words in another way than trusted ones and
score lower.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoptally.llm.scratch import Scratch

_WORD = r"[^\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\f\r"
_SYMBOL = "[#*$%&|<>]"
_BUCKETS = 1 << 16
_DOUBT = 5
_SENT_IDS = 5_000_000  # so many ids of trusted texts are sent to all tasks; more are joined by a shuffle
_UNIT = 1 << 20  # scores are summed as whole numbers of this part, so the order of the sum doesn't matter


def _covered(starts: Column) -> Column:
    """How many words the windows of three that begin at ``starts`` cover."""
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda state, at: F.struct(
        at.alias("last"), (state.n + F.least(F.lit(3), at - state.last)).alias("n")), lambda state: state.n)


def _counts(docs: DataFrame) -> DataFrame:
    """The rules' counts for every row of (row_key, doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(F.trim(x, F.lit(_WHITE))) > 0)
    counted = docs.select("row_key", "doc_id", text.alias("text")).select(
        "row_key", "doc_id", F.regexp_extract_all("text", F.lit(_WORD), 0).alias("words"),
        F.regexp_count("text", F.lit(_SYMBOL)).alias("n_symbols"), lines.alias("lines"))
    counted = counted.select(
        "row_key", "doc_id", "words", F.length(F.array_join("words", "")).alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.transform(F.arrays_zip(
            F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"),
            F.slice("words", 3, F.size("words")).alias("c")), lambda x: F.when(x.c.isNotNull(), F.xxhash64(x.a, x.b, x.c))))
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    counted = counted.withColumn("windows", F.filter("windows", lambda x: x.isNotNull()))
    # Windows in order of their hashes, where the text repeats any: equal ones are neighbours then.
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
        "windows", lambda x, i: F.struct(x.alias("window"), i.alias("at")))))
    rules = ["row_key", "doc_id", F.size("words").cast("long").alias("n_words"),
             *(F.col(c).cast("long") for c in ("word_chars", "n_symbols", "n_dup_lines"))]
    again = F.filter("placed", lambda x, i: (x.window == F.get("placed", i - 1).window) | (x.window == F.get("placed", i + 1).window))
    return counted.select(*rules, placed.alias("placed")).withColumn(
        "n_repeat_words", F.coalesce(_covered(F.sort_array(F.transform(again, lambda x: x["at"]))), F.lit(0)).cast("long")).drop("placed")


def _grams(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for each word and each pair of neighbours: ``columns`` and the bucket."""
    words = F.split(F.lower(F.trim(F.coalesce("text", F.lit("")), F.lit(_WHITE))), r"[\x20\x09-\x0D]+")
    row = docs.select(*columns, words.alias("words"))
    return (row.select(*columns, F.posexplode(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("b"))).alias("at", "x"))
        .select(*columns, F.explode(F.array(F.xxhash64("x.a"), F.xxhash64("x.a", "x.b"))).alias("hash"))
        .select(*columns, F.pmod("hash", F.lit(_BUCKETS)).cast("int").alias("bucket")))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, least_score: float = -0.1) -> DataFrame:
    """Counts, score and verdict for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text`` (null: no words), ``trusted`` the
    ``doc_id`` of texts of ``docs`` that are known to be good; other columns are
    ignored.  Words are runs of anything but ASCII white space.

    Returns ``row_key`` (a hash of id and text), ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of three that occur twice or more),
    ``base_failed`` (fewer than 50 words, or over half of them repeated),
    ``score`` and ``kept``: whether the text passed and scores at least
    ``least_score``.  Without trusted texts every score is 0.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", F.col("text").cast("string").alias("text"))
    trusted = scratch.store("trusted", trusted.select("doc_id").distinct()).withColumn("trusted", F.lit(1))
    if trusted.count() <= _SENT_IDS:
        trusted = F.broadcast(trusted)  # else every text would be shuffled to mark a few
    marked = docs.join(trusted, "doc_id", "left").select("text", F.coalesce("trusted", F.lit(0)).alias("trusted"))
    seen = scratch.store("seen", _grams(marked, "trusted").groupBy("bucket").agg(
        F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("good")))
    sums = seen.agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).first()
    # Of ``raw`` occurrences of a bucket, ``share`` would be in trusted texts if these were like the rest.  _DOUBT is
    # added to both counts, so a word that few trusted texts could have had says nothing, however large the corpus.
    share = float(sums.good or 0) / float(sums.raw or 1) or 1.0
    good = F.col("good") if sums.good else F.col("raw") * F.lit(share)
    ratio = F.log((good + _DOUBT) / (F.col("raw") * F.lit(share) + _DOUBT))
    ratios = seen.select("bucket", F.round(ratio * _UNIT).cast("long").alias("ratio"))  # a row for each bucket: small whatever the corpus
    scores = (_grams(docs, "row_key").join(F.broadcast(ratios), "bucket")
              .groupBy("row_key").agg((F.sum("ratio") / F.count("ratio") / _UNIT).alias("score")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Stored, as a filter on the counts would otherwise be worked out in place of them, again for every window.
    return (scratch.store("counts", _counts(docs)).withColumn("base_failed", base_failed).join(scores, "row_key")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))
