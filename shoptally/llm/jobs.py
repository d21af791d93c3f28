"""Ready-to-run corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the operators of this package to whole tables of ``data_dir``.
Tokenizer definitions are read from the folder in the environment variable
``TOKENIZER_DIR`` unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoptally.llm import near_duplicates as duplicates
from shoptally.llm import packing, token_counts as counting
from shoptally.llm.decontamination import benchmark_matches
from shoptally.llm.html_text import extract_text
from shoptally.llm.language_id import predict_languages
from shoptally.llm.language_model import language_model_scores as scores
from shoptally.llm.line_dedup import drop_shared_lines
from shoptally.llm.quality import quality_verdicts
from shoptally.llm.quality_classifier import quality_scores, train
from shoptally.llm.repeated_passages import repeated_passages as passages
from shoptally.llm.token_alignment import aligned_tokens
from shoptally.llm.tokens import read_tokenizer
from shoptally.sources.tables import read_table


def _part(parts: int) -> Column:
    """One of ``parts`` equal parts of the documents, by their ids, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer(name: str, folder: str | None) -> str:
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 1024 tokens."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"),
                                    _tokenizer("byte_bpe_50k.json", tokenizer_dir), keep_ids=False)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return counting.token_counts(read_table(spark, data_dir, "documents"),
                                 _tokenizer("word_bpe_49k.json", tokenizer_dir), outer_white_space=False)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their four-word shingles."""
    return duplicates.near_duplicates(read_table(spark, data_dir, "documents"), size=4)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model that a tenth of the documents is held out of."""
    return scores(read_table(spark, data_dir, "documents"), _part(10) != 0)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score against texts labelled as good, and verdict of every document."""
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality_verdicts(read_table(spark, data_dir, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    found = predict_languages(docs.select("doc_id", "text"), docs.filter(_part(3) != 1))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as shared by many, and a digest of the text that stays."""
    return drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or reworded."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's probability of being of good quality, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(_part(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return quality_scores(docs, train(docs, labels)).select(
        "doc_id", (_part(4) == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return aligned_tokens(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", folder), file.read())


def run_digests(found: DataFrame) -> DataFrame:
    """Of ``periodic_runs``: the number of runs, the longest, and digests of all runs and of the collapsed text.

    Of runs of one length the first counts, then the one of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.*",
        F.expr("longest.length * 1000 DIV longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
