"""Preparation of a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` holds the other
tables as ``<name>.parquet``, works on all that the stage before it kept, and
returns a table with the columns of ``docs``; the last returns the packed pieces.
``run`` applies them to the ``documents`` table and stores every stage's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptally.llm.decontamination import benchmark_matches
from shoptally.llm.line_dedup import drop_shared_lines
from shoptally.llm.near_duplicates import near_duplicates
from shoptally.llm.packing import packed_documents
from shoptally.llm.quality import quality_verdicts
from shoptally.llm.scratch import Scratch
from shoptally.llm.tokens import read_tokenizer
from shoptally.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdicts = quality_verdicts(docs, read_table(spark, data_dir, "labels").filter("quality = 1"))
    kept = verdicts.filter("kept").select(F.col("row_key").alias("_key")).distinct()
    return docs.join(kept, F.xxhash64(docs.doc_id, docs.text) == kept._key, "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    found = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    gone = near_duplicates(docs, size=4).filter("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, with their ids and their places in training sequences."""
    return packed_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the packed pieces."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage{i}", stage(spark, docs, data_dir))
    return docs
