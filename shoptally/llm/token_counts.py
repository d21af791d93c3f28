"""Token counts of whole texts, kept in a cache by digest of the text and of the tokenizer."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import parts
from shoptally.llm.tokens import piece_encoder

_WHITE = " \t\n\x0b\f\r"
_CACHE = "digest binary, n_tokens long, tokenizer string"
_PART_BYTES = 4 << 20


def _counted(batches, definition: str):
    encoder = piece_encoder(definition)
    for batch in batches:
        for part in parts(batch.column(1), _PART_BYTES):
            digests = batch.column(0).slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([digests, pa.array(encoder.counts(part))], ["digest", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 2048,
                 outer_white_space: bool = True) -> DataFrame:
    """Bytes and tokens of every whole text, encoding only texts that the cache lacks.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are
    ignored, and repeated rows and ids stay as they are.  ``tokenizer`` is the
    content of a tokenizer's definition file; its digest is part of the cache's
    key, so another version starts afresh.  ``cache`` is the cache's folder, to
    which new counts are appended; without it the run has a cache of its own.
    With ``outer_white_space`` false, for tokenizers that drop white space,
    texts that differ only in white space at either end share an entry.

    Returns (``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``): UTF-8 bytes,
    tokens without special ones added, and whether these exceed ``limit``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token_counts")
    ship_package(spark)
    cache = cache or f"{scratch.root}/cache"
    version = hashlib.sha256(tokenizer.encode()).hexdigest()

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = text if outer_white_space else F.trim(text, F.lit(_WHITE))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"))
    keyed = scratch.store("keyed", docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))

    def cached():
        return spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version).select("digest", "n_tokens")

    # One row stands for all that share a digest.  A null id takes part as 0; rows that are
    # equal in both give the same count, and the cache is read without repeats.
    same = F.coalesce("doc_id", F.lit(0)).alias("key")
    wanted = keyed.select(same, "digest").groupBy("digest").agg(F.min("key").alias("key"))
    try:
        wanted = wanted.join(cached(), "digest", "left_anti")
    except AnalysisException:  # the first run: there is no cache yet
        pass
    misses = docs.withColumn("key", same).join(wanted.hint("shuffle_hash"), ["key", "digest"], "left_semi")
    counted = misses.select("digest", "text").mapInArrow(lambda x: _counted(x, tokenizer), "digest binary, n_tokens long")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return (keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
            .withColumn("over_limit", F.col("n_tokens") > limit))
