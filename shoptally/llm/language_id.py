"""Language of texts by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its byte trigrams, letters alone, A-Z
as a-z.  Each language's training texts are clustered, so that one language may
have several kinds of text, and a text takes the language of the centroid with
the greatest cosine.  It is marked as rejected if it is farther from that
centroid than nearly all the texts that the centroid was made from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import parts

_BUCKETS = 4096
_ROWS = 512
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
UNKNOWN = "und"


def _vectors(column: pa.Array):
    """Counts of hashed trigrams, some rows at a time: (first row, matrix)."""
    for part in parts(column):
        letters = _LETTERS[part.data]
        grams = letters[2:] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[:-2] * np.uint32(0xC2B2AE3D)
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(20)
        grams[(letters[2:] == 32) & (letters[1:-1] == 32)] = 0  # runs of other characters say nothing
        for first in range(0, part.last - part.first, _ROWS):
            bounds = part.bounds[first:first + _ROWS + 1]
            counts = np.stack([np.bincount(grams[a:max(a, b - 2)], minlength=_BUCKETS) for a, b in zip(bounds[:-1], bounds[1:])])
            counts[:, 0] = 0
            yield part.first + first, counts


def _weighed(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.sqrt(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _frequencies(batches):
    for batch in batches:
        for _, counts in _vectors(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), pa.array((counts > 0).sum(axis=0))], ["bucket", "n"])


def _clustered(table: pa.Table, rarity: np.ndarray, clusters: int, steps: int = 12) -> pa.Table:
    """Centroids of a language's texts, and nine tenths of the cosine that all but a hundredth of their texts reach."""
    texts = pa.concat_arrays(table["text"].chunks)
    vectors = np.concatenate([_weighed(counts, rarity) for _, counts in _vectors(texts)])
    vectors = vectors[vectors.any(axis=1)]
    centroids = vectors.mean(axis=0, keepdims=True) if len(vectors) else np.zeros((0, _BUCKETS), np.float32)
    while 0 < len(centroids) < min(clusters, len(vectors)):  # start from texts far from those chosen
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(steps if len(vectors) else 0):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1) if len(vectors) else np.zeros(0, int)
    floors = [0.9 * float(np.quantile(cosines[nearest == i, i], 0.01)) if (nearest == i).any() else 1.0 for i in range(len(centroids))]
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centroids), pa.string()),
                     "centroid": pa.array([x.astype(np.float32).tobytes() for x in centroids], pa.binary()),
                     "floor": pa.array(floors, pa.float64())})


def _predicted(batches, model):
    names, centroids, floors, rarity = model
    for batch in batches:
        for first, counts in _vectors(batch.column(1)):
            cosines = _weighed(counts, rarity) @ centroids.T
            nearest, rows = cosines.argmax(axis=1), slice(first, first + len(counts))
            score = np.clip(cosines[np.arange(len(counts)), nearest], 0, 1).astype(float)
            lettered = batch.column(2)[rows].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], pa.array(np.where(lettered, names[nearest], UNKNOWN), pa.string()),
                 pa.array(np.where(lettered, score, 0.0)), pa.array(~lettered | (score < floors[nearest]))],
                ["row", "lang_pred", "score", "rejected"])


def predict_languages(docs: DataFrame, labelled: DataFrame, clusters: int = 4, per_language: int = 2000) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``, from its whole ``text`` alone.

    ``labelled`` has ``text`` and ``lang``; rows with a null are left out.  About
    ``per_language`` different texts of each language are used, chosen by a hash
    of the text, all of them where there are fewer.  ``lang_pred`` is a language of
    ``labelled``, or ``und`` for a text that is null or has no letter (or if
    nothing is labelled); ``score`` is the cosine, from 0 to 1; of
    equally near languages the first by name is taken.  Columns of
    ``docs`` other than ``text`` are returned as they are, but for former
    columns of the new names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    texts = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {r.lang: r.n for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n))) if sizes else F.lit(None)
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * (share[F.col("lang")] if sizes else 0)) \
        .dropDuplicates()
    seen = {r.bucket: r.n for r in chosen.select("text").mapInArrow(_frequencies, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    found = np.array([seen.get(i, 0) for i in range(_BUCKETS)])
    rarity = np.log((1 + max(found.max(), 1)) / (0.5 + found)).clip(0).astype(np.float32)
    rarity[found == 0] = 0
    rows = chosen.groupBy("lang").applyInArrow(lambda x: _clustered(x, rarity, clusters),
                                               "lang string, centroid binary, floor double").collect()
    rows = sorted(rows, key=lambda r: (r.lang, bytes(r.centroid)))
    model = (np.array([r.lang for r in rows] or [UNKNOWN], object),
             np.stack([np.frombuffer(r.centroid, np.float32) for r in rows] or [np.zeros(_BUCKETS, np.float32)]),
             np.array([r.floor for r in rows] or [1.0]), rarity)
    held = spark.sparkContext.broadcast(model)

    others = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "rejected")]
    row = F.struct(*others) if others else F.struct(F.lit(0).alias("none"))
    docs = docs.select(row.alias("row"), F.col("text").cast("string"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kept = docs.schema["row"].dataType.simpleString()
    return docs.mapInArrow(lambda x: _predicted(x, held.value), f"row {kept}, lang_pred string, score double, rejected boolean") \
        .select(*(F.col("row").getField(c).alias(c) for c in others), "lang_pred", "score", "rejected")
