"""Groups of near-duplicate documents from bottom-k sketches of their word shingles.

Every document's distinct shingles are hashed once; the ``sketch`` smallest
hashes are its sketch.  Inverted lists of the retained values bring together
documents that may be alike, the sketch of a pair's union estimates their
similarity, and pairs that pass are compared on their full sets.

A group of copies may be a large part of the corpus, so pairs within a group
are never all made:

* documents with equal sets are one document from the start;
* a document of which too many shingles occur nowhere else can't have a
  partner and leaves before any pair is made;
* each inverted list first links its documents to one hub, the document with
  the smallest share of shingles of its own;
* what is still apart after that is compared across groups, so no link between
  two groups is lost; bits that bound the difference of two sets from below
  leave only pairs that are close.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.components import components
from shoptally.llm.scratch import Scratch
from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import mixed, parts, shingles, words

_SKETCHES = "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>"
_SETS = "doc_id long, shingles array<long>, parity array<long>"
_PARITY_WORDS = 16


def _parity(values: np.ndarray) -> np.ndarray:
    """1024 bits, each the parity of the number of values that fall on it; two sets differ in as many values at least
    as in bits."""
    bits = np.bincount(values & (64 * _PARITY_WORDS - 1), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))


def _shingle_sets(batches, size: int, sketch: int | None):
    """Rows of ``_SKETCHES``, or of ``_SETS`` if ``sketch`` is None, for batches of (doc_id, text)."""
    for batch in batches:
        for part in parts(batch.column(1)):
            found = words(part)
            sets = [np.unique(shingles(found.hashes[a:b], size).view(np.int64))
                    for a, b in zip(found.firsts[:-1], found.firsts[1:])]
            ids = batch.column(0).slice(part.first, part.last - part.first)
            if sketch is None:
                yield pa.RecordBatch.from_arrays([ids, _lists(sets), _lists([_parity(x) for x in sets])],
                                                 ["doc_id", "shingles", "parity"])
                continue
            digests = [(int(np.add.reduce(mixed(x.view(np.uint64) + np.uint64(1)))),
                        int(np.bitwise_xor.reduce(mixed(x.view(np.uint64) + np.uint64(2))))) for x in sets]
            digests = np.array(digests, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 _lists([x[:sketch] for x in sets])],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])


def _fewest(n, share: float):
    """Of ``n`` values that each belong to both documents with probability ``share``: a count that is
    reached but for one time in millions (five standard deviations below the mean)."""
    return F.greatest(F.lit(1.0), n * share - 5 * math.sqrt(share * (1 - share)) * F.sqrt(n))


def _alike(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int, sketch: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets reach the similarity, after a look at their sketches."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, sketch)
    common = F.array_intersect("sketch_a", "sketch_b")
    pairs = (pairs.withColumn("union", union).withColumn("common", F.size(F.array_intersect("union", common)))
             .filter(F.col("common") >= _fewest(F.size("union"), percent / 100)).select("a", "b"))
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("total"))
            .filter(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, sketch: int = 32,
                    retained: int = 8) -> DataFrame:
    """Each document's group of near duplicates.

    Two documents are linked if 100 x shared shingles >= ``percent`` x shingles
    of either; a group holds all that links reach.  A shingle is ``size``
    consecutive words; a shorter text is one shingle, and a text without words
    has none and is linked with nothing.  ``retained`` values of a sketch go
    into the inverted lists.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    Returns (``doc_id``, ``n_shingles``, ``component_id``, ``kept``), one row per
    row of ``docs``: the smallest ``doc_id`` of the group, and whether it is this
    document.  Rows of one ``doc_id`` with equal text are one document; a row
    without ``doc_id`` belongs to no group (null) and is kept.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near_duplicates")
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = scratch.store("sketches", docs.mapInArrow(lambda x: _shingle_sets(x, size, sketch), _SKETCHES))

    # One document for each distinct set.
    digest = ["digest_a", "digest_b"]
    copies = scratch.store("copies", sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
                           .groupBy(*digest).agg(F.min("doc_id").alias("first_id")))
    single = sketches.join(copies.select(F.col("first_id").alias("doc_id"), *digest), ["doc_id", *digest],
                           "left_semi").dropDuplicates(["doc_id"])

    # Those with enough retained values that others have too.
    values = single.select("doc_id", F.explode("sketch").alias("value"))
    lone = (values.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("lone")))
    near = scratch.store("near", single.join(lone, "doc_id", "left").withColumn("lone", F.coalesce("lone", F.lit(0)))
                         .filter(F.size("sketch") - F.col("lone") >= _fewest(F.size("sketch"), percent / 100))
                         .select("doc_id", "n_shingles", "sketch"))

    # Their full sets; the same test on these is exact.
    sets = scratch.store("sets", docs.join(near.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                         .mapInArrow(lambda x: _shingle_sets(x, size, None), _SETS))
    lone = (sets.select("doc_id", F.explode("shingles").alias("value"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("lone")))
    shared = F.col("n_shingles") - F.coalesce("lone", F.lit(0))
    listed = scratch.store("listed", near.join(lone, "doc_id", "left").withColumn("shared", shared)
                           .filter(F.col("shared") * 100 >= F.col("n_shingles") * percent)
                           .select("doc_id", "n_shingles", "shared",
                                   F.explode(F.slice("sketch", 1, retained)).alias("value")))

    # Each list's documents against its hub.
    hubs = (listed.groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        (1 - F.col("shared") / F.col("n_shingles")).alias("own"), F.col("doc_id").alias("a"))).alias("hub"))
        .filter("n > 1").select("value", "hub.a"))
    pairs = (listed.join(hubs, "value").filter("a != doc_id")
             .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())
    links = scratch.store("links", _alike(pairs, near, sets, percent, sketch))
    groups = components(links, scratch, "groups")

    # Lists that still hold several groups: every pair across groups that sizes, shared shingles and parities allow.
    placed = scratch.store("placed", listed.join(groups, listed.doc_id == groups.id, "left")
                           .select("value", "doc_id", "n_shingles", "shared",
                                   F.coalesce("component", "doc_id").alias("part")))
    open_lists = placed.groupBy("value").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p != q")
    apart = placed.join(open_lists.select("value"), "value", "left_semi").join(sets.select("doc_id", "parity"), "doc_id")
    one, two = (apart.select("value", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "shared", "part",
                                                                                 "parity"))) for side in "ab")
    most, total = F.least("shared_a", "shared_b"), F.col("n_shingles_a") + F.col("n_shingles_b")
    differ = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(_PARITY_WORDS)),
                 F.lit(0))
    pairs = (one.join(two, "value")
             .filter((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("part_a") != F.col("part_b"))
                     & (most * 100 >= (total - most) * percent)
                     & (differ * (100 + percent) <= total * (100 - percent)))
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    more = scratch.store("more", _alike(pairs, near, sets, percent, sketch))
    if not more.isEmpty():
        groups = components(links.union(more), scratch, "all")

    groups = copies.join(groups, F.col("first_id") == F.col("id"), "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id"))
    scratch.drop("near", "sets", "listed", "placed")
    return (sketches.drop("sketch").join(groups, digest, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
