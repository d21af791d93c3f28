"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoptally.llm.scratch import Scratch


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """The smallest id reachable from every id that has a link.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and order
    don't matter, and links of an id to itself or to null are ignored.  Returns
    (``id``, ``component``), one row per linked id.  Large and small stars
    alternate: each step only regroups links, so their number never grows, and a
    few steps join chains of any length.
    """
    found = scratch.store(f"{name}0", links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, step = _state(found), 0
    while True:
        both = found.union(found.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        step += 1
        found = scratch.store(f"{name}{step}", small.select("x.a", "x.b").filter("a != b").distinct())
        scratch.drop(f"{name}{step - 1}")
        before, state = state, _state(found)
        if state == before:
            return (found.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .union(found.select("b", "b").distinct()))
