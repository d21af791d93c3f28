"""Sign-up statistics: windows, all-time sums per dimension.

The measure is ``sum(register_label)``: a label of 0 or null adds nothing, so
it is neither a row count nor a distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LOCAL_UTC_OFFSET, REGISTRATION_WINDOW
from ..functions.time import local_day
from .dimensions import OVERALL, project_user_dimension, user_dimension_rows

ALL_USER_DIMENSIONS = [OVERALL, "gender", "address", "age"]


def _registrations() -> Column:
    return F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("registrations")


def _last_source(order: list[str]) -> Column:
    """Source of the row with the greatest ``order`` tuple."""
    return F.max(F.struct(*order, "source")).getField("source").alias("last_source")


def window_registrations(projected: DataFrame, size: str = REGISTRATION_WINDOW,
                         keys: list[str] | None = None,
                         last_by: list[str] | None = None) -> DataFrame:
    """Sum of labels and last source per member per tumbling window.

    The last source is that of the greatest event time; ``last_by`` adds
    tie-breaks (default: the greatest source text).
    """
    keys = keys or ["member"]
    order = ["event_time", *(last_by or [])]
    return (projected.groupBy(F.window("event_time", size).alias("w"), *keys)
            .agg(_registrations(), _last_source(order))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "registrations", "last_source"))


def registrations_by(users: DataFrame, dim: str = OVERALL) -> DataFrame:
    """All-time sum of labels per member of one dimension."""
    return project_user_dimension(users, dim).groupBy("member").agg(_registrations())


def registrations_by_all_dimensions(users: DataFrame, dims: list[str] = ALL_USER_DIMENSIONS) -> DataFrame:
    """All-time sums of every dimension from one scan and one aggregate."""
    return user_dimension_rows(users, dims).groupBy("dimension", "member").agg(_registrations())


def registration_windows(users: DataFrame, dims: list[str] = ALL_USER_DIMENSIONS,
                         size: str = REGISTRATION_WINDOW,
                         utc_offset: str = LOCAL_UTC_OFFSET) -> DataFrame:
    """Closed-window table rows for every dimension, with the local ``day``."""
    windows = window_registrations(user_dimension_rows(users, dims), size, ["dimension", "member"])
    return windows.select(local_day("window_start", utc_offset).alias("day"), "dimension", "member",
                          "window_start", "window_end", "registrations", "last_source")
