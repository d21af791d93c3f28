"""Projection of events onto a dimension, and fan-out to many dimensions.

A dimension is any column; the overall dimension ``default`` puts every event
under the member ``"default"``.  Fanning out with ``inline(array(struct..))``
turns one event into one row per dimension, so a single scan and a single
aggregate serve every dimension at once instead of one shuffle per dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import OVERALL_MEMBER, ORDER_DIMENSIONS, USER_DIMENSIONS
from ..functions.money import has_cents, money
from ..functions.time import event_time

OVERALL = "default"


def member_column(dim: str, known: dict[str, str]) -> Column:
    """The member column of dimension ``dim``; an unknown name is an error."""
    if dim == OVERALL:
        return F.lit(OVERALL_MEMBER)
    if dim not in known:
        raise ValueError(f"unknown dimension {dim!r}; expected one of "
                         f"{[OVERALL, *known]}")
    return F.col(known[dim]).cast("string")


def counted_orders(orders: DataFrame) -> DataFrame:
    """Orders that carry an event time and both measures; all statuses count.

    An amount that money can't hold makes the order count for neither measure;
    ``quality.order_rules`` names it.
    """
    return orders.filter(F.col("order_time_series").isNotNull()
                         & F.col("num").isNotNull()
                         & has_cents("total_price"))


def project_order_dimension(orders: DataFrame, dim: str = OVERALL) -> DataFrame:
    """Each counted order as ``member, units, amount, event_time``.

    ``amount`` is the total price rounded half-up to cents per order, so sums
    are exact decimals.
    """
    member = member_column(dim, ORDER_DIMENSIONS)
    return counted_orders(orders).select(
        member.alias("member"),
        F.col("num").alias("units"),
        money("total_price").alias("amount"),
        event_time("order_time_series").alias("event_time"))


def fan_out(df: DataFrame, dims: list[str], known: dict[str, str],
            keep: list[Column]) -> DataFrame:
    """One row per input row and dimension: ``dimension, member`` plus ``keep``."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               member_column(d, known).alias("member")) for d in dims])
    return df.select(F.inline(pairs), *keep)


def order_dimension_rows(orders: DataFrame, dims: list[str]) -> DataFrame:
    """Counted orders fanned out to ``dimension, member, units, amount, event_time``."""
    return fan_out(counted_orders(orders), dims, ORDER_DIMENSIONS, [
        F.col("num").alias("units"),
        money("total_price").alias("amount"),
        event_time("order_time_series").alias("event_time")])


def counted_users(users: DataFrame) -> DataFrame:
    return users.filter(F.col("register_time_series").isNotNull())


def project_user_dimension(users: DataFrame, dim: str = OVERALL) -> DataFrame:
    """Each sign-up with an event time as ``member, label, source, event_time``."""
    member = member_column(dim, USER_DIMENSIONS)
    return counted_users(users).select(
        member.alias("member"),
        F.col("register_label").alias("label"),
        F.col("register_source").alias("source"),
        event_time("register_time_series").alias("event_time"))


def user_dimension_rows(users: DataFrame, dims: list[str],
                        extra: list[Column] | None = None) -> DataFrame:
    """Sign-ups fanned out to ``dimension, member, label, source, event_time``."""
    return fan_out(counted_users(users), dims, USER_DIMENSIONS, [
        F.col("register_label").alias("label"),
        F.col("register_source").alias("source"),
        event_time("register_time_series").alias("event_time"),
        *(extra or [])])
