"""Money: prices arrive as doubles and are summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MOST_MONEY = 9999999999999998.0  # the greatest double that MONEY holds
# Exact type for summing unrounded prices; rounding happens after the sum.
EXACT = "decimal(38,18)"


def money(col: Column | str) -> Column:
    """A double amount rounded half-up to cents from its shortest decimal text.

    ``1.005`` becomes ``1.01``: the double is first written as the shortest
    text that reads back to it, so binary noise never decides a half cent.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string").try_cast(MONEY)


def has_cents(col: Column | str) -> Column:
    """Whether ``money`` has a value: false for NaN, infinite and absurdly large amounts, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(-MOST_MONEY, MOST_MONEY)


def exact(col: Column | str) -> Column:
    """A double as an exact decimal, for sums that are rounded afterwards."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(EXACT)


def round_money(col: Column) -> Column:
    """Round an exact sum half-up to cents."""
    return F.round(col, 2).cast(MONEY_SUM)


def money_text(col: Column) -> Column:
    """A decimal as plain text with exactly two decimals and no exponent."""
    return col.cast(MONEY_SUM).cast("string")
