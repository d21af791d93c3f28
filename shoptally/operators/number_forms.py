"""Which number forms the values of text columns have, to choose column types.

A form is a pattern for the whole text; digits are ASCII, and null and empty
text have no form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NATURAL = "[1-9][0-9]*"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_ZERO_DECIMAL = r"0+(?:\.0+)?"
_POSITIVE_DECIMAL = r"(?=[0-9.]*[1-9])" + _DECIMAL
_CANONICAL = f"[+-]?(?:0|{_NATURAL})"

NUMBER_FORMS = {
    "integer": "-?[0-9]+",
    "non_negative_integer": "[0-9]+",
    "positive_integer": rf"\+?{_NATURAL}",
    "negative_integer": f"-{_NATURAL}",
    "non_positive_integer": "-[0-9]+|0+",
    "decimal": f"-?{_DECIMAL}",
    "non_negative_decimal": _DECIMAL,
    "positive_decimal": _POSITIVE_DECIMAL,
    "negative_decimal": f"-{_POSITIVE_DECIMAL}",
    "non_positive_decimal": f"-{_DECIMAL}|{_ZERO_DECIMAL}",
    "canonical_integer": _CANONICAL,  # one way of writing each whole number, but for the sign
    "canonical_number": rf"{_CANONICAL}(?:\.[0-9]+)?",
}


def number_form_counts(rows: DataFrame, columns: list[str], forms: dict[str, str] = NUMBER_FORMS) -> DataFrame:
    """Per text column and form, how many values were ``checked`` and how many ``passed``.

    Each row is fanned out to its columns, so one scan and one small aggregate
    serve all columns and forms.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = rows.select(F.inline(values)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.col("value").rlike(rf"\A(?:{form})\z")).alias(name) for name, form in forms.items()])
    passed = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("passed")) for name in forms])
    return counts.select("column_name", "checked", F.inline(passed)).select("column_name", "rule", "checked", "passed")
