"""Data-quality rules as column expressions, and the jobs that apply them.

A rule is a name and a boolean column that is true when a row passes; it is
never null (a null input fails).  ``validate`` tags every row with the sorted
names of the rules it fails; ``quality_report`` counts checked and failed
rows per rule in one scan.  Patterns test the whole string (``\\A...\\z``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import LOCAL_UTC_OFFSET
from ..functions.money import has_cents
from ..functions.time import event_time, local_text

# Mobile number: 11 digits, prefix 13x, 144, 147, 15x except 154, 176-178 or 18x.
MOBILE = r"\A(?:13[0-9]|14[47]|15[0-35-9]|17[6-8]|18[0-9])[0-9]{8}\z"
# E-mail: a letter or digit, one or more of letters, digits, _ . -, "@", one or
# more of letters, digits, _ -, then one or two groups of "." and 2-3 of those.
EMAIL = r"\A[A-Za-z0-9][A-Za-z0-9_.\-]+@[A-Za-z0-9_\-]+(?:\.[A-Za-z0-9_\-]{2,3}){1,2}\z"
# Bank account: 16, 18, 19 or 22 digits, no checksum.
BANK_ACCOUNT = r"\A(?:[0-9]{16}|[0-9]{18}|[0-9]{19}|[0-9]{22})\z"
# User name: 3-10 characters, each A-Z, a-z, 0-9, _ or a CJK ideograph U+4E00-U+9FA5.
USER_NAME = r"\A[A-Za-z0-9_\x{4E00}-\x{9FA5}]{3,10}\z"
# Password: 6-20 characters, none white space, ' or the curly quotes U+2018/U+2019.
PASSWORD = r"\A[^\p{IsWhite_Space}'\x{2018}\x{2019}]{6,20}\z"
# Payment password: exactly 6 digits.
PAY_PASSWORD = r"\A[0-9]{6}\z"
DIGITS = r"\A[0-9]+\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_TIME = r"\A[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DASHED_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _never_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def matches(col: Column | str, pattern: str) -> Column:
    """Whole-string match of ``pattern``; null fails."""
    return _never_null(_c(col).rlike(pattern))


def integer_in_range(col: Column | str, lo: int, hi: int) -> Column:
    """ASCII digits only (leading zeros allowed) with a value in ``[lo, hi]``."""
    c = _c(col)
    digits = F.regexp_replace(c, r"\A0+(?=[0-9])", "")
    value = F.when(F.length(digits) <= 18, digits.try_cast("bigint"))
    return _never_null(c.rlike(DIGITS) & value.between(lo, hi))


def strict_time(col: Column | str, pattern: str, shape: str) -> Column:
    """Text of exactly ``pattern`` that is a real date and time, as a timestamp.

    Parsing then formatting back must give the same text, so no lenient
    reading (day 31 of a short month, hour 24) gets through.
    """
    c = _c(col)
    parsed = F.try_to_timestamp(c.cast("string"), F.lit(pattern)).cast("timestamp_ntz")
    ok = c.rlike(shape) & (F.date_format(parsed, pattern) == c)
    return F.when(_never_null(ok), parsed)


def is_real_date(col: Column | str) -> Column:
    """``yyyy-MM-dd``: ASCII digits, a real Gregorian date, year 1000-2999."""
    c = _c(col)
    parsed = strict_time(F.concat(c, F.lit(" 00:00:00")), "yyyy-MM-dd HH:mm:ss", DASHED_TIME)
    year = F.substring(c, 1, 4).try_cast("int")
    return _never_null(c.rlike(ISO_DATE) & parsed.isNotNull() & year.between(1000, 2999))


def mobile_format(col: Column | str) -> Column:
    return matches(_c(col).cast("string"), MOBILE)


def one_of(col: Column | str, codes: list[str]) -> Column:
    """Whole text equal to one of the allowed codes; case and white space count, null fails."""
    return _never_null(_c(col).isin(codes))


def code_rules(allowed: dict[str, str]) -> dict[str, Column]:
    """A rule per column, named as the column, from its comma-separated list of allowed codes."""
    return {name: one_of(name, codes.split(",")) for name, codes in allowed.items()}


def failing_values(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and value that fails the column's rule, the number of ``rows`` with it; null is one value."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return (tagged.select("failed", F.inline(values))
            .filter(F.array_contains("failed", F.col("column_name")))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def account_rules() -> dict[str, Column]:
    return {
        "user_name_format": matches("user_name", USER_NAME),
        "password_format": matches("password", PASSWORD),
        "pay_password_format": matches("pay_password", PAY_PASSWORD),
        "age_range": integer_in_range("age_text", 0, 150),
    }


def contact_rules() -> dict[str, Column]:
    return {
        "mobile_format": mobile_format("mobile"),
        "email_format": matches("email", EMAIL),
        "bank_account_format": matches("bank_account", BANK_ACCOUNT),
    }


def identity_rules() -> dict[str, Column]:
    id_card = F.col("id_card")
    eighteen = _never_null(F.length(id_card) == 18)
    digit17 = F.substring(id_card, 17, 1)
    parity = F.when(digit17.rlike(r"\A[0-9]\z"), digit17.cast("int") % 2)
    gender = F.col("gender_code")
    gender_ok = (((gender == "0") & (parity == 1)) | ((gender == "1") & (parity == 0)))
    birth = F.regexp_replace(F.col("birth_date"), "-", "")
    return {
        "birth_date_valid": is_real_date("birth_date"),
        "id_card_birth": eighteen & _never_null(F.substring(id_card, 7, 8) == birth),
        "id_card_gender": eighteen & _never_null(gender_ok),
    }


def date_order_rules() -> dict[str, Column]:
    registered = strict_time("register_time", "yyyyMMdd HH:mm:ss", COMPACT_TIME)
    last_login = strict_time("last_login", "yyyyMMdd HH:mm:ss", COMPACT_TIME)
    return {"login_after_register": _never_null(last_login > registered)}


def profile_rules() -> dict[str, Column]:
    """Every member-profile rule."""
    return {**account_rules(), **contact_rules(), **identity_rules(), **date_order_rules()}


def time_text_matches(text: Column | str, ms: Column | str,
                      utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text equal to the event time at local time."""
    t = _c(text)
    return _never_null(t.rlike(DASHED_TIME) & (t == local_text(event_time(ms), utc_offset)))


def registration_rules(utc_offset: str = LOCAL_UTC_OFFSET) -> dict[str, Column]:
    return {
        "age_in_range": integer_in_range("age", 15, 74),
        "phone_mobile": mobile_format("phone"),
        "time_text": time_text_matches("register_time", "register_time_series", utc_offset),
        "label_present": _never_null(F.col("register_label").isin(0, 1)),
    }


def order_rules(utc_offset: str = LOCAL_UTC_OFFSET) -> dict[str, Column]:
    return {
        "has_time": F.col("order_time_series").isNotNull(),
        "amount_in_range": F.coalesce(has_cents("total_price"), F.lit(True)),
        "has_measures": F.col("num").isNotNull() & F.col("total_price").isNotNull(),
        "phone_mobile": mobile_format("phone"),
        "time_text": time_text_matches("order_time", "order_time_series", utc_offset),
    }


def failed_rules(rules: dict[str, Column]) -> Column:
    """Sorted names of the failed rules (an empty array when all pass)."""
    names = [F.when(~cond, F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*names)))


def validate(df: DataFrame, rules: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Rows with ``failed`` (sorted rule names) and ``clean``."""
    keep = keep if keep is not None else df.columns
    tagged = df.select(*keep, failed_rules(rules).alias("failed"))
    return tagged.withColumn("clean", F.size("failed") == 0)


def quality_report(df: DataFrame, rules: dict[str, Column], by: list[Column | str] | None = None) -> DataFrame:
    """Checked and failed row counts per rule (and per ``by`` group), one scan."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("_checked")] + [
        F.count_if(~cond).alias(f"_f_{i}") for i, cond in enumerate(rules.values())]
    counts = (df.groupBy(*by) if by else df.groupBy()).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_f_{i}").alias("failed"))
                        for i, name in enumerate(rules)])
    group_cols = [c for c in counts.columns if not c.startswith("_")]
    return counts.select(*group_cols, F.col("_checked").alias("checked"), F.inline(entries)) \
        .select(*group_cols, "rule", "checked", "failed")


def split_clean(tagged: DataFrame, path: str, quarantine_when: Column | None = None) -> DataFrame:
    """Write whole rows to two tables by one pass, and return all of them read back.

    Rows with a failed rule, or those for which ``quarantine_when`` holds, go to
    ``<path>/quarantined=true`` with their rule names, the others to
    ``<path>/quarantined=false``.
    """
    bad = ~F.col("clean") if quarantine_when is None else quarantine_when
    split = tagged.withColumn("quarantined", _never_null(bad))
    split.write.partitionBy("quarantined").parquet(path)
    return tagged.sparkSession.read.schema(split.schema).parquet(path)
