"""Data-quality checks over member profiles, landed sign-ups and landed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ORDER_CODES
from ..operators import quality as Q
from ..operators.number_forms import number_form_counts
from ..session import run_dir
from ..sources.tables import read_table


def _profiles(spark, data_dir):
    return read_table(spark, data_dir, "member_profiles")


def _checked(spark: SparkSession, tagged: DataFrame, job: str,
             quarantine_when=None) -> DataFrame:
    """Write clean and quarantined rows, whole, then return the tagged rows read back."""
    written = Q.split_clean(tagged, f"{run_dir(spark, job)}/checked", quarantine_when)
    return written.select(*tagged.columns)


def validate_account_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles tagged with the account rules they fail; clean and quarantined profiles written."""
    tagged = Q.validate(_profiles(spark, data_dir), Q.account_rules())
    return _checked(spark, tagged, "account_checks").select("profile_id", "failed", "clean")


def validate_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles tagged with the contact rules they fail; clean and quarantined profiles written."""
    tagged = Q.validate(_profiles(spark, data_dir), Q.contact_rules())
    return _checked(spark, tagged, "contact_checks").select("profile_id", "failed", "clean")


def validate_identity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member profiles tagged with the birth-date and identity-number rules they fail."""
    return Q.validate(_profiles(spark, data_dir), Q.identity_rules(), ["profile_id"])


def validate_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each member's last login is strictly later than registration."""
    rule = Q.date_order_rules()["login_after_register"]
    return _profiles(spark, data_dir).select("profile_id", rule.alias("passed"))


def profile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and failed profile counts per rule, in one scan."""
    return Q.quality_report(_profiles(spark, data_dir), Q.profile_rules())


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sign-ups tagged with the field rules they fail; clean and quarantined rows written."""
    tagged = Q.validate(read_table(spark, data_dir, "registrations"), Q.registration_rules())
    return _checked(spark, tagged, "registration_checks")


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag landed orders; rows the sales totals skip go to quarantine with their reasons."""
    tagged = Q.validate(read_table(spark, data_dir, "order_events"), Q.order_rules())
    skipped = F.arrays_overlap("failed", F.array(*map(F.lit, ("has_time", "has_measures", "amount_in_range"))))
    return _checked(spark, tagged, "order_checks", skipped)


def order_code_audit(spark: SparkSession, data_dir: str, allowed: dict[str, str] | None = None) -> DataFrame:
    """Order codes outside their allowed lists, and how many orders hold them.

    Such codes form groups of their own in the totals.  The orders that hold
    one are quarantined whole, with the names of the failing columns; the
    report is counted from them.
    """
    allowed = allowed or ORDER_CODES
    tagged = Q.validate(read_table(spark, data_dir, "order_events"), Q.code_rules(allowed))
    quarantined = Q.split_clean(tagged, f"{run_dir(spark, 'order_codes')}/checked").filter("quarantined")
    return Q.failing_values(quarantined, list(allowed)).withColumnRenamed("rows", "orders")


def number_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each text column of the member profiles have each number form."""
    profiles = _profiles(spark, data_dir)
    return number_form_counts(profiles, [c for c, kind in profiles.dtypes if kind == "string"])


_ALLOWED = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, unnest(string_split('{codes}', ',')) AS code" for column, codes in ORDER_CODES.items())
ORDER_CODE_AUDIT_SQL = f"""
WITH allowed AS ({_ALLOWED}),
     held AS (SELECT unnest(['status', 'gender', 'goods_type']) AS column_name,
                     unnest([status, gender, goods_type]) AS value FROM order_events)
SELECT column_name, value, count(*) AS orders FROM held
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.column_name = held.column_name AND a.code = held.value)
GROUP BY ALL"""
