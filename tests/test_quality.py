"""Quality rules on made-up profile values, and the report law."""

import pytest
from pyspark.sql import functions as F

from shoptally.operators import quality as Q
from shoptally.plans import quality as plans

# Made-up field values: (value, passes).
CASES = {
    "mobile_format": [("13812345678", True), ("14412345678", True), ("15412345678", False),
                      ("17712345678", True), ("1381234567", False), ("138123456789", False),
                      ("14,12345678", False), ("１3812345678", False), (None, False), ("", False)],
    "email_format": [("ab@x.com", True), ("a@x.com", False), ("ab@x.com.cn", True),
                     ("ab@x.c", False), ("ab@x.a.b.c", False), ("_b@x.com", False)],
    "bank_account_format": [("1" * 16, True), ("1" * 17, False), ("1" * 19, True), ("1" * 22, True)],
    "user_name_format": [("ab", False), ("abc", True), ("a_b1", True), ("名字好", True),
                         ("Kaßa_Two", False), ("abcdefghijk", False)],
    "password_format": [("abc123", True), ("abc 123", False), ("abc'123", False),
                        ("abc’123", False), ("a" * 21, False), ("abc　123", False)],
    "pay_password_format": [("123456", True), ("12345", False), ("１23456", False)],
    "age_range": [("0", True), ("150", True), ("151", False), ("007", True), (" 31", False),
                  ("-1", False), ("", False), ("٣١", False)],
}


@pytest.mark.parametrize("rule", sorted(CASES))
def test_rule_cases(spark, rule):
    column = {"mobile_format": "mobile", "email_format": "email", "bank_account_format": "bank_account",
              "user_name_format": "user_name", "password_format": "password",
              "pay_password_format": "pay_password", "age_range": "age_text"}[rule]
    rules = {**Q.account_rules(), **Q.contact_rules()}
    df = spark.createDataFrame([(v,) for v, _ in CASES[rule]], f"{column} string")
    got = [r.ok for r in df.select(rules[rule].alias("ok")).collect()]
    assert got == [ok for _, ok in CASES[rule]]


def test_identity_rules(spark):
    # Made-up identity numbers: birth date in characters 7-14, gender digit 17th.
    rows = [("110101199001011234", "1990-01-01", "0", []),
            ("110101199001011234", "1990-01-01", "1", ["id_card_gender"]),
            ("110101199001011244", "1990-01-01", "1", []),
            ("110101199001011234", "1990-01-02", "0", ["id_card_birth"]),
            ("110101199001011214", "1990-01-01", "0", []),
            ("110101190002291214", "1900-02-29", "0", ["birth_date_valid"]),
            ("110101200002291214", "2000-02-29", "0", []),
            ("110101900101121", "1990-01-01", "0", ["id_card_birth", "id_card_gender"]),
            (None, None, None, ["birth_date_valid", "id_card_birth", "id_card_gender"])]
    df = spark.createDataFrame([r[:3] for r in rows], "id_card string, birth_date string, gender_code string")
    got = [r.failed for r in Q.validate(df, Q.identity_rules(), []).collect()]
    assert got == [r[3] for r in rows]


def test_date_order(spark):
    rows = [("20260101 10:00:00", "20260101 10:00:01", True), ("20260101 10:00:00", "20260101 10:00:00", False),
            ("20260230 10:00:00", "20260301 10:00:00", False), ("20260101 24:00:00", "20260102 10:00:00", False),
            (None, "20260101 10:00:00", False)]
    df = spark.createDataFrame([r[:2] for r in rows], "register_time string, last_login string")
    rule = Q.date_order_rules()["login_after_register"]
    assert [r.ok for r in df.select(rule.alias("ok")).collect()] == [r[2] for r in rows]


def test_report_matches_tags(spark, sf_dir):
    report = {r.rule: (r.checked, r.failed) for r in plans.profile_quality_report(spark, sf_dir).collect()}
    tagged = (plans.validate_account_fields(spark, sf_dir)
              .unionByName(plans.validate_contact_fields(spark, sf_dir))
              .unionByName(plans.validate_identity_fields(spark, sf_dir)))
    counts = {r.rule: r.n for r in tagged.select(F.explode("failed").alias("rule"))
              .groupBy("rule").count().withColumnRenamed("count", "n").collect()}
    profiles = spark.read.parquet(f"{sf_dir}/member_profiles.parquet").count()
    for rule, (checked, failed) in report.items():
        assert checked == profiles
        if rule != "login_after_register":
            assert failed == counts.get(rule, 0)
    failed_order = plans.validate_date_order(spark, sf_dir).filter(~F.col("passed")).count()
    assert report["login_after_register"][1] == failed_order


def test_split_keeps_whole_rows_once(spark, tmp_path):
    # Made-up accounts: two pass, one fails a rule, one is all null.
    rows = [(1, "anna_1", "secret77", "123456", "30"), (2, "bob", "secret78", "654321", "41"),
            (3, "x", "secret79", "123456", "30"), (4, None, None, None, None)]
    profiles = spark.createDataFrame(rows, "profile_id long, user_name string, password string, pay_password string, age_text string")
    for n, table in enumerate((profiles, profiles.limit(0))):
        path = f"{tmp_path}/{n}"
        tagged = Q.validate(table, Q.account_rules())
        split = Q.split_clean(tagged, path)
        assert sorted(split.select(*profiles.columns).collect(), key=lambda r: r.profile_id) == (rows if n == 0 else [])
    clean, bad = (spark.read.parquet(f"{tmp_path}/0/quarantined={x}") for x in ("false", "true"))
    assert sorted(tuple(r) for r in clean.select(*profiles.columns).collect()) == rows[:2]
    assert {r.profile_id: r.failed for r in bad.collect()}[3] == ["user_name_format"]
    assert bad.count() == 2 and set(profiles.columns) <= set(bad.columns)


def test_number_forms_match_a_table(spark):
    from shoptally.operators.number_forms import NUMBER_FORMS, number_form_counts
    # Made-up texts, and the forms that each has.
    forms = {
        "0": "integer non_negative_integer non_positive_integer decimal non_negative_decimal non_positive_decimal "
             "canonical_integer canonical_number",
        "7": "integer non_negative_integer positive_integer decimal non_negative_decimal positive_decimal "
             "canonical_integer canonical_number",
        "007": "integer non_negative_integer decimal non_negative_decimal positive_decimal",
        "000": "integer non_negative_integer non_positive_integer decimal non_negative_decimal non_positive_decimal",
        "+7": "positive_integer canonical_integer canonical_number",
        "+0": "canonical_integer canonical_number",
        "-7": "integer negative_integer non_positive_integer decimal negative_decimal non_positive_decimal "
              "canonical_integer canonical_number",
        "-0": "integer non_positive_integer decimal non_positive_decimal canonical_integer canonical_number",
        "-07": "integer non_positive_integer decimal negative_decimal non_positive_decimal",
        "0.0": "decimal non_negative_decimal non_positive_decimal canonical_number",
        "0.50": "decimal non_negative_decimal positive_decimal canonical_number",
        "-0.50": "decimal negative_decimal non_positive_decimal canonical_number",
        "+1.5": "canonical_number",
        "": "", " 7": "", "7\n": "", "7.": "", ".5": "", "1e3": "", "７": "", "1.2.3": "", "+": "", "-": "",
    }
    rows = [(text, None) for text in forms] + [(None, "7")]
    found = number_form_counts(spark.createDataFrame(rows, "a string, b string"), ["a", "b"]).collect()
    got = {(r.column_name, r.rule): (r.checked, r.passed) for r in found}
    assert len(got) == 2 * len(NUMBER_FORMS) == 24
    for form in NUMBER_FORMS:
        assert got["a", form] == (len(rows), sum(form in x.split() for x in forms.values())), form
        assert got["b", form] == (len(rows), int(form in forms["7"].split())), form


def test_failing_codes_are_quarantined_whole(spark, tmp_path):
    rows = [(1, "paid", "F"), (2, "PAID", "F"), (3, " paid", None), (4, "paid,unpaid", "M"), (5, "", "M"), (6, "PAID", "x")]
    orders = spark.createDataFrame(rows, "id int, status string, gender string")
    tagged = Q.validate(orders, Q.code_rules({"status": "unpaid,paid", "gender": "F,M"}))
    bad = Q.split_clean(tagged, f"{tmp_path}/0").filter("quarantined")
    assert {r.id: r.failed for r in bad.collect()} == {
        2: ["status"], 3: ["gender", "status"], 4: ["status"], 5: ["status"], 6: ["gender", "status"]}
    assert {(r.column_name, r.value): r["rows"] for r in Q.failing_values(bad, ["status", "gender"]).collect()} == {
        ("status", "PAID"): 2, ("status", " paid"): 1, ("status", "paid,unpaid"): 1, ("status", ""): 1,
        ("gender", None): 1, ("gender", "x"): 1}


def test_amounts_that_money_cannot_hold_count_for_neither_measure(spark):
    from shoptally.operators.sales import sales_by
    rows = [(1, 1, 2.5), (1, 2, float("nan")), (1, 4, 1e16), (1, 8, float("-inf")), (1, 16, -9999999999999998.0), (1, 32, None)]
    orders = spark.createDataFrame(rows, "order_time_series long, num int, total_price double") \
        .selectExpr("*", "'F' AS gender", "13812345678L AS phone", "'x' AS order_time")
    total = sales_by(orders).first()
    assert (total.units, str(total.amount)) == (17, "-9999999999999995.50")
    failed = {r.num: "amount_in_range" in r.failed for r in Q.validate(orders, Q.order_rules()).collect()}
    assert failed == {1: False, 2: True, 4: True, 8: True, 16: False, 32: False}
