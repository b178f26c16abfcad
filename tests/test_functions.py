"""Edge cases of the column functions, on small rows built here (odd rows included)."""

import pytest
from pyspark.sql import functions as F
from kempt.functions.money import salary_amount, salary_currency, salary_unit, split_currency
from kempt.functions.numbers import coerce_year, lenient_number, parse_count
from kempt.functions.tagging import first_match, tag_all, tag_all_by_scan
from kempt.functions.text import NA_TOKENS, blank_to_null, clean_company, null_tokens_to_null, strip_unicode
from kempt.functions.vocabulary import BENEFIT_RULES, EXPERIENCE_RULES, JOB_TYPE_RULES, SKILL_RULES, SKILL_TERMS


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_lenient_number(spark):
    vals = ["4.0", "Get", "4d", "nan", " 4.1 ", "+4.1", ".5", "5.", "1e3", "4,1", "4.1.0", "0x1p3", "inf", "", None, "-1"]
    assert one_col(spark, vals, lenient_number) == [4.0, None, None, None, 4.1, 4.1, 0.5, 5.0, 1000.0, None, None, None, None, None, None, -1.0]


def test_parse_count(spark):
    assert one_col(spark, ["1,23,456", "GET", "FREE Delivery by Amazon", "3,836", None], parse_count) == [123456.0, None, None, 3836.0, None]


def test_split_currency(spark):
    vals = ["₹1,049.50", "Rs. 1,049", "499", "₹1.2.3", None, "₹0", "₹59 only"]
    got = one_col(spark, vals, split_currency)
    assert [tuple(r) for r in got] == [("₹", 1049.5), ("Rs.", 1049.0), (None, None), ("₹", None), (None, None), ("₹", 0.0), ("₹", 59.0)]


def test_clean_company(spark):
    vals = ["Acme\n4.1", "Studio 54", "3M", "360", None, "  Padded Co  ", "Acme 4.1\n", "Beta ", "Gamma 12 Ltd"]
    assert one_col(spark, vals, clean_company) == ["Acme", "Studio", "3M", "", None, "Padded Co", "Acme", "Beta", "Gamma 12 Ltd"]


def test_strip_and_blank(spark):
    assert one_col(spark, [" x\n", " ", ""], strip_unicode) == ["x", "", ""]
    assert one_col(spark, ["", " ", "a", None], blank_to_null) == [None, " ", "a", None]


def test_null_tokens(spark):
    vals = list(NA_TOKENS) + ["Null", "none", "x"]
    got = one_col(spark, vals, null_tokens_to_null)
    assert got == [None] * len(NA_TOKENS) + ["Null", "none", "x"]


def test_coerce_year(spark):
    vals = ["1999.0", "Unknown", "-1", "1999.5", " 2004.0 ", "1999", None]
    assert one_col(spark, vals, coerce_year) == [1999, None, -1, None, 2004, 1999, None]


def test_salary_parts(spark):
    vals = ["$95,000 /yr (est.)", "$45.50 /hr", "$80K - $100K", "50 per hour", "Est. $50", "€52.000 /yr", None, "$0 /yr"]
    amounts = one_col(spark, vals, salary_amount)
    units = one_col(spark, vals, salary_unit)
    cur = one_col(spark, vals, salary_currency)
    assert amounts == [95000.0, 45.5, 80.0, 50.0, None, 52.0, None, 0.0]
    assert units == ["per year", "per hour", None, None, None, "per year", None, "per year"]
    assert cur == ["$", "$", "$", None, "$", None, None, "$"]


def skills(spark, vals):
    return one_col(spark, vals, lambda c: tag_all(c, SKILL_RULES))


def test_skills(spark):
    assert skills(spark, ["spark, sql, PYTHON, sql"]) == ["Python, SQL, Spark"]
    assert skills(spark, ["PostgreSQL and JavaScript", "R&D", "PySpark, Power BI", None, ""]) == [
        "JavaScript, PostgreSQL", "R", None, None, None]
    assert skills(spark, ["scikit-learn and SCIKIT-LEARN", "GitHub", "git.", "Java only", "_sql", "sql_", "Pythonic"]) == [
        "Scikit-learn", None, "Git", "Java", None, None, None]


def test_every_skill_term_hits_alone(spark):
    got = skills(spark, [f"we use {t.lower()} daily" for t in SKILL_TERMS])
    assert got == SKILL_TERMS


def test_experience_level(spark):
    vals = ["Senior or junior", "3-5 years", "8+ years", "10+ years", "5+ years", "senior data entry", "0 to 2 years",
            "under 1 year", "under 1 years", "3 to 5 years", "6 year", "midway", "Staff engineer", None, "Lead"]
    got = one_col(spark, vals, lambda c: first_match(c, EXPERIENCE_RULES))
    assert got == ["Entry", "Mid", "Senior", None, None, "Entry", "Entry", "Entry", None, "Mid", "Senior", None, "Senior", None, "Senior"]


def test_job_types(spark):
    vals = ["remote, fulltime", "international contractor", "Part time contract", "internship or intern", "not remote", "HYBRID full-time"]
    got = one_col(spark, vals, lambda c: tag_all(c, JOB_TYPE_RULES))
    assert got == ["Full-time, Remote", None, "Part-time, Contract", "Internship", "Remote", "Full-time, Hybrid"]


def test_benefits(spark):
    vals = ["WFH, dental, vision", "401(k)", "401k match", "RSUs", "Paid time off and leave", "work from home", "Healthy"]
    got = one_col(spark, vals, lambda c: tag_all(c, BENEFIT_RULES))
    assert got == ["Insurance, Flexible", None, "Retirement", None, "Vacation", "Flexible", None]


@pytest.mark.parametrize("rules", [SKILL_RULES, JOB_TYPE_RULES, BENEFIT_RULES])
def test_single_scan_tagging_equals_per_rule_scan(spark, data_root, rules):
    df = spark.read.parquet(f"{data_root}/sf0.01/job_postings.parquet")
    fast = df.select("row_id", tag_all("job_description", rules).alias("t"))
    slow = df.select("row_id", tag_all_by_scan("job_description", rules).alias("t"))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_dotted_capital_i_keeps_its_label(spark):
    from kempt.functions.tagging import tag_all, tag_all_by_scan
    from kempt.functions.vocabulary import SKILL_RULES

    df = spark.createDataFrame([("LİNUX and SQL",)], "t string")
    a, b = df.select(tag_all("t", SKILL_RULES), tag_all_by_scan("t", SKILL_RULES)).first()
    assert a == b and "Linux" in a.title()


def test_numeric_column_without_values_has_a_row(spark):
    from kempt.operators.profiling import numeric_stats

    df = spark.createDataFrame([(1.0, None), (3.0, None)], "x double, y double")
    rows = {r["Column"]: r for r in numeric_stats(df, exclude=()).collect()}
    assert (rows["x"]["count"], rows["x"]["p50"]) == (2, 2.0)
    assert (rows["y"]["count"], rows["y"]["mean"]) == (0, None)
