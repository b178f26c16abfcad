"""Combinations of skills, missing skills, yearly pay and filled values, against plain loops."""

import random
from itertools import combinations

import pytest

from kempt.functions.money import yearly_pay
from kempt.plans.jobs import COMPANY_FACTS, filled_values
from kempt.plans.skill_reports import new_skills, skill_sets

TERMS = ["A", "B", "C", "D", "E", "F"]


def plain_sets(rows, share):
    rows = [set(r) for r in rows if r]
    found = {}
    for size in range(len(TERMS) + 1):
        for chosen in combinations(TERMS, size):
            naming = [r for r in rows if r >= set(chosen)]
            if size > 1 and naming and len(naming) / len(rows) >= share and set.intersection(*naming) == set(chosen):
                found[", ".join(chosen)] = (size, len(naming), len(naming) / len(rows))
    return found


@pytest.mark.parametrize(("n", "likely", "share"), [(0, 0.5, 0.01), (1, 0.9, 0.01), (60, 0.6, 0.1), (300, 0.4, 0.01), (100, 0.3, 0.07)])
def test_skill_sets_equal_all_subsets_tried(spark, n, likely, share):
    rng = random.Random(n)
    rows = [[t for t in TERMS if rng.random() < likely or (t == "F" and n == 60)] for _ in range(n)]
    df = spark.createDataFrame([(", ".join(r) or None,) for r in rows], "skills string")
    found = skill_sets(df, share, TERMS)
    assert {r.skills: (r["size"], r["Count"], r["Share"]) for r in found.collect()} == plain_sets(rows, share)


def test_new_skills_are_listed_beside_known_ones(spark):
    texts = ["We use SQL, Node.js and Excel.", "python and node.js", "SQL/Power BI/Excel", "SQL or Power BI, daily", "Python and we like it",
             "we work, we ship", "we care", "Node.js", None, ""]
    found = new_skills(spark.createDataFrame([(t,) for t in texts], "job_description string"), share=0.2)
    rows = {r.skill.lower(): (r["Count"], r["postings"], r["Share"]) for r in found.collect()}
    assert rows == {"node.js": (2, 3, 0.2), "power bi": (2, 2, 0.2)}


@pytest.mark.parametrize(("text", "low", "high", "currency"), [
    ("$80K - $100K", 80_000, 100_000, "$"), ("€52.000 /yr", 52_000, 52_000, "€"), ("$45.50 /hr", 94_640, 94_640, "$"),
    ("100 - 80k", 80_000, 100_000, None), ("$80K - 90 /yr", 90, 80_000, "$"), ("₹12,99,695 YEAR", 1_299_695, 1_299_695, "₹"),
    ("5000 a month", 60_000, 60_000, None), ("1.234.567 yr", 1_234_567, 1_234_567, None), ("1.2.3 yr", None, None, None),
    ("1.234,50 yr", 123_450, 123_450, None), ("$0 /yr", None, None, "$"), ("$0 - $5 /yr", None, None, "$"), ("Est. $50", None, None, "$"),
    ("5 per years", None, None, None), ("1 - 2 - 3 yr", None, None, None), ("5 /hr or 9 /yr", None, None, None), ("/yr", None, None, None),
    ("", None, None, None), (None, None, None, None),
])
def test_yearly_pay(spark, text, low, high, currency):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(yearly_pay("t").alias("pay")).select("pay.*").first()) == (low, high, currency)


def test_filled_values_name_their_origin(spark):
    pay = [(1, "a", 10.0), (2, "a", 30.0), (3, "a", None), (4, "a", 0.0), (5, "b", None), (6, "a", 20.0)]
    size = {2: "small", 4: "large", 5: None}
    rows = [(i, company, "analyst", None if i == 6 else "Mid", amount, size.get(i), None, None, "x" if i == 6 else None) for i, company, amount in pay]
    df = spark.createDataFrame(rows, f"row_id long, company string, job_title string, experience_level string, salary_estimate double, {', '.join(f'{c} string' for c in COMPANY_FACTS)}")
    found = {(r.row_id, r.column): (r.amount, r.value, r.donors, r.donor) for r in filled_values(df).collect()}
    assert found == {
        (3, "salary_estimate"): (20.0, None, 2, None), (4, "salary_estimate"): (20.0, None, 2, None),
        (1, "company_size"): (None, "small", 1, 2), (3, "company_size"): (None, "small", 1, 2), (6, "company_size"): (None, "large", 1, 4),
        **{(i, "company_industry"): (None, "x", 1, 6) for i in (1, 2, 3, 4)},
    }


def test_filled_values_equal_the_cleaned_table(spark, data_root):
    from kempt.plans import job_queries

    tables = f"{data_root}/sf0.001"
    clean = {r.row_id: r for r in job_queries.clean_jobs(spark, tables).collect()}
    found = job_queries.filled_values(spark, tables).collect()
    assert found
    for r in found:
        assert clean[r.row_id][r.column] == (r.value if r.amount is None else r.amount)
        assert r.donor is None or clean[r.donor][r.column] == r.value
