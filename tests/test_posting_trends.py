"""Late postings, employer spellings, skill demand and listed date layouts, on rows built here."""

import random
from datetime import date, timedelta

import pytest
from kempt.plans.posting_trends import company_aliases, late_postings, skill_demand_by_month


def expected_late(rows, reach=5, days=30):
    dated = [(i, d) for i, d in sorted(rows) if d]
    out = {}
    for at, (i, d) in enumerate(dated):
        sides = [dated[max(0, at - reach) : at], dated[at + 1 : at + 1 + reach]]
        gaps = [(sorted(x[1] for x in side)[(len(side) - 1) // 2] - d).days for side in sides if side]
        if gaps and min(gaps) >= days:
            out[i] = (str(d), min(gaps))
    return out


@pytest.mark.parametrize("n", [0, 1, 20, 400])
def test_late_postings_equal_a_plain_loop(spark, n):
    rng = random.Random(n)
    start = date(2024, 3, 1)
    rows = [(i * 7, None if rng.random() < 0.1 else start + timedelta(i // 10 - rng.choice([0, 0, 0, 20, 45, 90]))) for i in range(n)]
    df = spark.createDataFrame([(i, d and str(d)) for i, d in rows], "row_id long, dates string")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # several ranges, some of them with fewer rows than neighbours
    try:
        found = {r.row_id: (r.dates, r.days_late) for r in late_postings(df).collect()}
    finally:
        spark.conf.unset(merging)
    assert found == expected_late(rows)
    assert n < 400 or len(found) > 20


def test_company_aliases_choose_the_commonest_spelling(spark):
    composed, combining = "Caf\u00e9", "Cafe\u0301"
    names = ["ACME", "Acme", "Acme", "acme 4.1", "Straße AG", "STRASSE  AG", composed, combining, combining, "Cafe", "  ", None]
    got = {r.company: (r.postings, r.canonical) for r in company_aliases(spark.createDataFrame([(n,) for n in names], "company string")).collect()}
    assert got == {
        "ACME": (1, "Acme"), "Acme": (2, "Acme"), "acme": (1, "Acme"),
        "Straße AG": (1, "STRASSE  AG"), "STRASSE  AG": (1, "STRASSE  AG"),
        composed: (1, combining), combining: (2, combining), "Cafe": (1, "Cafe"),
    }


def test_skill_demand_counts_postings_without_skills_in_the_share(spark):
    rows = [("a", "Python and SQL", "2024-05-01"), ("b", "python", "2024-05-31"), ("c", None, "2024-05-02"), ("d", "nothing", "2024-05-03"),
            ("e", "SQL", "2024-06-01"), ("f", "SQL", "soon"), ("", "SQL", "2024-06-02")]
    found = skill_demand_by_month(spark.createDataFrame(rows, "company string, job_description string, dates string"))
    assert {(r.month, r.Skill.lower(), r.Count, r.Share) for r in found.collect()} == {
        ("2024-05", "python", 2, 0.5), ("2024-05", "sql", 1, 0.25), ("2024-06", "sql", 1, 1.0)}
