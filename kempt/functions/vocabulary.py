"""Tagging vocabularies for job-posting descriptions.

The lists and their order are part of the output: labels are reported in list order and
list spelling.
"""

from __future__ import annotations

from kempt.functions.tagging import literal, literal_rules

# The 44 skill terms, in report order.
SKILL_TERMS = [
    "Python", "SQL", "Spark", "Snowflake", "AWS", "Java", "JavaScript", "Scala",
    "Tableau", "ETL", "Talend", "Informatica", "BigQuery", "PowerBI", "Looker",
    "Redshift", "DBT", "Airflow", "HIVE", "Azure", "GCP", "Docker", "Kubernetes",
    "Kafka", "MongoDB", "PostgreSQL", "MySQL", "Oracle", "Cassandra", "Redis",
    "Terraform", "Jenkins", "Git", "Linux", "Hadoop", "Pandas", "NumPy",
    "TensorFlow", "PyTorch", "Scikit-learn", "R", "SAS", "SPSS", "Excel",
]
SKILL_RULES = literal_rules([(term, [term]) for term in SKILL_TERMS])

# Experience levels, tried in this order; the first that hits wins.  \s is Unicode white space.
EXPERIENCE_RULES = [
    ("Entry", [r"entry", r"0[-\s]?to[-\s]?2\s+years?", r"under\s+1\s+year", r"junior", r"fresher",
               r"0[-\s]?2\s+years?"]),
    ("Mid", [r"mid", r"3[-\s]?to[-\s]?5\s+years?", r"intermediate", r"3[-\s]?5\s+years?"]),
    ("Senior", [r"senior", r"lead", r"6\+?\s+years?", r"8\+?\s+years?", r"manager", r"principal",
                r"staff", r"architect"]),
]

# Employment types, in report order.
JOB_TYPE_RULES = [
    ("Full-time", [r"full[-\s]?time"]),
    ("Part-time", [r"part[-\s]?time"]),
    ("Contract", [r"contract"]),
    ("Internship", [r"intern(ship)?"]),
    ("Remote", [r"remote"]),
    ("Hybrid", [r"hybrid"]),
]

# Benefit categories and their keywords, in report order.
BENEFIT_TERMS = [
    ("Insurance", ["insurance", "medical", "dental", "vision", "health"]),
    ("Bonus", ["bonus", "incentive", "commission"]),
    ("Retirement", ["retirement", "401k", "pension"]),
    ("Stock", ["stock", "equity", "shares", "rsu"]),
    ("Assistance", ["assistance", "support", "help"]),
    ("Development", ["development", "training", "education", "learning"]),
    ("Vacation", ["vacation", "pto", "paid time off", "leave"]),
    ("Flexible", ["flexible", "work from home", "wfh"]),
]
BENEFIT_RULES = [(label, [literal(t) for t in terms]) for label, terms in BENEFIT_TERMS]
