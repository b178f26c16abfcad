"""Job-posting queries over a folder of tables: each takes (spark, tables_dir).

They read ``<tables_dir>/job_postings.parquet`` and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.functions.dates import normalize_date as _normalize_date
from kempt.functions.money import yearly_pay as _yearly_pay
from kempt.functions.numbers import coerce_year as _coerce_year
from kempt.functions.numbers import lenient_number
from kempt.functions.tagging import first_match, tag_all, with_tags
from kempt.functions.text import blank_to_null as _blank_to_null
from kempt.functions.vocabulary import BENEFIT_RULES, EXPERIENCE_RULES, JOB_TYPE_RULES, SKILL_RULES
from kempt.operators import profiling
from kempt.operators.cleaning import fill_within_group, impute_group_median
from kempt.plans import jobs as J
from kempt.plans import posting_trends as trends
from kempt.plans import skill_reports
from kempt.session import spread_for_cpu
from kempt.sources.tables import read_table
from kempt.stored import stored

TABLE = "job_postings"


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _to_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(postings(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned postings, stored for reports that read them several times."""
    return stored(clean_jobs(spark, tables_dir))


def _tags(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    """Only the asked-for tags of the kept postings, stored once as counting reads them twice."""
    kept = J.drop_blank_company(_to_tag(spark, tables_dir).select("company", "job_description"))
    tagged = with_tags(kept, "job_description", rules)
    return tagged.withColumn("experience_level", first_match("job_description", EXPERIENCE_RULES)).select("experience_level", *rules)


def _companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept postings with their company's rating and founding year."""
    kept = J.drop_blank_company(postings(spark, tables_dir).select("company", "company_rating", "company_founded"))
    return kept.select("company", lenient_number("company_rating").alias("company_rating"), _coerce_year("company_founded").alias("company_founded"))


def salaries(spark: SparkSession, tables_dir: str, *columns: str, **rules) -> DataFrame:
    """Kept postings' pay units and imputed salaries, with ``columns`` and the tags that ``rules`` name
    but without the rest of a full cleaning."""
    rows = _own_salaries(spark, tables_dir, *columns, **rules)
    return impute_group_median(rows, "salary_estimate", J.IMPUTE_KEYS).drop("job_title")


def _own_salaries(spark: SparkSession, tables_dir: str, *columns: str, **rules) -> DataFrame:
    kept = J.drop_blank_company(_to_tag(spark, tables_dir))
    if rules:
        kept = with_tags(kept, "job_description", rules)
    rows = J.parse_salary(kept.withColumn("experience_level", first_match("job_description", EXPERIENCE_RULES)))
    return stored(rows.select(*J.IMPUTE_KEYS, "salary_estimate", "salary_unit", *columns, *rules))


def filled_values(spark, tables_dir):
    """Salaries and company facts that cleaning took from other postings, with their origin."""
    return J.filled_values(_own_salaries(spark, tables_dir, "row_id", *J.COMPANY_FACTS))


def yearly_pay(spark, tables_dir):
    """Advertised pay as a yearly range."""
    return postings(spark, tables_dir).select("row_id", _yearly_pay("salary_estimate").alias("pay")).select("row_id", "pay.*")


def skill_sets(spark, tables_dir):
    """Combinations of skills that at least 1 % of the postings with skills ask for."""
    return skill_reports.skill_sets(_tags(spark, tables_dir, skills=SKILL_RULES))


def new_skills(spark, tables_dir):
    """Terms that postings list beside known skills but that the list of skills lacks."""
    return skill_reports.new_skills(postings(spark, tables_dir))


def posting_dedup(spark, tables_dir):
    """Raw postings with exact re-scrapes collapsed to their first copy, with the copy count."""
    return J.posting_dedup(postings(spark, tables_dir))


def company_profile(spark, tables_dir):
    """One row per cleaned employer: postings, filled attributes, median pay per unit, top skills."""
    return J.company_profile(cleaned(spark, tables_dir))


def drop_index_column(spark, tables_dir):
    return J.drop_index_column(postings(spark, tables_dir))


def clean_company(spark, tables_dir):
    return J.with_clean_company(postings(spark, tables_dir)).select("row_id", "company")


def drop_blank_company(spark, tables_dir):
    return J.drop_blank_company(postings(spark, tables_dir)).select("row_id", "company")


def blank_to_null(spark, tables_dir):
    return postings(spark, tables_dir).select("row_id", _blank_to_null("company_revenue").alias("company_revenue"))


def drop_description(spark, tables_dir):
    return postings(spark, tables_dir).drop("job_description", "_c0")


def coerce_year(spark, tables_dir):
    return postings(spark, tables_dir).select("row_id", _coerce_year("company_founded").alias("company_founded"))


def normalize_date(spark, tables_dir):
    return postings(spark, tables_dir).select("row_id", _normalize_date("dates").alias("dates"))


def normalize_listed_dates(spark, tables_dir):
    """Posting dates, also those written month/day/year."""
    return postings(spark, tables_dir).select("row_id", _normalize_date("dates", ["m/d/y"]).alias("dates"))


def late_postings(spark, tables_dir):
    """Postings dated well before their neighbours in file order."""
    return trends.late_postings(postings(spark, tables_dir))


def company_aliases(spark, tables_dir):
    """Employer names with their number of postings and commonest spelling."""
    return trends.company_aliases(postings(spark, tables_dir))


def skill_demand_by_month(spark, tables_dir):
    """Postings that name a skill, and their share, per month."""
    return trends.skill_demand_by_month(postings(spark, tables_dir))


def parse_salary(spark, tables_dir):
    return J.parse_salary(postings(spark, tables_dir)).select("row_id", *J.SALARY_COLUMNS)


def extract_skills(spark, tables_dir):
    return _to_tag(spark, tables_dir).select("row_id", tag_all("job_description", SKILL_RULES).alias("skills"))


def experience_level(spark, tables_dir):
    return _to_tag(spark, tables_dir).select("row_id", first_match("job_description", EXPERIENCE_RULES).alias("experience_level"))


def extract_job_types(spark, tables_dir):
    return with_tags(_to_tag(spark, tables_dir), "job_description", {"job_type": JOB_TYPE_RULES}).select("row_id", "job_type")


def extract_benefits(spark, tables_dir):
    return _to_tag(spark, tables_dir).select("row_id", tag_all("job_description", BENEFIT_RULES).alias("benefits"))


def parse_description(spark, tables_dir):
    return J.parse_description(_to_tag(spark, tables_dir)).select("row_id", *J.TAG_COLUMNS)


def impute_salary(spark, tables_dir):
    """Kept postings with their salary imputed from (company, job_title, experience_level) peers."""
    return salaries(spark, tables_dir, "row_id").select("row_id", "salary_estimate")


def fill_within_company(spark, tables_dir):
    kept = stored(J.drop_blank_company(postings(spark, tables_dir)).select("row_id", "company", *J.COMPANY_FACTS))
    return fill_within_group(kept, J.COMPANY_FACTS, "company", "row_id").select("row_id", *J.COMPANY_FACTS)


def clean_jobs(spark, tables_dir):
    """The cleaned job-posting table."""
    return J.clean_jobs(postings(spark, tables_dir), store=stored)


def experience_distribution(spark, tables_dir):
    return J.experience_distribution(_tags(spark, tables_dir))


def job_type_distribution(spark, tables_dir):
    return J.job_type_distribution(stored(_tags(spark, tables_dir, job_type=JOB_TYPE_RULES)))


def benefits_distribution(spark, tables_dir):
    return J.benefits_distribution(stored(_tags(spark, tables_dir, benefits=BENEFIT_RULES)))


def skills_by_experience(spark, tables_dir):
    return J.skills_by_experience(stored(_tags(spark, tables_dir, skills=SKILL_RULES)))


def salary_stats_by_unit(spark, tables_dir):
    return J.salary_stats_by_unit(stored(salaries(spark, tables_dir)))


def salary_summary(spark, tables_dir):
    return J.salary_summary(stored(salaries(spark, tables_dir)))


def company_summary(spark, tables_dir):
    return J.company_summary(_companies(spark, tables_dir))


def jobs_summary(spark, tables_dir):
    return J.company_summary(_companies(spark, tables_dir)).unionByName(J.salary_summary(stored(salaries(spark, tables_dir))))


def salary_distribution(spark, tables_dir):
    return J.salary_distribution(stored(salaries(spark, tables_dir)))


def salary_distribution_by_level(spark, tables_dir):
    return J.salary_distribution_by_level(stored(salaries(spark, tables_dir)))


def top_skills(spark, tables_dir):
    return J.top_skills(stored(_tags(spark, tables_dir, skills=SKILL_RULES)))


def top_companies(spark, tables_dir):
    return J.top_companies(_companies(spark, tables_dir))


def salary_by_skill(spark, tables_dir):
    return J.salary_by_skill(stored(salaries(spark, tables_dir, skills=SKILL_RULES)))


def salary_by_sector(spark, tables_dir):
    rows = salaries(spark, tables_dir, "row_id", "company_sector")
    return J.salary_by_sector(stored(fill_within_group(rows, ["company_sector"], "company", "row_id")))


def approx_salary_quantiles(spark, tables_dir):
    return J.approx_salary_quantiles(salaries(spark, tables_dir))


def data_types(spark, tables_dir):
    return profiling.data_types(J.clean_jobs(postings(spark, tables_dir)))  # only the schema is read


def profile_info(spark, tables_dir):
    return profiling.profile_info(postings(spark, tables_dir))


def missing_by_column(spark, tables_dir):
    return profiling.missing_by_column(postings(spark, tables_dir))


def approx_profile_distinct(spark, tables_dir):
    return profiling.approx_distinct_by_column(postings(spark, tables_dir))


def jobs_report(spark, tables_dir):
    """Every job report section in one long table (section, row, field, value)."""
    from kempt.plans.report_tables import long_report

    return long_report(J.jobs_report(cleaned(spark, tables_dir)))
