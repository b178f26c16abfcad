"""Job postings as a stream.

The functions that run a stream take a ``folder`` for its progress and output; called again with the same
one, they go on where they stopped.  Without it, every run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.functions.tagging import tag_all
from kempt.functions.vocabulary import SKILL_RULES
from kempt.plans import jobs as J
from kempt.streaming.runner import read_appended, read_latest, run_folders, run_to_completion, stream_table

TAGGED_COLUMNS = [
    "row_id", "company", "company_rating", "job_title", *J.TAG_COLUMNS,
    "salary_estimate", "salary_unit", "currency", "company_founded", "company_revenue", "dates",
]


def tag_postings_stream(stream: DataFrame) -> DataFrame:
    """Every row-local job step on a stream (no imputation, no group fill)."""
    return J.tag_postings(stream).select(*TAGGED_COLUMNS)


def skill_counts_stream(stream: DataFrame) -> DataFrame:
    """Running count of kept postings per skill, as a streaming aggregation (update mode)."""
    kept = J.drop_blank_company(stream)
    skills = kept.select(F.explode(F.split(tag_all("job_description", SKILL_RULES), ", ")).alias("Skill"))
    return skills.groupBy("Skill").agg(F.count(F.lit(1)).alias("Count"))


def stream_tag_postings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """job_postings read as a stream, parsed and tagged row by row; returns the appended rows.

    The tagging runs on each micro-batch as a batch DataFrame, so a micro-batch that arrives as
    few partitions (one small file) is first spread over the cores.
    """
    out, ck = run_folders(spark, "stream_tag_postings", folder)
    raw = stream_table(spark, tables_dir, "job_postings")
    run_to_completion(raw, out, ck, prepare=tag_postings_stream)
    return read_appended(spark, out, tag_postings_stream(raw).schema)


def stream_skill_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """job_postings read as a stream; the final running count per skill."""
    out, ck = run_folders(spark, "stream_skill_counts", folder)
    stream = skill_counts_stream(stream_table(spark, tables_dir, "job_postings"))
    run_to_completion(stream, out, ck, output_mode="update")
    return read_latest(spark, out, ["Skill"])
