"""The whole jobs as a program: ``spark-submit --py-files kempt.zip kempt/submit.py products|jobs INPUT OUTPUT``.

Prints the number of rows of every output that it wrote.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from kempt.plans import jobs, pipelines, products
from kempt.session import build_session
from kempt.sources.sinks import CLEANED_NAME

JOBS = {
    "products": (pipelines.run_products_job, products.product_report),
    "jobs": (pipelines.run_jobs_job, jobs.jobs_report),
}


def main(arguments: Sequence[str] | None = None) -> DataFrame:
    """Runs one job; returns section and row_count of its outputs, read back."""
    parser = argparse.ArgumentParser(description="Clean, profile and report a folder of CSV exports.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("input", help="folder of CSV exports")
    parser.add_argument("output", help="folder for the outputs; those of an earlier run are replaced")
    chosen = parser.parse_args(arguments)
    run, report = JOBS[chosen.job]
    spark = build_session(app_name=f"kempt-{chosen.job}")
    cleaned = run(spark, chosen.input, chosen.output)
    base = chosen.output.rstrip("/")
    paths = {name: f"{base}/{name}" for name in (CLEANED_NAME, *report(cleaned, pipelines.FILE_ORDER))}
    paths |= {name: f"{base}/profile/{name}" for name in pipelines.PROFILE_SECTIONS}
    return pipelines.section_row_counts(spark, paths)


if __name__ == "__main__":
    main().show(100, truncate=False)
