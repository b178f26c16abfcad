"""kempt: Spark-native cleaning, tagging, profiling and reporting for scraped tables.

The package turns raw, text-typed exports (shop listings and job postings) into clean
tables and small report tables.  Everything is expressed with built-in Spark SQL
functions so that Catalyst can prune, push down and code-generate the work.

Layout
------
functions   Column expressions: lenient numbers, money, salary, names, dates, tagging.
operators   DataFrame -> DataFrame building blocks: cleaning, profiling, reporting.
sources     CSV export readers and table writers (sinks).
plans       The product and job-posting transforms, reports and whole batch jobs.
streaming   Structured Streaming versions of the row-wise and stateful steps.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
