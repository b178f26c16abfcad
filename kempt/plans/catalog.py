"""Every table query of the library by name, each a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from kempt.streaming import listings as stream_listings
from kempt.streaming import postings as stream_postings

Query = Callable[[SparkSession, str], DataFrame]


def table_queries() -> dict[str, Query]:
    """Queries that read the Parquet tables of a folder (not the CSV-export jobs)."""
    out: dict[str, Query] = {}
    out["stream_clean_listings"] = stream_listings.stream_clean_listings
    out["stream_dedup_listings"] = stream_listings.stream_dedup_listings
    out["stream_tag_postings"] = stream_postings.stream_tag_postings
    out["stream_skill_counts"] = stream_postings.stream_skill_counts
    return out
