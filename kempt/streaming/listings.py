"""Product listings as a stream.

The functions that run a stream take a ``folder`` for its progress and output; called again with the same
one, they go on where they stopped.  Without it, every run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.plans import products as P
from kempt.streaming.runner import read_appended, read_latest, run_folders, run_to_completion, stream_table


def clean_listings_stream(stream: DataFrame) -> DataFrame:
    """Row-local product cleaning on a stream: everything but the dedup by name."""
    return P.clean_listing_rows(stream).select("row_id", *P.CLEAN_COLUMNS)


def first_listing_per_name(stream: DataFrame, order: str = "row_id") -> DataFrame:
    """Streaming aggregation holding, per exact name, the listing with the smallest ``order``.

    A later arrival with a smaller order value replaces the survivor; emitted in update mode.
    The minimum is combined map-side, so a very common name costs one state row.
    """
    others = [c for c in stream.columns if c not in ("name", order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    agg = stream.groupBy("name").agg(first)
    return agg.select(F.col("_first")[order].alias(order), "name", *[F.col("_first")[c].alias(c) for c in others])


def stream_clean_listings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """product_listings read as a stream and cleaned row by row; returns the appended rows."""
    out, ck = run_folders(spark, "stream_clean_listings", folder)
    stream = clean_listings_stream(stream_table(spark, tables_dir, "product_listings"))
    run_to_completion(stream, out, ck)
    return read_appended(spark, out, stream.schema)


def stream_dedup_listings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """product_listings read as a stream, first listing per name kept in streaming state."""
    out, ck = run_folders(spark, "stream_dedup_listings", folder)
    raw = stream_table(spark, tables_dir, "product_listings")
    stream = first_listing_per_name(raw).select(*raw.columns)
    run_to_completion(stream, out, ck, output_mode="update")
    return read_latest(spark, out, ["name"]).select(*raw.columns)
