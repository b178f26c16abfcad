"""The product catalogue: one current row per product, kept up to date delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.operators.cleaning import dedup_keep_first
from kempt.plans.products import CLEAN_COLUMNS, clean_listing_rows

#: Where a row comes from: its file, when that arrived, and the record in it.
ORIGIN = ["file_id", "received_at", "record_no"]


def apply_delivery(spark: SparkSession, delivered: DataFrame, current: str | None, target: str) -> DataFrame:
    """Writes the catalogue at ``current`` (None: none yet) with a delivery applied to ``target``.

    ``delivered`` holds the raw listing columns of one or more exports with file_id, received_at
    and record_no.  Each name has the first priced record of the latest file that prices it; files
    count by received_at, then file_id, and all NULL names are one name.  So the order of
    deliveries makes no difference, and a repeated one changes nothing.  Only the delivery is
    cleaned.  ``target`` must be a new folder: ``current`` stays whole until it is written, and a
    failed run can be repeated.
    """
    rows = clean_listing_rows(delivered).select(*ORIGIN, *CLEAN_COLUMNS)
    if current:
        rows = rows.union(spark.read.parquet(current).select(*rows.columns))
    dedup_keep_first(rows, "name", [F.desc("received_at"), F.desc("file_id"), F.col("record_no")]).write.parquet(target)
    return spark.read.parquet(target)
