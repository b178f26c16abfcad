"""Every price that a product has had, kept up to date delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kempt.operators.cleaning import dedup_keep_first
from kempt.plans.catalogue import ORIGIN
from kempt.plans.products import clean_listing_rows

PRICE = ["type_currency", "actual_price", "discount_price"]


def apply_prices(spark: SparkSession, delivered: DataFrame, current: str | None, target: str) -> DataFrame:
    """Writes the price table at ``current`` (None: none yet) with a delivery applied to ``target``; returns its versions.

    ``delivered`` holds the raw listing columns of one or more exports with file_id, received_at and record_no.
    The table has one row for each name and file that prices it (its first priced record; all NULL names are one name), also where
    nothing changed: a file that arrives late can make a change of it.  So the order of
    deliveries makes no difference, and a repeated one changes nothing.  ``target`` must be a new folder.
    """
    rows = clean_listing_rows(delivered).select(*ORIGIN, "name", *PRICE)
    if current:
        rows = rows.union(spark.read.parquet(current).select(*rows.columns))
    rows = dedup_keep_first(rows, ["name", "file_id"], "record_no")
    in_time = Window.partitionBy("name").orderBy("received_at", "file_id")
    price = F.struct(*PRICE)
    rows.withColumn("changed", ~price.eqNullSafe(F.lag(price).over(in_time))).write.parquet(target)
    return price_versions(spark, target)


def price_versions(spark: SparkSession, table: str) -> DataFrame:
    """The prices of every name with the time from and to which (NULL: still) each was valid."""
    in_time = Window.partitionBy("name").orderBy("received_at", "file_id")
    versions = spark.read.parquet(table).where("changed")
    return versions.select(
        "file_id", "record_no", "name", *PRICE, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to")
    )


def prices_at(versions: DataFrame, time: str) -> DataFrame:
    """The price of every product at a time such as ``2025-03-01 00:00:00``."""
    at = F.lit(time).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
