"""Product-listing queries over a folder of tables: each takes (spark, tables_dir).

They read ``<tables_dir>/product_listings.parquet`` and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.operators import profiling
from kempt.operators.cleaning import dedup_keep_first as _dedup
from kempt.operators.cleaning import drop_priceless as _drop_priceless
from kempt.operators.cleaning import price_cross_fill as _cross_fill
from kempt.plans import products as P
from kempt.sources.tables import read_table
from kempt.stored import stored

TABLE = "product_listings"


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def cleaned(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The cleaned products' row_id and ``columns`` (default: all), stored for reports that read them several times."""
    return stored(clean_products(spark, tables_dir).select("row_id", *(columns or P.CLEAN_COLUMNS)))


def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drop_priceless(_cross_fill(P.parse_listings(listings(spark, tables_dir))))


def coerce_numeric(spark, tables_dir):
    """row_id and the star rating read as a lenient number."""
    return P.parse_listings(listings(spark, tables_dir)).select("row_id", "ratings")


def parse_count(spark, tables_dir):
    """row_id and the rating count with thousands separators removed."""
    return P.parse_listings(listings(spark, tables_dir)).select("row_id", "no_of_ratings")


def split_currency(spark, tables_dir):
    """row_id, type_currency (of actual_price) and both price amounts."""
    return P.parse_listings(listings(spark, tables_dir)).select("row_id", "type_currency", "actual_price", "discount_price")


def price_cross_fill(spark, tables_dir):
    """row_id and both amounts, each filled from the other when missing."""
    return _cross_fill(P.parse_listings(listings(spark, tables_dir))).select("row_id", "actual_price", "discount_price")


def drop_priceless(spark, tables_dir):
    """row_id and the filled amounts of listings with at least one price."""
    return _filled(spark, tables_dir).select("row_id", "actual_price", "discount_price")


def discount_percentage(spark, tables_dir):
    """row_id and the rounded percentage discount of every priced listing."""
    return P.add_measures(_filled(spark, tables_dir)).select("row_id", "discount_percentage")


def potential_revenue(spark, tables_dir):
    """row_id and discount price x rating count of every priced listing."""
    return P.add_measures(_filled(spark, tables_dir)).select("row_id", "potential_revenue")


def potential_loss(spark, tables_dir):
    """row_id and (actual - discount) x rating count of every priced listing."""
    return P.add_measures(_filled(spark, tables_dir)).select("row_id", "potential_loss_from_discount")


def dedup_keep_first(spark, tables_dir):
    """The first raw listing of every exact name."""
    return _dedup(listings(spark, tables_dir), "name", "row_id")


def listing_price_changes(spark, tables_dir):
    """Names relisted at other prices, with first and last price in file order."""
    return P.listing_price_changes(listings(spark, tables_dir))


def clean_products(spark, tables_dir):
    """The cleaned product table."""
    return P.clean_products(listings(spark, tables_dir)).select("row_id", *P.CLEAN_COLUMNS)


def product_summary(spark, tables_dir):
    return P.product_summary(cleaned(spark, tables_dir, *P.SUMMARY_COLUMNS))


def category_business_summary(spark, tables_dir):
    return P.category_business_summary(cleaned(spark, tables_dir, "main_category", "sub_category", *P.SUMMARY_COLUMNS))


def price_distribution(spark, tables_dir):
    return P.price_distribution(cleaned(spark, tables_dir, "actual_price"))


def category_price_distribution(spark, tables_dir):
    return P.category_price_distribution(cleaned(spark, tables_dir, "sub_category", "actual_price"))


def max_discount_product(spark, tables_dir):
    return P.max_discount_product(clean_products(spark, tables_dir))


def best_selling(spark, tables_dir):
    return P.best_selling(clean_products(spark, tables_dir))


def top5_revenue(spark, tables_dir):
    return P.top5_revenue(clean_products(spark, tables_dir))


def category_top5_revenue(spark, tables_dir):
    return P.category_top5_revenue(clean_products(spark, tables_dir))


def basic_info(spark, tables_dir):
    return profiling.basic_info(cleaned(spark, tables_dir))


def numeric_stats(spark, tables_dir):
    return profiling.numeric_stats(cleaned(spark, tables_dir, *P.MEASURES))


def approx_numeric_stats(spark, tables_dir):
    return profiling.numeric_stats(clean_products(spark, tables_dir), approximate=True)


def profile_describe(spark, tables_dir):
    return profiling.profile_describe(listings(spark, tables_dir))


def profile_head(spark, tables_dir):
    return profiling.profile_head(listings(spark, tables_dir))


def duplicate_row_count(spark, tables_dir):
    return profiling.duplicate_row_count(listings(spark, tables_dir))


def product_report(spark, tables_dir):
    """Every product report section in one long table (section, row, field, value)."""
    from kempt.plans.report_tables import long_report

    return long_report(P.product_report(cleaned(spark, tables_dir)))
