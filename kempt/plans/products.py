"""Shop product listings: parsing, cleaning and the product reports.

Every transform takes the raw listing rows (all text columns plus an order column) and returns
a new DataFrame; nothing runs until an action.  ``order_by`` names the columns giving file
order, by default ``row_id``; the CSV job uses ``(file_name, record_no)`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kempt.functions.money import split_currency
from kempt.functions.numbers import lenient_number, parse_count
from kempt.operators.cleaning import dedup_keep_first, drop_priceless, price_cross_fill
from kempt.operators.profiling import basic_info, data_types, missing_by_column, null_counts, numeric_stats, one_row
from kempt.operators.reporting import equal_width_histogram, metric_rows, ranked_top, ranked_top_per_group
from kempt.operators.stats import exact_quantiles

RAW_COLUMNS = [
    "name", "main_category", "sub_category", "image", "link",
    "ratings", "no_of_ratings", "discount_price", "actual_price",
]
REQUIRED_COLUMNS = ["name", "ratings", "no_of_ratings", "discount_price", "actual_price"]
CLEAN_COLUMNS = RAW_COLUMNS + [
    "type_currency", "discount_percentage", "potential_revenue", "potential_loss_from_discount",
]
#: The columns with numbers, and those that the business summary needs.
MEASURES = ["ratings", "no_of_ratings", "discount_price", "actual_price", *CLEAN_COLUMNS[-3:]]
SUMMARY_COLUMNS = ["actual_price", *CLEAN_COLUMNS[-3:]]
ORDER = ("row_id",)


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Fail fast, naming the columns that a transform needs and the input lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")


def _order_cols(order_by: Sequence[str] | str) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def parse_listings(df: DataFrame) -> DataFrame:
    """Numbers and prices parsed: ratings, no_of_ratings, type_currency and both amounts.

    ``type_currency`` comes from the actual price only.
    """
    require_columns(df, REQUIRED_COLUMNS)
    actual = split_currency("actual_price")
    discount = split_currency("discount_price")
    return df.withColumns(
        {
            "ratings": lenient_number("ratings"),
            "no_of_ratings": parse_count("no_of_ratings"),
            "type_currency": actual["currency"],
            "actual_price": actual["amount"],
            "discount_price": discount["amount"],
        }
    )


def discount_percentage(actual: str = "actual_price", discount: str = "discount_price"):
    """(a - d) / a * 100 rounded half-even to 2 decimals; 0 when a = d = 0, NULL when only a = 0."""
    a, d = F.col(actual), F.col(discount)
    pct = (a - d) / a * F.lit(100.0)
    rounded = F.rint(pct * 100.0) / 100.0
    return F.when((a == 0) & (d == 0), F.lit(0.0)).when(a == 0, F.lit(None).cast("double")).otherwise(rounded)


def add_measures(df: DataFrame) -> DataFrame:
    """discount_percentage, potential_revenue and potential_loss_from_discount."""
    a, d, n = F.col("actual_price"), F.col("discount_price"), F.col("no_of_ratings")
    return df.withColumns(
        {
            "discount_percentage": discount_percentage(),
            "potential_revenue": d * n,
            "potential_loss_from_discount": (a - d) * n,
        }
    )


def clean_listing_rows(df: DataFrame) -> DataFrame:
    """Every row-local cleaning step, without deduplication (usable on a stream)."""
    passthrough = [c for c in df.columns if c not in CLEAN_COLUMNS]
    out = add_measures(drop_priceless(price_cross_fill(parse_listings(df))))
    return out.select(*passthrough, *CLEAN_COLUMNS)


def clean_products(df: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """Cleaned product table: parsed, cross-filled, priced rows only, one row per exact name.

    The price filter runs before the dedup, so the survivor of a name is its first row that
    has a price.
    """
    return dedup_keep_first(clean_listing_rows(df), "name", order_by)


def listing_price_changes(df: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """Products relisted at another price: one row per exact name with more than one actual price.

    Columns: name, listings (priced rows of the name), distinct_prices, first_price and
    last_price (the actual price of its first and last priced row in file order) and
    change_pct, (last - first) / first * 100 rounded half-even to 2 decimals (NULL when the
    first price is 0).  Rows without a name are no product identity and are left out.

    It works on the cleaned rows before deduplication, which would keep only the first
    listing.  One aggregation keyed by name, combined map-side, so a name relisted in a third
    of all rows is reduced before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in _order_cols(order_by)])
    rows = clean_listing_rows(df).where(F.col("name").isNotNull())
    per_name = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("actual_price").alias("distinct_prices"),
        F.min_by("actual_price", order).alias("first_price"),
        F.max_by("actual_price", order).alias("last_price"),
    )
    first, last = F.col("first_price"), F.col("last_price")
    change = F.when(first != 0, F.rint((last - first) / first * F.lit(10_000.0)) / 100.0)
    return per_name.where(F.col("distinct_prices") > 1).select(
        "name", "listings", "distinct_prices", "first_price", "last_price", change.alias("change_pct")
    )


# ---------------------------------------------------------------- reports over clean_products


def summary_sums() -> list[Column]:
    """The aggregates of ``product_summary`` that need no order."""
    return [
        F.avg("actual_price").alias("avg_price"),
        F.avg("discount_percentage").alias("avg_discount"),
        F.coalesce(F.sum("potential_revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("potential_loss_from_discount"), F.lit(0.0)).alias("loss"),
    ]


def product_summary(clean: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Avg Price, Median Price, Avg Discount %, Total Potential Revenue, Total Potential Loss (Discount).

    ``sums``: a row with ``summary_sums`` if they are known already.
    """
    sums = sums or clean.agg(*summary_sums())
    med = exact_quantiles(clean.select("actual_price"), "actual_price", [0.5], None, ["median_price"])
    # One row each; the median enters as a scalar subquery, NULL when the input has no prices.
    joined = sums.select("*", med.select("median_price").scalar().alias("median_price"))
    return metric_rows(
        joined,
        [
            ("Avg Price", "avg_price"),
            ("Median Price", "median_price"),
            ("Avg Discount %", "avg_discount"),
            ("Total Potential Revenue", "revenue"),
            ("Total Potential Loss (Discount)", "loss"),
        ],
    )


def category_business_summary(clean: DataFrame) -> DataFrame:
    """The product summary for every (main_category, sub_category) at once; NULL labels group."""
    keys = ["main_category", "sub_category"]
    sums = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("actual_price").alias("avg_price"),
        F.avg("discount_percentage").alias("avg_discount"),
        F.coalesce(F.sum("potential_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("potential_loss_from_discount"), F.lit(0.0)).alias("total_loss"),
    )
    med = exact_quantiles(clean.select(*keys, "actual_price"), "actual_price", [0.5], keys, ["median_price"]).drop("n")
    cond = [sums[k].eqNullSafe(med[k]) for k in keys]
    joined = sums.join(med, cond, "left")
    return joined.select(
        sums["main_category"], sums["sub_category"], "listings", "avg_price", "median_price",
        "avg_discount", "total_revenue", "total_loss",
    )


def price_distribution(clean: DataFrame) -> DataFrame:
    """Five equal-width right-closed bins of actual_price: bin, lower, upper, Price_Range, Count."""
    return equal_width_histogram(clean, "actual_price", None, 5, "Price_Range", "Count")


def category_price_distribution(clean: DataFrame) -> DataFrame:
    """``price_distribution`` per sub_category, each with its own edges (NULL labels skipped)."""
    return equal_width_histogram(clean, "actual_price", "sub_category", 5, "Price_Range", "Count")


def max_discount_product(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """Name, Discount_Pct and Price of the largest discount; the first row wins ties."""
    rows = clean.where(F.col("discount_percentage").isNotNull())
    top = rows.orderBy(F.desc("discount_percentage"), *_order_cols(order_by)).limit(1)
    return top.select(
        F.col("name").alias("Name"),
        F.col("discount_percentage").alias("Discount_Pct"),
        F.col("actual_price").alias("Price"),
    )


def best_selling(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """Name, Ratings (the rating count) and Avg_Rating of the most-rated product."""
    rows = clean.where(F.col("no_of_ratings").isNotNull())
    top = rows.orderBy(F.desc("no_of_ratings"), *_order_cols(order_by)).limit(1)
    return top.select(
        F.col("name").alias("Name"),
        F.col("no_of_ratings").alias("Ratings"),
        F.col("ratings").alias("Avg_Rating"),
    )


def top5_revenue(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """rank, name and potential_revenue of the five largest revenues (NULLs last, first row on ties)."""
    order = [F.desc_nulls_last("potential_revenue"), *[F.col(c) for c in _order_cols(order_by)]]
    return ranked_top(clean, order, 5).select("rank", "name", "potential_revenue")


def category_top5_revenue(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> DataFrame:
    """``top5_revenue`` within every sub_category (NULL labels skipped)."""
    rows = clean.where(F.col("sub_category").isNotNull())
    order = [F.desc_nulls_last("potential_revenue"), *[F.col(c) for c in _order_cols(order_by)]]
    top = ranked_top_per_group(rows, "sub_category", order, 5)
    return top.select("sub_category", F.col("rank").cast("int").alias("rank"), "name", "potential_revenue")


def product_report(clean: DataFrame, order_by: Sequence[str] | str = ORDER) -> dict[str, DataFrame]:
    """Every product report section, by name, each a lazy DataFrame over ``clean``.

    Counts and sums of whole columns are taken here in one pass for all sections that show them.
    """
    order = _order_cols(order_by)
    totals = one_row(clean, [*null_counts(clean, order), *summary_sums()])
    return {
        "Basic_Info": basic_info(clean, order, totals),
        "Data_Types": data_types(clean, order),
        "Numeric_Stats": numeric_stats(clean, order),
        "Missing_By_Column": missing_by_column(clean, order, totals),
        "Business_Summary": product_summary(clean, totals),
        "Max_Discount_Product": max_discount_product(clean, order),
        "Best_Selling": best_selling(clean, order),
        "Top5_Revenue": top5_revenue(clean, order),
        "Price_Distribution": price_distribution(clean),
    }
