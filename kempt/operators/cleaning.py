"""Row cleaning: price fill, ordered dedup, group fill and group-median imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kempt.operators.stats import exact_quantiles

DEFAULT_ORDER = ("row_id",)


def _order_cols(order_by: Sequence[str] | str) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def price_cross_fill(df: DataFrame, actual: str = "actual_price", discount: str = "discount_price") -> DataFrame:
    """A missing price takes the other one; both stay NULL only when both are missing."""
    a, d = F.col(actual), F.col(discount)
    return df.withColumns({discount: F.coalesce(d, a), actual: F.coalesce(a, d)})


def drop_priceless(df: DataFrame, actual: str = "actual_price", discount: str = "discount_price") -> DataFrame:
    """Drop a row only when both prices are missing."""
    return df.where(F.col(actual).isNotNull() | F.col(discount).isNotNull())


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns that exist; others pass through."""
    return df.drop(*[n for n in names if n in df.columns])


def dedup_keep_first(df: DataFrame, key: str | Sequence[str] = "name", order_by: Sequence[str] | str = DEFAULT_ORDER) -> DataFrame:
    """Keep the first row (by ``order_by``) of every exact ``key``; NULL keys form one group.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a partial per-partition
    group limit before the shuffle, so a key repeated across many rows ships one row per map
    task, not all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def fill_within_group(
    df: DataFrame,
    columns: Sequence[str],
    group: str = "company",
    order_by: Sequence[str] | str = DEFAULT_ORDER,
    chunk_rows: int = 1 << 16,
) -> DataFrame:
    """Forward fill, then backward fill, each of ``columns`` within ``group`` in ``order_by`` order.

    A NULL takes the nearest earlier non-null value of its group; leading NULLs take the group's
    first non-null value; existing values never change.

    The last ``order_by`` column must be numeric.  Rows are cut into chunks of ``chunk_rows``
    consecutive order values, so one very large group is spread over many tasks: each chunk is
    filled locally, a small per-chunk summary carries values across chunk borders, and the
    summary is joined back on the chunk key the rows are already partitioned by.
    """
    order = _order_cols(order_by)
    prefix, last = order[:-1], order[-1]
    chunk_key = [group, *prefix, "_chunk"]
    rows = df.withColumn("_chunk", F.floor(F.col(last) / F.lit(chunk_rows)))

    in_chunk = Window.partitionBy(*chunk_key).orderBy(last).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumns({f"_ff_{c}": F.last(c, ignorenulls=True).over(in_chunk) for c in columns})

    summary_aggs = []
    for c in columns:
        has = F.col(c).isNotNull()
        summary_aggs.append(F.max_by(F.col(c), F.when(has, F.col(last))).alias(f"_last_{c}"))
        summary_aggs.append(F.min_by(F.col(c), F.when(has, F.col(last))).alias(f"_first_{c}"))
    summary = local.groupBy(*chunk_key).agg(*summary_aggs)

    across = Window.partitionBy(group).orderBy(*prefix, "_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        *chunk_key,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
        *[F.first(f"_first_{c}", ignorenulls=True).over(whole).alias(f"_head_{c}") for c in columns],
    )
    joined = local.join(carry, chunk_key, "left")
    grouped = F.col(group).isNotNull()
    filled = joined.withColumns(
        {
            c: F.when(grouped, F.coalesce(F.col(c), F.col(f"_ff_{c}"), F.col(f"_carry_{c}"), F.col(f"_head_{c}")))
            .otherwise(F.col(c))
            for c in columns
        }
    )
    return filled.select(*df.columns)


def impute_group_median(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    donors: DataFrame | None = None,
) -> DataFrame:
    """Replace a NULL or non-positive ``value`` by the median positive value of its ``keys`` group.

    Donors are the original positive values only, read from ``donors`` if given (the same rows before
    costlier steps, for example).  A NULL in any key never matches (equi-join
    semantics), so such rows, like rows of a group without donors, end up NULL.  The medians
    are exact, computed spill-safely from per-value counts, and joined back on the keys; the
    runtime planner broadcasts them when small and splits skewed key partitions otherwise.
    """
    keys = list(keys)
    v = F.col(value)
    medians = donor_medians(df if donors is None else donors, value, keys).drop("donors")
    joined = df.join(medians, keys, "left")
    return joined.withColumn(value, F.when(v > 0, v).otherwise(F.col("_median"))).select(*df.columns)


def donor_medians(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """The keys, donors and _median of every group with positive ``value``s: their number and exact median."""
    positive = df.where(F.col(value) > 0).dropna(subset=list(keys)).select(*keys, value)
    return exact_quantiles(positive, value, [0.5], keys, ["_median"]).withColumnRenamed("n", "donors")
