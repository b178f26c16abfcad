"""Report tables: value counts, top-k, equal-width histograms and Metric/Value tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kempt.operators.stats import exact_quantiles, metric_rows


def _names(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def value_counts(df: DataFrame, column: str, label: str, count: str = "Count") -> DataFrame:
    """``label`` and ``count``: rows per distinct value of ``column``, NULL included as a value."""
    return df.groupBy(F.col(column).alias(label)).agg(F.count(F.lit(1)).alias(count))


def exploded_counts(
    df: DataFrame,
    column: str,
    label: str,
    count: str = "Count",
    by: Sequence[str] | str | None = None,
    sep: str = ", ",
) -> DataFrame:
    """Rows carrying each label of a joined-labels column (NULLs skipped), optionally per group."""
    by = _names(by)
    labels = df.where(F.col(column).isNotNull()).select(*by, F.explode(F.split(F.col(column), sep)).alias(label))
    return labels.groupBy(*by, label).agg(F.count(F.lit(1)).alias(count))


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be total) with their 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k plus a final merge, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def ranked_top_per_group(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with their 1-based ``rank``.

    Spark plans ``row_number() <= k`` with a partial group limit before the shuffle, so each
    map task ships at most ``k`` rows per group and a very large group costs no more.
    """
    w = Window.partitionBy(*_names(group)).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


# ---------------------------------------------------------------- histograms


def _round_frac(x: Column, precision: Column | int) -> Column:
    """Round like pandas' interval labels: ``precision`` decimals, or significant digits below 1."""
    p = F.lit(precision) if isinstance(precision, int) else precision
    whole = F.when(x < 0, F.ceil(x)).otherwise(F.floor(x))
    frac = F.abs(x - whole)
    digits = F.when(whole == 0, -F.floor(F.log10(frac)).cast("int") - 1 + p).otherwise(p)
    scale = F.pow(F.lit(10.0), digits)
    rounded = F.rint(x * scale) / scale
    finite = ~(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when((x == 0) | ~finite, x).otherwise(rounded)


def _float_text(x: Column) -> Column:
    """Shortest decimal text of a double, always in positional notation (``10000000.0``)."""
    s = x.cast("string")
    positional = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,12)").cast("string"), r"0+\z", ""), r"\.\z", ".0")
    return F.when(s.contains("E"), positional).otherwise(s)


def _interval_labels(edges: Column, bins: int, base_precision: int = 3) -> Column:
    """Labels ``(lo, hi]`` of consecutive ``edges``, rounded with the smallest precision >= 3
    that keeps all rounded edges distinct (pandas' rule).  Array lambdas keep the expression
    small however many precisions are tried."""
    n = bins + 1
    tried = F.sequence(F.lit(base_precision), F.lit(19))
    distinct_at = lambda p: F.size(F.array_distinct(F.transform(edges, lambda e: _round_frac(e, p)))) == n
    chosen = F.coalesce(F.array_min(F.filter(tried, distinct_at)), F.lit(base_precision))
    text = lambda e: _float_text(_round_frac(e, chosen))
    return F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda i: F.concat(F.lit("("), text(F.element_at(edges, i + 1)), F.lit(", "), text(F.element_at(edges, i + 2)), F.lit("]")),
    )


def equal_width_histogram(
    df: DataFrame,
    value: str,
    group: Sequence[str] | str | None = None,
    bins: int = 5,
    label: str = "Range",
    count: str = "Count",
) -> DataFrame:
    """Equal-width, right-closed bins of ``value`` per group, empty bins included.

    Edges follow pandas' ``cut(x, bins)``: e_i = min + i * (max - min) / bins with the last edge
    exactly max and the first lowered by 0.1 % of the range; when min = max each end is first
    widened by 0.1 % of its magnitude (0.001 for zero).  A value falls in bin
    1 + #(inner edges strictly below it).  Output: group keys, bin, lower, upper, label, count.

    Rows are first counted per value, combined map-side, so a group that holds a large share of the
    rows ships its distinct values only.  Its bounds come from these, and join them on the group keys.
    """
    keys = _names(group)
    v = F.col(value)
    vals = df.where(v.isNotNull())
    for k in keys:
        vals = vals.where(F.col(k).isNotNull())
    vals = vals.groupBy(*keys, v.cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_k"))
    bounds = vals.groupBy(*keys).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx")).where(F.col("_mn").isNotNull())
    mn, mx = F.col("_mn"), F.col("_mx")
    same = mn == mx
    lo = F.when(same, mn - F.when(mn != 0, F.abs(mn) * 0.001).otherwise(F.lit(0.001))).otherwise(mn)
    hi = F.when(same, mx + F.when(mx != 0, F.abs(mx) * 0.001).otherwise(F.lit(0.001))).otherwise(mx)
    bounds = bounds.select(*keys, lo.alias("_lo"), hi.alias("_hi"), same.alias("_same"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    edge_exprs = [F.lit(i) * step + F.col("_lo") for i in range(bins)] + [F.col("_hi")]
    edge_exprs[0] = F.when(F.col("_same"), edge_exprs[0]).otherwise(edge_exprs[0] - (F.col("_hi") - F.col("_lo")) * 0.001)
    edge_table = bounds.select(*keys, F.array(*edge_exprs).alias("_edges"))
    edge_table = edge_table.select(*keys, "_edges", _interval_labels(F.col("_edges"), bins).alias("_labels"))
    # One row per group, joined on the group keys (the runtime planner broadcasts it when it is
    # small); without groups the single row of edges enters as a scalar subquery.
    if keys:
        assigned = vals.join(edge_table.select(*keys, "_edges"), keys, "inner")
    else:
        assigned = vals.select("*", edge_table.select("_edges").scalar().alias("_edges"))
    bin_no = F.lit(1)
    for i in range(1, bins):
        bin_no = bin_no + (F.col("_x") > F.col("_edges")[i]).cast("int")
    counts = assigned.groupBy(*keys, bin_no.alias("bin")).agg(F.sum("_k").alias(count))
    all_bins = edge_table.select(
        *keys,
        F.posexplode(F.arrays_zip(F.slice("_edges", 1, bins).alias("lower"), F.slice("_edges", 2, bins).alias("upper"), F.col("_labels").alias("label"))).alias("_i", "_b"),
    ).select(
        *keys,
        (F.col("_i") + 1).cast("int").alias("bin"),
        F.col("_b.lower").alias("lower"),
        F.col("_b.upper").alias("upper"),
        F.col("_b.label").alias(label),
    )
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys, "bin", "lower", "upper", label, F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count)
    )


# ---------------------------------------------------------------- metric tables

__all__ = ["metric_rows"]


def median(df: DataFrame, value: str, keys: Sequence[str] | str | None = None, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, value, [0.5], keys, [name])
