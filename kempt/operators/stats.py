"""Grouped descriptive statistics with exact, spill-safe quantiles.

Exact quantiles are computed from per-value counts: rows are first aggregated to one row per
(group, value) with map-side combining.  A group's distinct values are then split into
order-preserving value bands (about 1.1 % of relative width each, fixed by the value alone, so
no extra pass is needed to find them).  Each band is ranked by its own sorted window, and a
band's offset inside its group comes from a prefix sum over band totals: 64 bands per doubling
of the value, so about 2,000 for values spanning 1 to 1e9 and under 300,000 across the whole
range of doubles, whatever the number of rows.  No task ever sorts a whole group, so a group holding a third of all
rows, or one with billions of distinct values, is no special case.  Quantiles interpolate
linearly at position (n - 1) * q of the sorted values, as pandas and numpy do by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


# Bands per doubling of the value: 64 gives bands about 1.1 % wide.
BANDS_PER_OCTAVE = 64
# Added to the band number of a finite non-zero value so that it is positive before the sign is
# applied; finite bands then lie strictly between -200,000 and 200,000.
_BAND_OFFSET = 100_000
# Bands of the values beyond the finite ones, in Spark's sort order: -inf, +inf, NaN.
_BAND_NEG_INF, _BAND_POS_INF, _BAND_NAN = -1_000_000, 1_000_000, 2_000_000


def value_band(v: Column) -> Column:
    """An order-preserving band number (a long) of a double: ``a <= b`` implies ``band(a) <= band(b)``.

    Positive values map to ``floor(log2(v) * 64) + 100000``, negative values to the negated band
    of their magnitude and zero to 0.  Infinities and NaN (which Spark sorts last) get bands
    beyond all finite ones.  Being an integer, the band needs no floating-point normalisation, so
    data partitioned by it stays partitioned for later steps keyed on it.
    """
    d = v.cast("double")
    mag = F.floor(F.log2(F.abs(d)) * F.lit(float(BANDS_PER_OCTAVE))) + F.lit(_BAND_OFFSET)
    return (
        F.when(F.isnan(d), F.lit(_BAND_NAN))
        .when(d == F.lit(float("inf")), F.lit(_BAND_POS_INF))
        .when(d == F.lit(float("-inf")), F.lit(_BAND_NEG_INF))
        .when(d == 0, F.lit(0))
        .when(d > 0, mag)
        .otherwise(-mag)
        .cast("long")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] | str | None = None,
    names: Sequence[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per group: the group keys, ``n`` (non-null count) and one column per quantile.

    ``weight``: the column with the number of times that a row counts, instead of once.
    """
    keys = _names(keys)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value)
    counted = (
        df.where(v.isNotNull())
        .groupBy(*keys, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_k"))
        .withColumn("_band", value_band(v))
    )
    band = [*keys, "_band"]
    in_band = Window.partitionBy(*band).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = counted.select(*band, value, "_k", F.sum("_k").over(in_band).alias("_upto_in_band"))
    # Band totals (the last running count of each band, read from the bands as they are already
    # partitioned) and their running offsets within the group: at most one row per band.
    totals = local.groupBy(*band).agg(F.max("_upto_in_band").alias("_bk"))
    before = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    renamed = [f"_o{i}" for i in range(len(band))]
    offsets = totals.select(
        *[F.col(c).alias(r) for c, r in zip(band, renamed)],
        (F.sum("_bk").over(before) - F.col("_bk")).alias("_before"),
        F.sum("_bk").over(Window.partitionBy(*keys)).alias("_n"),
    )
    # Null group keys form a group of their own, so the keys are matched null-safely.
    same_band = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(band, renamed)]
    ranked = local.join(offsets, same_band).select(
        *keys, value, "_k", (F.col("_before") + F.col("_upto_in_band")).alias("_upto"), "_n"
    )

    def at_rank(r: Column) -> Column:
        # The value whose zero-based ranks [_upto - _k, _upto) cover rank r.
        return F.max(F.when((F.col("_upto") - F.col("_k") <= r) & (r < F.col("_upto")), v))

    aggs = [F.max("_n").alias("n")]
    for i, q in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        aggs.append(at_rank(F.floor(pos)).alias(f"_lo{i}"))
        aggs.append(at_rank(F.ceil(pos)).alias(f"_hi{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_fr{i}"))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        cols.append(F.when(fr == 0, lo).otherwise(lo + (hi - lo) * fr).alias(name))
    return out.select(*cols)


def describe_stats(
    df: DataFrame,
    value: str,
    keys: Sequence[str] | str | None = None,
    quantile_names: Sequence[str] = ("p25", "p50", "p75"),
) -> DataFrame:
    """count, mean, std (sample), min, three quartiles and max of ``value`` per group."""
    keys = _names(keys)
    v = F.col(value)
    moments = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys, quantile_names).drop("n")
    if keys:
        joined = moments.join(quart, keys, "inner")
    else:
        # One row each: the quartiles enter as one scalar subquery (a struct), not as a join.
        q = quart.select(F.struct(*quantile_names).alias("_q")).scalar()
        joined = moments.select("*", *[q[n].alias(n) for n in quantile_names])
    return joined.select(*keys, "count", "mean", "std", "min", *quantile_names, "max")


def describe_counted(df: DataFrame, value: str, weight: str, keys: Sequence[str]) -> DataFrame:
    """As ``describe_stats`` for rows that each stand for ``weight`` equal values."""
    v, k = F.col(value), F.col(weight)
    sums = df.groupBy(*keys).agg(F.sum(k).alias("count"), (F.sum(v * k) / F.sum(k)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"))
    squares = df.join(sums, list(keys)).groupBy(*keys).agg(F.sum((v - F.col("mean")) ** 2 * k).alias("_squares"))
    quartiles = exact_quantiles(df, value, [0.25, 0.5, 0.75], keys, ["p25", "p50", "p75"], weight).drop("n")
    std = F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1))).alias("std")
    return sums.join(squares, list(keys)).join(quartiles, list(keys)).select(*keys, "count", "mean", std, "min", "p25", "p50", "p75", "max")


def approx_describe_stats(
    df: DataFrame,
    value: str,
    keys: Sequence[str] | str | None = None,
    quantile_names: Sequence[str] = ("p25", "p50", "p75"),
    accuracy: int = 10_000,
) -> DataFrame:
    """As ``describe_stats`` with quartiles from ``percentile_approx`` (rank error ≈ n / accuracy).

    One aggregation pass with map-side combining and fixed-size sketches per group.
    """
    keys = _names(keys)
    v = F.col(value)
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        qs.alias("_qs"),
        F.max(v).alias("max"),
    )
    return out.select(
        *keys, "count", "mean", "std", "min",
        *[F.col("_qs")[i].alias(n) for i, n in enumerate(quantile_names)],
        "max",
    )


def unpivot_numeric(df: DataFrame, columns: Sequence[str], name: str = "Column", value: str = "value") -> DataFrame:
    """Long form ``(name, value)`` of the numeric ``columns``, cast to double."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
        ).alias("_p")
    ).select("_p.*")


def metric_rows(agg_row: DataFrame, metrics: Sequence[tuple[str, str]], drop_null: bool = False) -> DataFrame:
    """Turn a one-row-per-group aggregate into (Metric, Value double) rows; ``metrics`` is (name, column)."""
    rows = F.array(*[F.struct(F.lit(name).alias("Metric"), F.col(col).cast("double").alias("Value")) for name, col in metrics])
    out = agg_row.select(F.inline(rows))
    return out.where(F.col("Value").isNotNull()) if drop_null else out
