"""Profiles of any flat table: column inventory, describe, null counts, duplicates, head.

Each profile is one aggregation (or one top-k) over the table.  ``exclude`` names columns that
only carry order, such as ``row_id``; they are left out so that they neither count as a column
nor make every row distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.functions.numbers import lenient_number
from kempt.operators.stats import approx_describe_stats, describe_counted, describe_stats, metric_rows, unpivot_numeric
from kempt.stored import stored

ORDER_COLUMNS = ("row_id",)
NUMERIC_TYPES = ("double", "float", "bigint", "int", "smallint", "tinyint")


def _columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(exclude)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def profile_info(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """position, column, non_null, dtype and rows for every column, in table order."""
    cols = _columns(df, exclude)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(_q(c))).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column"),
                F.col(f"_nn{i}").alias("non_null"),
                F.lit(types[c]).alias("dtype"),
                F.col("_rows").alias("rows"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS) -> list[Column]:
    """Aggregates that count all rows (_rows) and the NULLs of each column (_m0, _m1, ...)."""
    nulls = [F.count_if(F.col(_q(c)).isNull()).alias(f"_m{i}") for i, c in enumerate(_columns(df, exclude))]
    return [F.count(F.lit(1)).alias("_rows"), *nulls]


def one_row(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """The aggregates of all rows, computed now, so that any number of reports can show them."""
    found = df.agg(*aggregates)
    return df.sparkSession.createDataFrame([found.first()], found.schema)


def missing_by_column(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Column and Missing_Count (NULLs only; the empty string is a value) for every column.

    ``counts``: a row with ``null_counts`` if they are known already.
    """
    cols = _columns(df, exclude)
    counts = counts or df.agg(*null_counts(df, exclude))
    rows = F.array(*[F.struct(F.lit(c).alias("Column"), F.col(f"_m{i}").alias("Missing_Count")) for i, c in enumerate(cols)])
    return counts.select(F.inline(rows))


def duplicate_row_count(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row, ``duplicates``: rows minus distinct rows, NULL equal to NULL.

    Grouping on every column (not ``count(DISTINCT a, b)``, which skips rows holding a NULL)
    with map-side combining, so heavily repeated rows collapse before the shuffle.  Text columns
    are compared by one SHA-256 of them all, so that long texts are not shuffled.
    """
    cols = _columns(df, exclude)
    texts = [c for c in cols if df.schema[c].dataType.simpleString() == "string"]
    keys = [F.col(_q(c)) for c in cols if c not in texts]
    if texts:
        whole = F.struct(*[F.col(_q(c)).alias(f"c{i}") for i, c in enumerate(texts)])
        keys.append(F.sha2(F.to_json(whole, {"ignoreNullFields": "false"}), 256).alias("_texts"))
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def profile_head(df: DataFrame, order_by: Sequence[str] | str = ORDER_COLUMNS, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, all columns unchanged (a top-k, not a sort)."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*order).limit(n)


def _per_value(df: DataFrame, cols: Sequence[str], order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """For every distinct value of each column (_place): its number of rows (_k), the first row with it
    (_first) and the number that it reads as.  A value goes by its 128-bit hash, so no text is shuffled."""
    value = F.col("_value")
    cells = df.select(*group, _first_row(order).alias("_at"), F.posexplode(F.array(*[F.col(_q(c)).cast("string") for c in cols])).alias("_place", "_value"))
    keys = [*group, "_place", F.xxhash64("_value").alias("_one"), F.xxhash64(F.lit(1), "_value").alias("_two")]
    return cells.where(value.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_k"), F.min("_at").alias("_first"), F.min(lenient_number(value)).alias("number")
    )


def _first_row(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(_q(c)) for c in order]) if len(order) > 1 else F.col(_q(order[0]))


def _describe_texts(df: DataFrame, per_value: DataFrame, cols: Sequence[str], order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """count, unique, top and freq of each column that has values.  Only the first row with the most frequent value
    is looked up again for its text."""
    keys = [*group, "_place"]
    best = per_value.groupBy(*keys).agg(
        F.sum("_k").alias("count"), F.count(F.lit(1)).alias("unique"), F.min(F.struct((-F.col("_k")).alias("k"), F.col("_first").alias("row"))).alias("_best")
    )
    best = best.select(*keys, "count", "unique", (-F.col("_best.k")).alias("freq"), F.col("_best.row").alias("_at"))
    rows = df.select(*group, _first_row(order).alias("_at"), F.array(*[F.col(_q(c)).cast("string") for c in cols]).alias("_values"))
    found = rows.join(best if group else F.broadcast(best), [*group, "_at"])  # without groups, a row for each column
    return found.groupBy(*keys, "count", "unique", "freq").agg(F.min(F.get("_values", "_place")).alias("top"))


def profile_describe(
    df: DataFrame,
    exclude: Sequence[str] = ORDER_COLUMNS,
    order_by: Sequence[str] | str = ORDER_COLUMNS,
) -> DataFrame:
    """column, count, unique, top and freq for every column, values compared as exact text.

    ``top`` is the most frequent non-null value; ties go to the value seen first in
    ``order_by`` order, which numbers the rows.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    cols = _columns(df, exclude)
    described = _describe_texts(df, _per_value(df, cols, order).drop("number"), cols, order)
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_place int, column string")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return names.join(described, "_place", "left").select("column", zero("count"), zero("unique"), "top", "freq")


def profile_inferred(df: DataFrame, group: Sequence[str], order_by: Sequence[str] | str) -> DataFrame:
    """Describes every text column in each group by what it holds: numbers or text.

    A column is of kind ``number`` in a group if all its non-null values read as numbers, also if it has none;
    then it has mean, std, min, p25, p50, p75 and max.  A column of kind ``text`` has unique, top and freq as in
    ``profile_describe``.  Returns the group's columns, column, kind, count and the statistics.  ``df`` is read
    twice, so store it if it is costly.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    cols = _columns(df, [*group, *order])
    keys = [*group, "_place"]
    per_value = stored(_per_value(df, cols, order, group))
    kinds = per_value.groupBy(*keys).agg(F.bool_and(F.col("number").isNotNull()).alias("_numbers"))
    texts = _describe_texts(df, per_value.join(kinds.where("NOT _numbers"), keys, "left_semi"), cols, order, group)
    numbers = describe_counted(per_value.join(kinds.where("_numbers"), keys, "left_semi"), "number", "_k", keys)
    found = texts.withColumn("kind", F.lit("text")).unionByName(numbers.withColumn("kind", F.lit("number")), allowMissingColumns=True)
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "_place int, column string")
    every = df.select(*group).distinct().withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(len(cols) - 1)))).join(F.broadcast(names), "_place")
    return every.join(found, keys, "left").select(
        *group, "column", F.coalesce("kind", F.lit("number")).alias("kind"), F.coalesce("count", F.lit(0)).alias("count"),
        "unique", "top", "freq", "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in set(exclude) and f.dataType.simpleString() in NUMERIC_TYPES]


def numeric_stats(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS, approximate: bool = False) -> DataFrame:
    """Column, count, mean, std, min, p25, p50, p75, max for every numeric column.

    The numeric columns are unpivoted once and described per column in a single grouped pass;
    quartiles are exact (spill-safe, see ``describe_stats``) unless ``approximate``.  A column without
    values has count 0 and NULL statistics.
    """
    cols = numeric_columns(df, exclude)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "Column string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
        )
    long = unpivot_numeric(df, cols)
    stats = approx_describe_stats if approximate else describe_stats
    found = stats(long, "value", "Column")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "Column string")
    return names.join(found, "Column", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))


def basic_info(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS, counts: DataFrame | None = None) -> DataFrame:
    """Metric and Value: Total Rows, Total Columns, Missing Values, Duplicate Rows, Memory Usage (KB).

    The memory figure is an estimate, rows x columns x 8 bytes, rounded half-even to 2 decimals.
    ``counts``: a row with ``null_counts`` if they are known already.
    """
    cols = _columns(df, exclude)
    n_cols = len(cols)
    counts = counts or df.agg(*null_counts(df, exclude))
    missing = sum((F.col(f"_m{i}") for i in range(n_cols)), F.lit(0).cast("bigint"))
    totals = counts.select(F.col("_rows").alias("rows"), missing.alias("missing"))
    dups = duplicate_row_count(df, exclude)
    joined = totals.select("*", dups.select("duplicates").scalar().alias("duplicates"))
    joined = joined.select(
        "rows", "missing", "duplicates",
        F.bround(F.col("rows") * F.lit(n_cols * 8) / F.lit(1024.0), 2).alias("memory_kb"),
        F.lit(float(n_cols)).alias("columns"),
    )
    return metric_rows(
        joined,
        [
            ("Total Rows", "rows"),
            ("Total Columns", "columns"),
            ("Missing Values", "missing"),
            ("Duplicate Rows", "duplicates"),
            ("Memory Usage (KB)", "memory_kb"),
        ],
    )


def data_types(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Dtype and Count: the number of columns of each Spark type, most common first."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        if f.name not in set(exclude):
            t = f.dataType.simpleString()
            counts[t] = counts.get(t, 0) + 1
    spark: SparkSession = df.sparkSession
    rows = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(rows, "Dtype string, Count bigint")


def approx_distinct_by_column(df: DataFrame, exclude: Sequence[str] = ORDER_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """column, count (exact non-null) and unique_approx (HyperLogLog++) for every column.

    The columns are unpivoted and sketched per column in one grouped aggregation: one small
    fixed-size sketch per (task, column), merged after the shuffle, for tables too large to
    count distinct values exactly.
    """
    cols = _columns(df, exclude)
    cells = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(_q(c)).cast("string").alias("value")) for c in cols])).alias("_p")
    ).select("_p.*")
    sketched = cells.groupBy("column").agg(
        F.count("value").alias("count"), F.approx_count_distinct("value", rsd).cast("bigint").alias("unique_approx")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(sketched, "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), F.coalesce("unique_approx", F.lit(0)).cast("bigint").alias("unique_approx")
    )
