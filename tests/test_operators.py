"""Operators on small rows built here, checked against hand-derived values and simple forms."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from kempt.operators.cleaning import dedup_keep_first, fill_within_group, impute_group_median
from kempt.operators.profiling import duplicate_row_count, missing_by_column, numeric_stats, profile_describe
from kempt.operators.reporting import equal_width_histogram
from kempt.operators.stats import exact_quantiles, value_band
from kempt.plans.products import discount_percentage
from tests.conftest import close, rows_equal


def test_dedup_keeps_first_priced_row(spark):
    df = spark.createDataFrame(
        [(3, "Mat", "b"), (1, "Mat", "a"), (2, "MAT ", "c"), (4, None, "d"), (5, None, "e")], "row_id long, name string, v string"
    )
    got = {tuple(r) for r in dedup_keep_first(df, "name", "row_id").collect()}
    assert got == {(1, "Mat", "a"), (2, "MAT ", "c"), (4, None, "d")}
    twice = dedup_keep_first(dedup_keep_first(df, "name", "row_id"), "name", "row_id")
    assert {tuple(r) for r in twice.collect()} == got


def test_dedup_plan_limits_before_shuffle(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), (F.col("id") % 3).cast("string").alias("name"))
    plan = dedup_keep_first(df, "name", "row_id")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def fill_reference(df, columns, group, order):
    run = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(c, True).over(run), F.first(c, True).over(whole)) for c in columns})


def test_fill_within_group_example(spark):
    df = spark.createDataFrame(
        [(1, "A", None), (2, "A", "a"), (3, "A", None), (4, "A", "b"), (5, "A", None), (6, "B", None)], "row_id long, company string, size string"
    )
    got = [r.size for r in fill_within_group(df, ["size"], "company", "row_id").orderBy("row_id").collect()]
    assert got == ["a", "a", "a", "b", "b", None]


def test_fill_within_group_chunked_equals_window(spark):
    # Many rows, one very large group, tiny chunks: the chunked fill must equal the one-window form.
    rows = []
    for i in range(3000):
        company = "Big" if i % 3 else f"c{i % 17}"
        size = None if (i * 7919) % 5 else f"s{i % 11}"
        kind = None if (i * 104729) % 7 else f"t{i % 5}"
        rows.append((i, company, size, kind))
    df = spark.createDataFrame(rows, "row_id long, company string, size string, kind string").repartition(7)
    got = fill_within_group(df, ["size", "kind"], "company", "row_id", chunk_rows=64)
    want = fill_reference(df, ["size", "kind"], "company", "row_id")
    ok, msg = rows_equal(got.collect(), want.select(*got.columns).collect())
    assert ok, msg
    again = fill_within_group(got, ["size", "kind"], "company", "row_id", chunk_rows=64)
    assert again.exceptAll(got).count() == 0


def test_fill_with_file_order(spark):
    df = spark.createDataFrame(
        [("b.csv", 1, "A", None), ("a.csv", 2, "A", "x"), ("a.csv", 1, "A", None), ("b.csv", 2, "A", "y")],
        "file_name string, record_no long, company string, size string",
    )
    got = fill_within_group(df, ["size"], "company", ["file_name", "record_no"], chunk_rows=1)
    order = [(r.file_name, r.record_no, r.size) for r in got.orderBy("file_name", "record_no").collect()]
    assert order == [("a.csv", 1, "x"), ("a.csv", 2, "x"), ("b.csv", 1, "x"), ("b.csv", 2, "y")]


def test_impute_examples(spark):
    schema = "row_id long, company string, job_title string, experience_level string, salary_estimate double"
    df = spark.createDataFrame(
        [(1, "A", "T", "Mid", 100.0), (2, "A", "T", "Mid", 200.0), (3, "A", "T", "Mid", None), (4, "A", "T", "Mid", 0.0),
         (5, "A", "T", None, 100.0), (6, "A", "T", None, None), (7, "A", "T", None, 0.0),
         (8, "B", "T", "Senior", 50.0), (9, "B", "T", "Senior", 100000.0), (10, "B", "T", "Senior", None),
         (11, "C", "T", "Mid", -5.0)],
        schema,
    )
    got = {r.row_id: r.salary_estimate for r in impute_group_median(df, "salary_estimate", ["company", "job_title", "experience_level"]).collect()}
    assert got == {1: 100.0, 2: 200.0, 3: 150.0, 4: 150.0, 5: 100.0, 6: None, 7: None, 8: 50.0, 9: 100000.0, 10: 50025.0, 11: None}


def test_exact_quantiles_match_pandas_rule(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None]], "x double")
    r = exact_quantiles(df, "x", [0.25, 0.5, 0.75]).collect()[0]
    assert (r.n, r.q0, r.q1, r.q2) == (4, 1.75, 2.5, 4.75)
    grouped = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 2.0), (None, 4.0)], "g string, x double")
    got = {(r.g, r.q0) for r in exact_quantiles(grouped, "x", [0.5], "g").collect()}
    assert got == {("a", 1.0), ("b", 5.0), (None, 3.0)}


def _pandas_rule_quantile(values, q):
    """Linear interpolation at (n - 1) * q over the values sorted with NaN last, as Spark sorts."""
    vals = sorted(values, key=lambda t: (math.isnan(t), t))
    pos = (len(vals) - 1) * q
    lo, hi, fr = vals[math.floor(pos)], vals[math.ceil(pos)], pos - math.floor(pos)
    return lo if fr == 0 else lo + (hi - lo) * fr


def test_exact_quantiles_brute_force_odd_values(spark):
    rng = random.Random(7)
    odd = [0.0, -0.0, 1e-300, -1e300, 1e300, float("inf"), float("-inf"), float("nan"), None, 1234.5, 1234.51]
    rows = []
    for _ in range(3000):
        g = rng.choice(["a", "a", "a", "b", None])
        x = rng.choice([rng.gauss(0, 100), float(rng.randint(-5, 5)), *odd])
        rows.append((g, x))
    # One group holding most rows, with values packed into one narrow band, checks the band split.
    rows += [("a", 1000.0 + i / 100) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    out = {r["g"]: r for r in exact_quantiles(df, "x", probs, "g").collect()}
    for g in ["a", "b", None]:
        vals = [x for k, x in rows if k == g and x is not None]
        assert out[g]["n"] == len(vals)
        for i, q in enumerate(probs):
            assert close(out[g][f"q{i}"], _pandas_rule_quantile(vals, q)), (g, q)
    everything = [x for _, x in rows if x is not None]
    r = exact_quantiles(df, "x", probs).collect()[0]
    for i, q in enumerate(probs):
        assert close(r[f"q{i}"], _pandas_rule_quantile(everything, q)), q


def test_numeric_stats_single_value_std_null(spark):
    df = spark.createDataFrame([(1, 5.0)], "row_id long, x double")
    r = numeric_stats(df).collect()[0]
    assert r.std is None and r.p50 == 5.0 and r["count"] == 1


def histogram_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [tuple(r) for r in equal_width_histogram(df, "x", None, 5, "Range", "Count").orderBy("bin").collect()]


def test_histogram_bins(spark):
    rows = histogram_rows(spark, [0.0, 20.0, 21.0, 100.0, None])
    assert [r[4] for r in rows] == [2, 1, 0, 0, 1]
    assert rows[0][1] == -0.1 and rows[4][2] == 100.0
    assert [r[3] for r in rows] == ["(-0.1, 20.0]", "(20.0, 40.0]", "(40.0, 60.0]", "(60.0, 80.0]", "(80.0, 100.0]"]


def test_histogram_constant_values(spark):
    rows = histogram_rows(spark, [100.0, 100.0])
    assert [r[4] for r in rows] == [0, 0, 2, 0, 0]
    assert abs(rows[0][1] - 99.9) < 1e-9 and abs(rows[4][2] - 100.1) < 1e-9


def test_histogram_recorded_prices(spark):
    rows = histogram_rows(spark, [59.0, 699.0, 1049.0, 999.0, 4090.0])
    assert [r[3] for r in rows] == ["(54.969, 865.2]", "(865.2, 1671.4]", "(1671.4, 2477.6]", "(2477.6, 3283.8]", "(3283.8, 4090.0]"]
    assert [r[4] for r in rows] == [2, 2, 0, 0, 1]


def test_histogram_empty_input(spark):
    assert histogram_rows(spark, [None]) == []


def test_discount_percentage_rounding(spark):
    df = spark.createDataFrame([(800.0, 799.0), (100.0, 120.0), (0.0, 0.0), (0.0, 5.0), (699.0, 279.0)], "actual_price double, discount_price double")
    got = [r[0] for r in df.select(discount_percentage()).collect()]
    assert got == [0.12, -20.0, 0.0, None, 60.09]


def test_duplicates_nulls_equal(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 1, 2)], "row_id long, a int, b int")
    assert duplicate_row_count(df).collect()[0].duplicates == 1


def test_missing_and_describe(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "", None), (3, "x", None), (4, "y", None)], "row_id long, a string, b string")
    assert {tuple(r) for r in missing_by_column(df).collect()} == {("a", 0), ("b", 4)}
    got = {r.column: tuple(r)[1:] for r in profile_describe(df).collect()}
    assert got == {"a": (4, 3, "x", 2), "b": (0, 0, None, None)}


def test_value_band_preserves_order(spark):
    rng = random.Random(11)
    values = [0.0, -0.0, 5e-324, -5e-324, 1.7976931348623157e308, -1.7976931348623157e308,
              float("inf"), float("-inf"), float("nan")]
    for e in range(-1074, 1024, 7):
        p = 2.0 ** e
        values += [p, math.nextafter(p, 0.0), math.nextafter(p, math.inf), -p, -math.nextafter(p, 0.0)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    values += [math.ldexp(rng.random(), rng.randint(-1070, 1020)) * rng.choice([-1, 1]) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", value_band(F.col("x")).alias("b")).orderBy("x").collect()
    bands = [r.b for r in rows]
    assert all(b is not None for b in bands)
    assert bands == sorted(bands)
