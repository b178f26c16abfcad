"""Vector searches against all distances and products."""

import numpy as np
from pyspark.sql import functions as F

from kempt.llm.inner_product import highest_products
from kempt.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def vectors(spark, n):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((n, 12)).astype(np.float32)
    x[n // 2 : n // 2 + 30] = x[3]  # ties
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist(), "s") for i, v in enumerate(x)] + [(n + i, v, "s") for i, v in enumerate(odd)] + [(n + 5, [0.0] * 12, "s")]
    return x.astype(np.float64), spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_highest_products_are_exact(spark):
    x, df = vectors(spark, 1500)
    whole = np.vstack([np.floor(x * 256), np.zeros((6, 12))]).astype(np.int64)
    ids = [*range(1500), 1505]
    got = {}
    for r in highest_products(df, F.col("vec_id") % 50 == 3).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert len(got) == 30
    for q, found in got.items():
        want = sorted((-int(whole[q] @ whole[i]), i) for i in ids if i != q)[:5]
        assert [found[k] for k in range(1, 6)] == [(i, -s) for s, i in want]
    assert highest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_nearest_finds_most_neighbours(spark):
    x, df = vectors(spark, 1500)
    rows = nearest(df, F.col("vec_id") % 50 == 3).collect()
    hits = 0
    for r in rows:
        distance = np.sqrt(((x - x[r["query_id"]]) ** 2).sum(1))
        assert r["vec_id"] != r["query_id"] and abs(distance[r["vec_id"]] - r["score"]) < 1e-12
        distance[r["query_id"]] = np.inf
        hits += r["score"] <= np.sort(distance)[9] + 1e-12
    assert len(rows) == 300 and hits >= 270
    few = nearest(df.where("vec_id < 4"), F.lit(True)).collect()
    assert len(few) == 12  # all others
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
