"""Searches of a set of query vectors against all vectors, in blocks of both."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries in a block; one task compares one block of each.
VECTORS = 8192
QUERIES = 1024


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct vec_id and embedding without nulls or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).distinct()


def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, column = rows["vec_id"].to_numpy(), rows["embedding"].combine_chunks()
    return ids, column.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)


def search(vectors: DataFrame, is_query: Column, best: Callable[..., tuple], k: int, score: str, descending: bool) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank, vec_id and score.

    ``best(query_ids, queries, ids, vectors)`` returns equally long arrays of query ids, vector ids
    and scores with the ``k`` best of one block.  Vectors are only compared with others as long.
    """
    queries = vectors.where(is_query)
    blocks = max(1, -(-vectors.count() // VECTORS))
    groups = max(1, -(-queries.count() // QUERIES))
    length = F.size("embedding").alias("length")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["length", "block", "queries"]
    left = queries.select("vec_id", "embedding", length, part(groups).alias("queries"), every(blocks).alias("block"))
    right = vectors.select("vec_id", "embedding", length, part(blocks).alias("block"), every(groups).alias("queries"))

    def compare(q: pa.Table, x: pa.Table) -> pa.Table:
        found = best(*matrix(q), *matrix(x)) if len(q) and len(x) else ([], [], [])
        kind = pa.float64() if score == "double" else pa.int64()
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], kind)})

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if descending else F.asc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
