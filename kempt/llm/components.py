"""Connected components of links between documents, within a task and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.session import materialize

#: Links that one task follows by itself.
LINKS = 1 << 20


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids in the links a-b, and the smallest id that each of them reaches."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def _reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = [(x.column("a").to_numpy(), x.column("b").to_numpy()) for x in batches]
    if links:
        found = local_components(*map(np.concatenate, zip(*links, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "component"])


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that has a link.

    ``links``: columns a and b, in any order and repeated at will.  Returns node and component.
    Alternates two steps until nothing changes: every node sends its larger neighbours to its
    smallest one, then its smaller neighbours.  Both keep the components, use one aggregation and
    one join each, and take a number of rounds that grows with the logarithm of the longest chain.
    Up to ``LINKS`` links need no rounds, whose many small steps would take longer than the work.
    """
    up = F.greatest("a", "b").alias("a")
    links = materialize(links.where("a != b").select(up, F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= LINKS:
            return materialize(links.coalesce(1).mapInArrow(_reached, "node long, component long"))
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = materialize(small.select("x.a", "x.b").where("a != b").distinct())
